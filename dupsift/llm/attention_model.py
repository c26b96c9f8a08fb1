"""A small causal self-attention model of subword ids in numpy.

One attention head reads a window of ids and predicts the next id in two
steps: its class by a softmax, then the id within the class by left and right
turns through a binary tree, each turn a logistic decision. Ids of frequent
tokens are alone in their class and need no turn. Windows overlap: the first
half of each is context only, the second half is scored, so every token is
scored once with at least half a window behind it. Positions enter as a
learned bias per distance.

Ids are numbered by class, and the last one ends a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CLASSES = 64
WIDTH = 16
WINDOW = 32
STEP = WINDOW // 2
_CHUNK = 512
_BATCH = 128
# Rows learn faster than what all ids share, since a step uses few of them.
_ROW_RATE = np.float32(6)
# Keeps exponentials finite in single precision.
_LARGEST = np.float32(80)
_SCALE = np.float32(WIDTH**-0.5)

SHAPES = {
    "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH),
    "distance": (WINDOW,), "out": (WIDTH, CLASSES), "bias": (CLASSES,),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())
_DISTANCE = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]


class Tree(NamedTuple):
    """Class of every id, and its turns through the tree of its class."""

    classes: np.ndarray
    # Id i passes nodes[bounds[i]:bounds[i + 1]] and turns right at those with turn 1, left at -1.
    bounds: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    # Each node's log odds of a right turn by the counts of the ids below it.
    odds: np.ndarray

    def way(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nodes that ``ids`` pass and the turns taken there, with the place in ``ids`` of each.

        First come the first turns of all ids, then the second ones, and so on. Every
        level has the ids of the next one in front; the last result is the levels' sizes.
        """
        first = self.bounds[ids]
        n = (self.bounds[ids + 1] - first).astype(np.int16)
        order = np.argsort(-n, kind="stable")
        sizes, first = len(ids) - np.cumsum(np.bincount(n, minlength=1))[:-1], first[order]
        none = [np.zeros(0, np.int64)]
        step = np.concatenate([first[:size] + level for level, size in enumerate(sizes)] or none)
        return np.concatenate([order[:size] for size in sizes] or none), self.nodes[step], self.turns[step], sizes


class Model(NamedTuple):
    """What all ids share, as one flat vector, and one row for each id as input, then one for each tree node."""

    flat: np.ndarray
    rows: np.ndarray


def grow_tree(classes: np.ndarray, counts: np.ndarray) -> Tree:
    """Halve the ids of each class by their ``counts`` until every id is alone; ``classes`` ascend."""
    low, high = (np.searchsorted(classes, classes, side) for side in ("left", "right"))
    below, odds = np.r_[0.0, np.cumsum(counts, dtype=np.float64)], np.zeros(len(classes), np.float32)
    ids, nodes, turns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
    left = np.flatnonzero(high - low > 1)
    while len(left):
        a, b = low[left], high[left]
        half = np.searchsorted(below, (below[a] + below[b]) / 2).clip(a + 1, b - 1)
        odds[half] = np.log((below[b] - below[half]) / (below[half] - below[a]))
        right = left >= half
        ids.append(left), nodes.append(half), turns.append(np.where(right, np.float32(1), np.float32(-1)))
        low[left], high[left] = np.where(right, half, a), np.where(right, b, half)
        left = left[high[left] - low[left] > 1]
    owner = np.concatenate(ids)
    order = np.argsort(owner, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(classes)))]
    return Tree(classes, bounds, np.concatenate(nodes)[order], np.concatenate(turns)[order], odds)


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one flat vector by parameter name."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name], at = flat[at : at + n].reshape(shape), at + n
    return out


def start(class_share: np.ndarray, ids: int, seed: int = 0) -> Model:
    """A model that predicts corpus shares: biases are the classes' log shares, tree nodes have no weights yet."""
    pick = np.random.default_rng(seed)
    flat = pick.normal(0, 0.25, SIZE).astype(np.float32)
    p = unpack(flat)
    p["distance"][:] = 0
    p["bias"][:] = np.log(class_share + 1e-6)
    return Model(flat, np.r_[pick.normal(0, 0.25, (ids, WIDTH)), np.zeros((ids, WIDTH))].astype(np.float32))


def _nearness(distance: np.ndarray) -> np.ndarray:
    return np.where(_DISTANCE < 0, distance.dtype.type(0), np.exp(distance)[np.maximum(_DISTANCE, 0)])


def _turn_odds(tree: Tree, rows: np.ndarray, hidden: np.ndarray, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Log odds of each turn taken, given the node's row and the hidden state it is taken in."""
    return np.clip(turns * (np.einsum("ij,ij->i", rows, hidden) + tree.odds[nodes]), -_LARGEST, _LARGEST)


def _add_rows(sums: np.ndarray, place: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``sums`` at its place; places can repeat."""
    # Two numbers at once, as the parts of a complex one.
    pairs = np.result_type(rows.dtype, np.complex64)
    slots = place[:, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
    np.add.at(sums.reshape(-1).view(pairs), slots.ravel(), np.ascontiguousarray(rows).reshape(-1).view(pairs))


def _products(p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Query times key, and value times mix: the head needs no more than these."""
    return p["query"] @ p["key"].T * _SCALE, p["value"] @ p["mix"]


def _logits(p: dict[str, np.ndarray], hidden: np.ndarray) -> np.ndarray:
    """Logits of all classes; no hidden value is beyond 1, so they are seldom too large for an exponential."""
    logits = hidden @ p["out"]
    logits += p["bias"]
    if not (np.abs(p["out"]).sum(axis=0) + p["bias"]).max() < _LARGEST:
        np.minimum(logits, _LARGEST, out=logits)
    return logits


def gradient(model: Model, tree: Tree, windows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean loss over ``windows``, the gradient of the flat vector, then rows in use, their gradients and uses.

    Windows hold ``WINDOW`` + 1 ids. Ids beyond the last fill places after a text's end and count for none.
    """
    flat, rows = model
    p, grad = unpack(flat), np.zeros_like(flat)
    g, kind, end = unpack(grad), flat.dtype, len(tree.classes) - 1
    inputs, targets = np.minimum(windows[:, :-1], end).ravel(), windows[:, 1:].ravel()
    shape = (len(windows), WINDOW, WIDTH)
    match, carry = _products(p)
    x = rows.take(inputs, axis=0)
    keys = x.reshape(shape)
    across = np.ascontiguousarray(keys.transpose(0, 2, 1))
    queries = (x @ match).reshape(shape)
    weights = queries @ across
    np.exp(np.clip(weights, -_LARGEST, _LARGEST, out=weights), out=weights)
    weights *= _nearness(p["distance"])
    ones = np.ones(CLASSES, kind)
    weight = (weights @ ones[:WINDOW]).reshape(-1, 1)
    seen = (weights @ keys).reshape(-1, WIDTH) / weight
    hidden = np.tanh(x + seen @ carry)
    shares = _logits(p, hidden)
    np.exp(shares, out=shares)

    there = np.flatnonzero(targets <= end)
    told, part = targets[there], kind.type(1 / max(len(there), 1))
    classes = tree.classes[told]
    total = shares @ ones
    loss = np.log(total[there]).sum() - np.log(shares[there, classes]).sum()
    # Shares stay ``total`` times too large; what they are multiplied with makes up for it.
    shares[there, classes] -= total[there]
    counted = np.zeros(len(targets), kind)
    counted[there] = part / total[there]
    d_hidden = shares @ p["out"].T
    d_hidden *= counted[:, None]
    g["out"][:], g["bias"][:] = (hidden * counted[:, None]).T @ shares, counted @ shares

    place, nodes, turns, sizes = tree.way(told)
    place = there[place]
    behind, ahead = hidden.take(place, axis=0), rows.take(nodes + end + 1, axis=0)
    odds = _turn_odds(tree, ahead, behind, nodes, turns)
    down = np.exp(-odds)
    loss += np.log1p(down).sum()
    d_odds = (-part * turns * down / (1 + down)).astype(kind)[:, None]
    ahead *= d_odds
    behind *= d_odds
    if len(sizes):
        # The first level has every id that turns at all.
        whole, at = ahead[: sizes[0]], sizes[0]
        for size in sizes[1:]:
            whole[:size] += ahead[at : at + size]
            at += size
        d_hidden[place[: sizes[0]]] += whole

    d_sum = d_hidden * (1 - hidden**2)
    d_carry = seen.T @ d_sum
    d_seen = d_sum @ carry.T
    d_seen /= weight
    # The weighted mean of a row's gradients is that of its outcome.
    mean = np.einsum("ij,ij->i", d_seen, seen)
    d_seen = d_seen.reshape(shape)
    d_scores = d_seen @ across
    d_scores -= mean.reshape(-1, WINDOW, 1)
    d_scores *= weights
    g["distance"][:] = np.bincount(np.maximum(_DISTANCE, 0).ravel(), d_scores.sum(axis=0).ravel(), WINDOW)
    d_queries = (d_scores @ keys).reshape(-1, WIDTH)
    d_keys = weights.transpose(0, 2, 1) @ d_seen
    d_keys += d_scores.transpose(0, 2, 1) @ queries
    d_sum += d_queries @ match.T
    d_sum += d_keys.reshape(-1, WIDTH)
    d_match = x.T @ d_queries * _SCALE
    g["query"][:], g["key"][:] = d_match @ p["key"], d_match.T @ p["query"]
    g["value"][:], g["mix"][:] = d_carry @ p["mix"].T, p["value"].T @ d_carry

    nodes += end + 1
    uses = np.bincount(np.concatenate([inputs, nodes]), minlength=len(rows))
    used, place = np.flatnonzero(uses != 0), np.empty(len(rows), np.int64)
    place[used] = np.arange(len(used))
    d_rows = np.zeros((len(used), WIDTH), kind)
    _add_rows(d_rows, place[inputs], d_sum)
    _add_rows(d_rows, place[nodes], behind)
    return float(loss) * float(part), grad, used, d_rows, uses[used]


def train(model: Model, tree: Tree, windows: np.ndarray, rate: float, least_steps: int = 1, seed: int = 0) -> tuple[Model, np.ndarray]:
    """One pass over ``windows``, or as many as ``least_steps`` take; also how often each row was used.

    The flat vector follows Adam; rows, of which a step uses few, follow Adagrad.
    """
    flat, rows = model.flat.copy(), model.rows.copy()
    model, mean, square = Model(flat, rows), np.zeros_like(flat), np.zeros_like(flat)
    past, uses = np.zeros(len(rows), np.float32), np.zeros(len(rows), np.int64)
    pick, step = np.random.default_rng(seed), 0
    while True:
        order = pick.permutation(len(windows))
        for i in range(0, len(order), _BATCH):
            step += 1
            _, grad, used, d_rows, n = gradient(model, tree, windows[order[i : i + _BATCH]].astype(np.int64))
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            flat -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
            past[used] += np.einsum("ij,ij->i", d_rows, d_rows) / WIDTH
            rows[used] -= np.float32(rate) * _ROW_RATE * d_rows / (np.sqrt(past[used]) + np.float32(1e-7))[:, None]
            uses[used] += n
        if step >= least_steps:
            return model, uses


def score(model: Model, tree: Tree, ids: np.ndarray, bounds: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities given what stands before in the text: of each id's class, of the id
    within its class, and of a new word beginning there; ``opening`` is the share of each class that begins words.

    Text i is ``ids[bounds[i]:bounds[i + 1]]`` and ends with the last id,
    which also stands before each text's first token.
    """
    p, end = unpack(model.flat), len(tree.classes) - 1
    out, inside, opens = np.zeros((3, len(ids)), np.float32)
    # What an id asks for does not depend on its place.
    match, carry = _products(p)
    embed = model.rows[: end + 1]
    queries = embed @ match
    nearness = _nearness(p["distance"])[STEP:]
    ones = np.ones(CLASSES, np.float32)
    sums = np.stack([ones, opening.astype(np.float32)], axis=1)
    sizes = np.diff(bounds)
    blocks = -(-sizes // STEP)
    text = np.repeat(np.arange(len(sizes)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begins = bounds[:-1][text] + number * STEP
    for i in range(0, len(begins), _CHUNK):
        # The input at a position is the token before it.
        here = begins[i : i + _CHUNK, None] + np.arange(-STEP, STEP)
        low, high = bounds[:-1][text[i : i + _CHUNK], None], bounds[1:][text[i : i + _CHUNK], None]
        inputs = np.where(here > low, ids.take(here - 1, mode="clip"), end)
        keys = embed.take(inputs, axis=0)
        weights = queries.take(inputs[:, STEP:], axis=0) @ np.ascontiguousarray(keys.transpose(0, 2, 1))
        np.exp(np.clip(weights, -_LARGEST, _LARGEST, out=weights), out=weights)
        weights *= nearness
        weights *= (here >= low)[:, None, :]
        seen = (weights @ keys).reshape(-1, WIDTH)
        seen /= (weights @ ones[:WINDOW]).reshape(-1, 1)
        hidden = np.tanh(keys[:, STEP:].reshape(-1, WIDTH) + seen @ carry)
        logits = _logits(p, hidden)
        places = here[:, STEP:].ravel()
        valid = np.flatnonzero((here[:, STEP:] < high).ravel())
        places = places[valid]
        told = ids[places]
        chosen = logits[valid, tree.classes[told]]
        total, begins_word = np.log((np.exp(logits, out=logits) @ sums)[valid]).T
        out[places], opens[places] = chosen - total, begins_word - total
        place, nodes, turns, _ = tree.way(told)
        odds = _turn_odds(tree, model.rows.take(nodes + end + 1, axis=0), hidden.take(valid[place], axis=0), nodes, turns)
        inside[places] = -np.bincount(place, np.log1p(np.exp(-odds)), len(places))
    return out, inside, opens
