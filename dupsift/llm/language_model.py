"""Scoring documents with a language model trained on the corpus itself.

Words become subword ids of a public vocabulary. A causal attention model
reads these ids and predicts the next one: its class first, then the id within
the class. Known words are easier told as a whole than piece by piece, so a
word's probability is a fixed mix of three: what the attention model gives its
ids; what it gives the class of the first id, times the word's share of all
training words that begin in that class; and the word's share of the text
before it.

Training documents are dealt into groups by a hash of id and text. Every group
improves the shared parameters on its own documents, and the results are
averaged by use, so how the table is split into tasks has no effect. Windows
cover the whole of every training document, each within one document.

Beside the model, each document gets a smoothed word-frequency score. Counts
of the most frequent words are sent to all tasks, up to a fixed number; only
the remaining words meet their counts in a join.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.llm import attention_model as attention
from dupsift.llm.word_hashes import WordHasher, mixed, powers, text_groups, word_bounds
from dupsift.session import discard, reliable

# How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

HELD_OUT_OF = 10
SMOOTHING = 0.1
# Word counts that every task keeps; 16 bytes each.
SHARED_WORDS = 1 << 19
SHARED_CLASSES = 8
# Weights in each word's probability: its share of the text so far, and of the rest its spelling.
MEMORY_WEIGHT = 0.1
SPELLING_WEIGHT = 0.1
END_CLASS = attention.CLASSES - 1
ROUNDS = 3
# Steps that a group takes at least, going over its windows again if they are few.
LEAST_STEPS = 100
# Words that a group trains on, about, and the most bytes of ids that it takes at once.
GROUP_WORDS = 1 << 20
MOST_BYTES = 1 << 25
# Bytes of text that are encoded, and of ids that are scored, at once.
GROUP_BYTES = 5 << 20
SCORED_BYTES = 1 << 20
# A word's last and the next word's first character, if both are white space that does not part words.
_TOUCHING = re.compile(r"[^\S ] [^\S ]")


@lru_cache(maxsize=1)
def _encoding(path: str):
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    begins_word = np.zeros(max(ranks.values()) + 1, bool)
    begins_word[list(ranks.values())] = [token[:1] == b" " for token in ranks]
    return Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), begins_word


def encode_words(path: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words, each with a space before it, and where each word's ids begin.

    A word's ids do not depend on the words around it.
    """
    encoding, begins_word = _encoding(path)
    text = (b" " + b" ".join(words)).decode("utf-8") if words else ""
    if _TOUCHING.search(text):
        # Joined, such white space could merge into one token with the space between the words.
        ids = np.array([i for word in words for i in encoding.encode_ordinary(" " + word.decode("utf-8"))], np.int32)
    else:
        ids = np.array(encoding.encode_ordinary(text), np.int32)
    return ids, np.r_[np.flatnonzero(begins_word[ids]), len(ids)]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(1 << bits)


def word_keys(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words whose ids begin at ``begins``, each ending where the next begins."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(ids).bit_length())
    return mixed(np.add.reduceat(mixed(ids.astype(np.uint64) + np.uint64(1)) * up[: len(ids)], begins) * down[begins])


class _Group:
    """Distinct words of a group of texts, and which of them stands where."""

    def __init__(self, hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, self.words_at = word_bounds(data, offsets)
        _, first, self.which = np.unique(hasher(data, starts), return_index=True, return_inverse=True)
        self._starts, self._text, self._bounds = starts[first], data.tobytes(), offsets

    def words(self) -> list[bytes]:
        """The distinct words with A-Z lower-cased, in the order of their numbers in ``which``."""
        text, ends = self._text, self._bounds[np.searchsorted(self._bounds, self._starts, "right")]
        found = []
        for a, b in zip(self._starts.tolist(), ends.tolist(), strict=True):
            # Most words are short; a longer look follows only when one is not.
            word = text[a : min(a + 64, b)].split(None, 1)[0]
            found.append((text[a:b].split(None, 1)[0] if len(word) == 64 else word).lower())
        return found


def earlier_in_text(which: np.ndarray, words_at: np.ndarray) -> np.ndarray:
    """Each word's share of the words before it in its text; 0 for a text's first word."""
    texts = len(words_at) - 1
    text = np.repeat(np.arange(texts), np.diff(words_at))
    key = which * texts + text
    order = np.argsort(key, kind="stable")
    runs = np.flatnonzero(np.diff(key[order], prepend=-1))
    earlier = np.empty(len(which), np.int64)
    earlier[order] = np.arange(len(which)) - np.repeat(runs, np.diff(runs, append=len(which)))
    return earlier / np.maximum(np.arange(len(which)) - words_at[:-1][text], 1)


def read_texts(texts: DataFrame, path: str) -> DataFrame:
    """``(key, ids, words)`` for a table ``(key, text)``: the subword ids of each whole text, and an end.

    ``words`` has a text group's distinct words, counted, on the group's first row; A-Z are lower-cased.
    Further columns of the table follow as they are.
    """
    others = texts.schema.fields[2:]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, end = WordHasher(lower=True), len(_encoding(path)[1])
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, 1, GROUP_BYTES):
                group = _Group(hasher, data, offsets)
                found = group.words()
                own, begins = encode_words(path, found)
                n = np.bincount(group.which, minlength=len(found))
                words = pa.StructArray.from_arrays(
                    [pa.array(word_keys(own, begins[:-1]).view(np.int64)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], ["hash", "word", "n"]
                )
                # Every word's ids in their places.
                n_ids = np.diff(begins)[group.which]
                after = np.cumsum(n_ids)
                tokens = own[np.repeat(begins[group.which] - (after - n_ids), n_ids) + np.arange(int(n_ids.sum()))]
                ends = np.r_[0, after][group.words_at]
                stream = np.insert(tokens, ends[1:], end).astype(np.int32)
                at = (ends + np.arange(len(ends))) * stream.itemsize
                ids = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(stream.tobytes())])
                held = pa.array(np.r_[0, np.full(last - first, len(found))].astype(np.int32))
                key, *rest = (batch.column(i).slice(first, last - first) for i in (0, *range(2, batch.num_columns)))
                yield pa.RecordBatch.from_arrays(
                    [key, ids, pa.ListArray.from_arrays(held, words), *rest], ["key", "ids", "words", *(f.name for f in others)]
                )

    schema = "key bigint, ids binary, words array<struct<hash: bigint, word: string, n: bigint>>"
    return texts.mapInArrow(read, ", ".join([schema, *(f"{f.name} {f.dataType.simpleString()}" for f in others)]))


def _frequent(words: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of all words from some count on, at most ``limit`` of them, and that count."""
    sizes = words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        least = 1 << row["power"]
    table = words.where(F.col("n") >= least).select("hash", "n").toArrow()
    hashes, n = (np.array(table.column(c), np.int64) for c in ("hash", "n"))
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], n[order], least


class _Ids(NamedTuple):
    """Subword ids as the attention model numbers them, the most frequent first."""

    numbers: np.ndarray
    tree: attention.Tree
    # By class: its share, the part that begins words, and the words that begin in it.
    shares: np.ndarray
    opening: np.ndarray
    begun: np.ndarray


def _number_ids(words: DataFrame, path: str, texts: int) -> _Ids:
    """Number the vocabulary by its counts in ``words``; the id after the last one ends a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, opens = np.zeros((2, len(_encoding(path)[1])), np.int64)
        for batch in batches:
            ids, begins = encode_words(path, [w.as_py().encode() for w in batch.column(0)])
            n = np.array(batch.column(1))
            total += np.bincount(ids, np.repeat(n, np.diff(begins)), len(total)).astype(np.int64)
            opens += np.bincount(ids[begins[:-1]], n, len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen]), pa.array(opens[seen])], ["id", "n", "opens"])

    counts, opens = np.zeros((2, len(_encoding(path)[1])))
    counted = words.select("word", "n").mapInArrow(count, "id bigint, n bigint, opens bigint")
    for row in counted.groupBy("id").agg(F.sum("n").alias("n"), F.sum("opens").alias("opens")).collect():
        counts[row["id"]], opens[row["id"]] = row["n"], row["opens"]
    own, last = END_CLASS - SHARED_CLASSES, len(counts)
    order = np.argsort(-counts, kind="stable")
    numbers = np.empty(last + 1, np.int32)
    numbers[np.r_[order, last]] = np.arange(last + 1)
    # An end stands where a word could begin.
    smooth = np.r_[counts[order], texts] + SMOOTHING
    rest = np.cumsum(smooth[own:last])
    shared = own + np.minimum(rest / rest[-1] * SHARED_CLASSES, SHARED_CLASSES - 1).astype(np.int64)
    classes = np.r_[np.arange(own), shared, END_CLASS]
    totals = np.bincount(classes, smooth, attention.CLASSES)
    begun = np.bincount(classes[:-1], opens[order], attention.CLASSES)
    opening = (begun + SMOOTHING) / (totals + SMOOTHING)
    opening[END_CLASS] = 1.0
    return _Ids(numbers, attention.grow_tree(classes, smooth), totals / totals.sum(), opening, begun)


def cut_windows(stream: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Windows of ``WINDOW`` + 1 ids in which each id of ``stream`` is predicted once.

    Text i is ``stream[bounds[i]:bounds[i + 1]]``. No window reaches into another text:
    ``end`` stands before each text, and the number after it fills the places behind.
    """
    n = -(-np.diff(bounds) // attention.WINDOW)
    text = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    here = (bounds[text] + number * attention.WINDOW)[:, None] + np.arange(-1, attention.WINDOW)
    windows = stream.take(here, mode="clip")
    windows[here < bounds[text, None]] = end
    windows[here >= bounds[text + 1, None]] = end + 1
    return windows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Ids of successive texts of the same group, up to ``MOST_BYTES`` or one text at once."""
    run, size, last = [], 0, None
    for batch in batches:
        for group, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = ids.as_py()
            if run and (group != last or size + len(ids) > MOST_BYTES):
                yield run
                run, size = [], 0
            run.append(ids)
            size, last = size + len(ids), group
    if run:
        yield run


def _train(texts: DataFrame, known: _Ids, groups: int) -> attention.Model:
    """The model after ``ROUNDS`` rounds, each of which takes its part of the texts; together they take all.

    Every group starts from the last round's model. Each row of the result is
    the groups' mean, weighted by how often they used the row.
    """
    context, width = texts.sparkSession.sparkContext, attention.WIDTH
    model, end = attention.start(known.shares, len(known.numbers)), len(known.numbers) - 1
    columns = [f"v{i}" for i in range(width)]
    for number in range(ROUNDS):
        shared, rate = context.broadcast((model, known)), 0.03 / (1 + 2 * number)

        def improve(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            model, known = shared.value
            for run in _runs(batches):
                bounds = np.r_[0, np.cumsum([len(ids) for ids in run])] // 4
                windows = cut_windows(known.numbers[np.frombuffer(b"".join(run), np.int32)], bounds, end)
                here, uses = attention.train(model, known.tree, windows, rate, LEAST_STEPS)
                flat = here.flat.reshape(-1, width)
                values, uses = np.concatenate([here.rows, flat]), np.r_[uses, np.full(len(flat), len(windows))]
                used = np.flatnonzero(uses)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (used, uses[used], *values[used].T.copy())], ["row", "uses", *columns])

        part = texts.where(F.pmod(F.xxhash64("key"), F.lit(ROUNDS)) == number)
        dealt = part.select(F.pmod("key", F.lit(groups)).alias("group"), "ids", "key").repartition("group").sortWithinPartitions("group", "key")
        improved = dealt.select("group", "ids").mapInArrow(improve, ", ".join(["row bigint", "uses bigint", *(f"{c} float" for c in columns)]))
        means = [(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).cast("float").alias(c) for c in columns]
        # One row for each id and tree node at most.
        found = improved.groupBy("row").agg(*means).toArrow()
        values = np.concatenate([model.rows, model.flat.reshape(-1, width)])
        values[np.array(found.column("row"), np.int64)] = np.stack([np.array(found.column(c), np.float32) for c in columns], axis=1)
        model = attention.Model(values[len(model.rows) :].ravel(), values[: len(model.rows)])
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``vocabulary`` is a rank file, by default the multilingual one in the
    folder ``TOKENIZER_DIR``. A tenth of the documents, chosen by a checksum of the id, is held out of
    all learning. A text is its words (ASCII white space splits, A-Z are
    lower-cased) and one end token; null and empty texts are an end alone.
    ``n_known`` counts tokens seen in training and ``train_tokens`` all
    training tokens. Scores are log10 probabilities: ``base_score`` from word
    counts, ``score`` from the model. Null ids are held out. Repeated rows
    are learned from and scored each time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    held_out = F.crc32(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))) % HELD_OUT_OF == 0
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), held_out.alias("held_out"), F.col(f"`{text_col}`").alias("text"))
    # Copies of a text under other ids have other keys, so that they spread over the groups.
    keyed = rows.select(F.xxhash64("id", "text").alias("key"), "text", "id", "held_out")
    learned = reliable(read_texts(keyed.where(~F.col("held_out")), path))
    others = reliable(read_texts(keyed.where("held_out"), path).drop("words"))
    words = reliable(learned.select(F.inline("words")).groupBy("hash", "word").agg(F.sum("n").alias("n")))
    n_texts = learned.count()
    totals = words.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    train_tokens = (totals["n"] or 0) + n_texts
    bottom = train_tokens + SMOOTHING * (totals["distinct"] + (n_texts > 0) + 1)
    frequent, frequent_n, least = _frequent(words, SHARED_WORDS)
    known = _number_ids(words, path, n_texts)
    model = _train(learned, known, 1 + train_tokens // (GROUP_WORDS * ROUNDS))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, frequent_n, known, model))

    def log_share(n):
        return np.log10((n + SMOOTHING) / bottom)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_n, known, model = shared.value
        numbers, tree, _, opening, begun = known
        # From the log probability of a class to that of one training word beginning in it.
        one_word = np.log(opening) - np.log(np.maximum(begun, 1))
        end = len(numbers) - 1
        begins_word = np.r_[_encoding(path)[1], True]
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, 2, SCORED_BYTES):
                tokens, bounds = data.view(np.int32), offsets // 4
                # A word ends where the next one or the text's end token stands.
                marks = np.flatnonzero(begins_word[tokens])
                is_word = tokens[marks] < end
                begin, after = marks[is_word], marks[1:][is_word[:-1]]
                words_at = np.searchsorted(begin, bounds)
                hashes, which = np.unique(word_keys(tokens, marks)[is_word], return_inverse=True)
                add = lambda values, at=words_at: np.diff(np.r_[0, np.cumsum(values)][at])
                # Word counts at hand, by distinct word; the others are left to the join.
                place = np.searchsorted(frequent, hashes).clip(max=max(len(frequent) - 1, 0))
                found = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                n = np.where(found, frequent_n[place], 0) if len(frequent) else np.zeros(len(found))
                value = np.where(found, log_share(n), 0.0)
                rare = ~found[which]
                rare_at = np.r_[0, np.cumsum(rare)][words_at].astype(np.int32)
                stream = numbers[tokens]
                by_class, inside, new_word = attention.score(model, tree, stream, bounds, opening)
                sums = np.r_[0.0, np.cumsum(by_class + inside, dtype=np.float64)]
                # All parts take as given that a word begins here; a spelled one has to end as well.
                spelled = sums[after] - sums[begin] + new_word[after] - new_word[begin]
                once = by_class[begin] - new_word[begin] + one_word[tree.classes[stream[begin]]]
                memory = earlier_in_text(which, words_at) * MEMORY_WEIGHT
                spelled += math.log(SPELLING_WEIGHT * (1 - MEMORY_WEIGHT))
                once += math.log((1 - SPELLING_WEIGHT) * (1 - MEMORY_WEIGHT))
                told = np.where(rare, 0.0, np.log10(np.exp(spelled) + np.exp(once) * np.where(rare, 1, n[which]) + memory))
                at_end = (by_class - new_word)[bounds[1:] - 1] / math.log(10)
                rare_words = pa.StructArray.from_arrays(
                    [pa.array(hashes[which[rare]].view(np.int64)), *(pa.array(v[rare]) for v in (spelled, once, memory))],
                    ["hash", "spelled", "once", "memory"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        batch.column(1).slice(first, last - first),
                        pa.array(np.diff(words_at).astype(np.int64) + 1),
                        pa.array(add(found[which]).astype(np.int64)),
                        pa.array(add(value[which])),
                        pa.ListArray.from_arrays(rare_at, rare_words),
                        pa.array(add(told) + at_end),
                    ],
                    ["id", "held_out", "n_tokens", "known", "value", "rare", "score"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    scored = reliable(
        learned.select("id", "held_out", "ids").unionAll(others.select("id", "held_out", "ids")).mapInArrow(
            score, f"id {kind}, held_out boolean, n_tokens bigint, known bigint, value double, rare array<struct<hash: bigint, spelled: double, once: double, memory: double>>, score double"
        ).withColumn("row", F.monotonically_increasing_id())
    )
    discard(learned, others)
    rare = scored.select("row", F.inline("rare"))
    share = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(float(bottom)))
    mix = F.when(F.col("n").isNull() & (F.col("memory") == 0), F.col("spelled") / math.log(10)).otherwise(
        F.log10(F.exp("spelled") + F.exp("once") * F.coalesce("n", F.lit(0)) + F.col("memory"))
    )
    looked_up = reliable(
        rare.join(words.where(F.col("n") < least).select("hash", "n"), "hash", "left")
        .groupBy("row")
        .agg(F.sum(share).alias("more_value"), F.count("n").alias("more_known"), F.sum(mix).alias("more_score"))
    )
    return scored.join(looked_up, "row", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("value") + F.coalesce("more_value", F.lit(0.0)) + float(log_share(n_texts))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
