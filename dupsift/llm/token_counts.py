"""Token counts under a unigram vocabulary.

A pre-token (a word with its leading space mark) splits into the pieces with
the highest total score. The distinct pre-tokens of a batch are walked in
sorted order, which visits them as a trie: the forward scores of a prefix are
computed once and shared by every pre-token that starts with it. The piece
count at each pre-token's end is kept and looked up for each occurrence.

The scores are those of a unigram model for the given pieces: the log of each
piece's share of all pieces, fitted to the documents. A round splits every
distinct word under the scores so far and counts the pieces anew.

Documents never leave their task; only ids and counts are returned.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.session import discard, reliable

SPACE_MARK = "▁"
# Counts kept between batches of a task; the table starts anew beyond this size.
KEPT_COUNTS = 500_000
# Each further round costs about as much as the counting itself.
ROUNDS = 1
# Counted for every piece besides its uses, so that unused ones stay possible.
LEAST_USES = 0.1


def read_pieces(folder: str | None = None, file: str = "piece_bpe_32k.model") -> dict[str, float]:
    """Pieces and first scores of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``.

    The file ranks its pieces by merge order and has no probabilities. Under
    Zipf's law a piece's log probability falls with the logarithm of its rank,
    from which ``fit_scores`` starts.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(normal)}


class PieceCounter:
    """Counts the pieces of pre-tokens.

    Characters that no piece covers count as one token for each UTF-8 byte,
    each scored below every piece. Among equally good splits the one with
    fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        # Every ending of a piece; None where the ending is no piece itself.
        self._endings = {p[i:]: None for p in pieces for i in range(len(p))} | pieces
        self._unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[bytes, int] = {}

    def learn(self, words: Iterable[bytes], times: Mapping[bytes, int] | None = None) -> Counter[str]:
        """Store the piece count of every word; returns how often each piece is used if every word occurs so many ``times``."""
        endings, used = self._endings, Counter()
        previous, scores, counts, begins = "", [0.0], [0], [0]
        for word in sorted(words):
            text = SPACE_MARK + word.decode("utf-8")
            shared = min(len(previous), len(text))
            if shared > 64:
                shared = len(os.path.commonprefix([previous, text]))
            while not text.startswith(previous[:shared]):
                shared -= 1
            del scores[shared + 1 :], counts[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                best, fewest, begin = -math.inf, 0, end - 1
                if endings.get(text[end - 1]) is None:
                    width = len(text[end - 1].encode("utf-8"))
                    best, fewest = scores[end - 1] + width * self._unknown, counts[end - 1] + width
                start = end - 1
                while start >= 0 and (part := text[start:end]) in endings:
                    if (score := endings[part]) is not None:
                        score += scores[start]
                        if score > best or (score == best and counts[start] < fewest - 1):
                            best, fewest, begin = score, counts[start] + 1, start
                    start -= 1
                scores.append(best)
                counts.append(fewest)
                begins.append(begin)
            self.counts[word] = counts[-1]
            previous = text
            if times is not None:
                end = len(text)
                while end:
                    used[text[begins[end] : end]] += times[word]
                    end = begins[end]
        return used


def _distinct_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: each task's distinct words with their counts; a word can appear in several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").encode("utf-8").split())
            if len(seen) > KEPT_COUNTS:
                yield table()
                seen.clear()
        yield table()

    return texts.mapInArrow(count, "word binary, n bigint")


def fit_scores(docs: DataFrame, pieces: dict[str, float], text_col: str = "text") -> dict[str, float]:
    """``pieces`` with the log of each one's share of all pieces in ``docs``, after ``ROUNDS`` rounds.

    Without any words the given scores stay.
    """
    words = reliable(_distinct_words(docs.select(F.col(f"`{text_col}`"))))
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(pieces)

        def split(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counter, used = PieceCounter(shared.value), Counter()
            for batch in batches:
                times: Counter[bytes] = Counter()
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    times[word] += n
                used.update(counter.learn(times, times))
            known = {p: n for p, n in used.items() if p in shared.value}
            yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())], ["piece", "n"])

        # At most one row for each piece of the vocabulary.
        uses = dict(words.mapInArrow(split, "piece string, n bigint").groupBy("piece").agg(F.sum("n")).collect())
        if not uses:
            break
        total = sum(uses.values()) + LEAST_USES * len(pieces)
        pieces = {p: math.log((uses.get(p, 0) + LEAST_USES) / total) for p in pieces}
    discard(words)
    return pieces


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for every row; null and empty texts have none.

    Words are split at ASCII white space. The vocabulary is sent to every
    task, so it must fit there; repeated rows give repeated results.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            words = [(t.as_py() or "").encode("utf-8").split() for t in batch.column(1)]
            if len(counter.counts) > KEPT_COUNTS:
                counter.counts.clear()
            counter.learn(set().union(*words) - counter.counts.keys())
            tokens = [sum(map(counter.counts.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"]
            )

    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_tokens bigint")
