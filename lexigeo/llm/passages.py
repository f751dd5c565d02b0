"""Removal of passages that repeat across documents, by hashed runs of consecutive pieces of sentences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexigeo.llm.distribute import stored
from lexigeo.llm.wordhash import Words, hash_words, mix, text_slices
from lexigeo.sources.tables import read_table

RUN_WORDS = 30
#: Of so many words in a row within a sentence, one ends a piece.
PIECE_WORDS = 10
_STOPS = np.frombuffer(b".!?", dtype=np.uint8)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def piece_starts(words: Words) -> np.ndarray:
    """Word numbers at which a sentence or a piece of one begins.

    A sentence ends at a full stop, exclamation or question mark, a line break or
    the end of its text.  Within it, a piece ends after the word with the smallest hash of every
    ``PIECE_WORDS`` in a row, the last one of equals.  So no piece is longer, and equal passages
    are cut alike from their first ``PIECE_WORDS`` words to their last, wherever they stand.
    """
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64)
    breaks = np.flatnonzero(words.data == 10)
    ends = np.isin(words.data[words.end - 1], _STOPS)
    ends[:-1] |= np.searchsorted(breaks, words.end[:-1]) < np.searchsorted(breaks, words.start[1:])
    first = np.zeros(n + 1, dtype=bool)
    first[words.row_start] = True
    first[1:] |= ends
    start = np.flatnonzero(first[:n])
    left = np.repeat(np.append(start[1:], n), np.diff(np.append(start, n))) - np.arange(n)
    at = np.flatnonzero(left >= PIECE_WORDS)
    least, lowest = at.copy(), words.hash[at]
    for k in range(1, PIECE_WORDS):
        value = words.hash[at + k]
        lower = value <= lowest
        least[lower], lowest[lower] = at[lower] + k, value[lower]
    first[least + 1] = True
    return np.flatnonzero(first[:n])


def piece_runs(words: Words, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every shortest run of consecutive pieces with at least ``run_words`` words.

    For each piece, one run begins and one ends there.  Returns text number,
    first word, end word and hash of each run.
    """
    start = piece_starts(words)
    end = np.append(start, len(words.start)).astype(np.int64)[1:]
    k = np.arange(len(start))
    last = np.searchsorted(end, start + run_words)
    first = np.searchsorted(start, end - run_words, side="right") - 1
    a = np.concatenate([k[last < len(k)], first[first >= 0]])
    b = np.concatenate([last[last < len(k)], k[first >= 0]])
    a, b = np.divmod(np.unique(a * (len(k) + 1) + b), len(k) + 1)
    s, e = start[a], end[b]
    row = np.searchsorted(words.row_start, s, side="right") - 1
    inside = e <= words.row_start[row + 1]
    row, s, e = row[inside], s[inside], e[inside]
    n = len(words.hash)
    power, inverse = np.full(n + 1, _BASE), np.full(n + 1, _BASE_INVERSE)
    power[0] = inverse[0] = 1
    total = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * np.cumprod(power)[:n], dtype=np.uint64)])
    return row, s, e, mix((total[e] - total[s]) * np.cumprod(inverse)[s] + (e - s).astype(np.uint64))


def _runs(run_words: int):
    """Hash and place of every run; ``again`` marks those that the same document has further up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, data, offsets in text_slices(batch.column("text")):
                words = hash_words(data, offsets)
                row, s, e, h = piece_runs(words, run_words)
                key = mix(h + row.astype(np.uint64))
                again = np.ones(len(row), dtype=bool)
                again[np.unique(key, return_index=True)[1]] = False
                base = words.row_start[row]
                yield pa.record_batch({
                    "run": h.view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(row + at)),
                    "version": batch.column("version").take(pa.array(row + at)),
                    "place": ((s - base) << 32) | (e - base), "again": again})

    return run


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the word ranges listed beside them."""
    for batch in batches:
        texts, gone = batch.column("text").to_pylist(), batch.column("gone")
        removed = np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
            raw = np.frombuffer(texts[i].encode("utf-8"), dtype=np.uint8)
            words = hash_words(raw, np.array([0, len(raw)]))
            places = gone[i].values.to_numpy()
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, places >> 32, 1)
            np.add.at(change, places & 0xFFFFFFFF, -1)
            drop = np.cumsum(change)[:-1] > 0
            removed[i] = drop.sum()
            edge = np.flatnonzero(np.diff(np.concatenate([[False], drop, [False]]).astype(np.int8)))
            cut = np.append(words.start, len(raw))[edge]
            kept = np.concatenate([[0], cut, [len(raw)]]).reshape(-1, 2)
            texts[i] = b"".join(raw[x:y].tobytes() for x, y in kept).decode("utf-8")
        yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string()), "removed": removed})


def cut_repeated_passages(documents: DataFrame, run_words: int = RUN_WORDS, *, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each document without the passages that an earlier document, or the same one further up, already has.

    Runs of consecutive pieces of sentences of at least ``run_words`` words are hashed and joined
    over all documents.  The document with the smallest id keeps a run, and all
    others lose the words it covers.  Any repeat of at least ``run_words + 2 * PIECE_WORDS - 1``
    words holds such a run, wherever it begins and ends; at most ``PIECE_WORDS`` of its words stay at
    its start and as many at its end.  Repeats of fewer than ``run_words`` words, such as common lines, stay.

    Returns ``row`` (the input row as a struct), the remaining ``text`` and the number of
    ``removed`` words.  A null text stays null.  A document without an id is left as it is;
    rows that repeat an id are versions of one document and lose nothing to each other.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                            F.hash(text_col).alias("version"),
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_col]).alias("row"))
    runs = docs.where("doc_id is not null").select("doc_id", "version", "text").mapInArrow(
        _runs(run_words), "run long, doc_id long, version int, place long, again boolean")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"),
                                     F.max("again").alias("twice")).where("keeper < last or twice")
    # Read back from a table, the repeated runs no longer tie the join to one task a run: a hot run can be split.
    shared = stored(shared.select("run", "keeper"), "repeated-runs")
    gone = (runs.join(shared, "run").where("doc_id > keeper or again").groupBy("doc_id", "version")
            .agg(F.collect_list("place").alias("gone")))
    marked = docs.join(gone, ["doc_id", "version"], "left").select("row", "text", "gone")
    return marked.mapInArrow(_without, StructType([marked.schema["row"], marked.schema["text"],
                                                   StructField("removed", LongType())]))


def remove_repeated_passages(documents: DataFrame, run_words: int = RUN_WORDS, *, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """The documents with all their columns and the texts that :func:`cut_repeated_passages` leaves."""
    cut = cut_repeated_passages(documents, run_words, id_col=id_col, text_col=text_col)
    return cut.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in documents.columns])


def documents_without_repeats(spark, data_dir):
    """Every document's text without the passages that repeat an earlier one, and how many words went."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "text", F.col("removed").alias("removed_words"))
