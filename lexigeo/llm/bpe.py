"""Byte-level BPE encoding and decoding with public rank files."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lexigeo.llm.wordhash import text_slices
from lexigeo.sources.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 600_000
MERGED_BYTES = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (which are the ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[np.ndarray]:
    """Token ids of each pre-token: the pair with the lowest rank merges first, the leftmost of equals.

    The pieces lie end to end and share one queue, which does not change the order
    of merges within any of them.  Parts form a linked list over byte positions, and the
    positions where a pair starts wait in one bucket per merge rank.  Two levels
    of bitmaps show which buckets are in use: a set bit of ``top`` stands for a word of
    ``low`` with a set bit, and that for a bucket, so finding the lowest set bit twice
    gives the next rank.  A merge adds its new pairs and leaves the old ones where
    they are; an entry whose pair has changed since is skipped.  Work grows
    as n log n, whatever the pieces hold.
    """
    text = b"".join(pieces)
    n = len(text)
    ends = np.cumsum([len(p) for p in pieces])
    compact = list if n <= MERGED_BYTES else lambda values: array("q", values)
    token = compact(ranks[text[i : i + 1]] for i in range(n))
    after = compact(range(1, n + 1))
    before = np.arange(-1, n - 1)
    before[np.concatenate([[0], ends[:-1]])] = -1
    before = compact(before.tolist())
    get = ranks.get
    pair = compact(get(text[i : i + 2], -1) if before[i + 1] >= 0 else -1 for i in range(n - 1))
    pair.append(-1)

    top, low = 0, {}
    buckets: dict[int, list[int]] = {}
    for i in range(n - 1, -1, -1):
        if pair[i] >= 0:
            buckets.setdefault(pair[i], []).append(i)
    for rank in buckets:
        low[rank >> 8] = low.get(rank >> 8, 0) | 1 << (rank & 255)
        top |= 1 << (rank >> 8)
    unsorted = set()
    while top:
        word = (top & -top).bit_length() - 1
        bits = low[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        if rank in unsorted:
            bucket.sort(reverse=True)
            unsorted.discard(rank)
        lower = False
        while bucket and not lower:
            i = bucket.pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            token[i], token[gone], pair[gone], pair[i] = rank, -1, -1, -1
            fresh = ()
            if end < n and before[end] >= 0:
                before[end] = i
                new = pair[i] = get(text[i : after[end]], -1)
                if new >= 0:
                    fresh = ((new, i),)
            left = before[i]
            if left >= 0:
                new = pair[left] = get(text[left:end], -1)
                if new >= 0:
                    fresh += ((new, left),)
            for new, at in fresh:
                waiting = buckets.get(new)
                if waiting is None:
                    buckets[new] = [at]
                    low[new >> 8] = low.get(new >> 8, 0) | 1 << (new & 255)
                    top |= 1 << (new >> 8)
                else:
                    waiting.append(at)
                    unsorted.add(new)
                lower |= new < rank
        if not bucket:
            del buckets[rank]
            low[word] &= ~(1 << (rank & 255))
            if not low[word]:
                top &= ~(1 << word)
    ids = np.array(token, dtype=np.int64)
    kept = np.flatnonzero(ids >= 0)
    return np.split(ids[kept].astype("<u4"), np.searchsorted(kept, ends[:-1]))


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, and decodes them.

    Remembers the ids of a bounded number of short pre-tokens.  When the memory is
    full it becomes the older generation, from which pre-tokens that come again are
    taken over.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; new pre-tokens of all texts are merged together."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.older, self.known = {p: ids for p, ids in self.known.items() if len(p) <= 64}, {}
        new, size = [], 0
        for piece in set(chain.from_iterable(split)).difference(self.known):
            raw = piece.encode("utf-8")
            ids = self.older.get(piece)
            if ids is None and raw in self.ranks:
                ids = self.ranks[raw].to_bytes(4, "little")
            if ids is not None:
                self.known[piece] = ids
                continue
            if new and size + len(raw) > MERGED_BYTES:
                self._merge(new)
                new, size = [], 0
            new.append((piece, raw))
            size += len(raw)
        if new:
            self._merge(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def _merge(self, new: list[tuple[str, bytes]]) -> None:
        for (piece, _), ids in zip(new, merge_pieces([raw for _, raw in new], self.ranks)):
            self.known[piece] = ids.tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoded(ranks, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for at, n, _, _ in text_slices(batch.column("text")):
                part = batch.slice(at, n)
                rows = []
                for ids in encoder.encode([text or "" for text in part.column("text").to_pylist()]):
                    again = hashlib.sha256(encoder.decode(ids)).hexdigest()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), again,
                                 np.frombuffer(ids, "<u4").astype(np.int32) if with_ids else None))
                n, digest, decoded, ids = zip(*rows)
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(n, pa.int64()),
                           "ids_sha256": pa.array(digest), "decoded_sha256": pa.array(decoded)}
                yield pa.record_batch(columns | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if with_ids else {}))

    return run


def encode_documents(documents: DataFrame, rank_file: str, with_ids: bool = False, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    The driver reads the rank file (under 1 MB) and sends it to the tasks.  Returns per
    input row the id, ``n_tokens``, ``ids_sha256`` (SHA-256 of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded bytes)
    and, with ``with_ids``, the ``ids``.  A null text is empty and has no tokens.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    rows = documents.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return rows.mapInArrow(_encoded(ranks, with_ids), schema).withColumnRenamed("doc_id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
