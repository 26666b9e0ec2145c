"""Packing tokenized documents into training sequences.

Documents are cut into pieces no longer than a sequence. The pieces are dealt
at random into groups of a bounded size, and each group is packed by a vector
best-fit: a sequence has a capacity of tokens, of documents and of attention
cost (the sum of squared piece lengths), and each piece, largest first, goes to
the open sequence that fits it under all three and scores best. A group holds
thousands of sequences, of which only the last few stay partly empty."""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, pieces, written

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 300_000
_CHUNK = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_OTHER_SPACE = re.compile(r"[^\S \t-\r]")


class Capacity(NamedTuple):
    """What one sequence can hold."""
    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2


class _Tokens(dict):
    """Token ids of chunks of text, as little-endian 32-bit bytes."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids = np.array(self.encoding.encode_ordinary(chunk), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """No token spans the start of a run of blanks after another character,
        so the text is cut there and equal chunks are encoded once."""
        if _OTHER_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> _Tokens:
    return _Tokens(ranks)


def token_pieces(docs: DataFrame, ranks_file: str, most: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, cut into pieces.

    Only documents of more than ``most`` tokens are cut, so that all pieces but
    the first are full. A null text counts as empty. Gives ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def run(batches):
        tokens = _tokens(ranks)
        for rows in pieces(batches, text):
            owner, cut = [], []
            for k, t in enumerate(rows.column(text).to_pylist()):
                ids = tokens.encode(t or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % most + 1, n + 1, most)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a:4 * b]
                    owner.append(k)
                    cut.append((i, a, b - a, zlib.crc32(part), *([np.frombuffer(part, "<i4")] if with_ids else [])))
            columns = [rows.column(doc_id).take(pa.array(owner, pa.int32()))]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns += [pa.array(list(c), t) for c, t in zip(zip(*cut, strict=True), types)]
            yield pa.RecordBatch.from_arrays(columns, names=schema_names)

    schema_names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    return docs.select(doc_id, text).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity, weights: tuple[float, float, float] = (1, 0, 0),
             rule: str = "norm") -> np.ndarray:
    """The sequence number of each piece.

    ``rule`` "norm" takes the sequence with the least weighted norm of what
    would stay free, "dot" the one with the largest weighted dot product of
    the piece's needs and what is free. Needs and residuals are shares of the
    capacity. Ties go to the oldest sequence."""
    full = np.array(capacity, float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if len(lengths) and (needs > full).any():
        raise ValueError("a piece alone exceeds the capacity of a sequence")
    weight = np.array(weights, float)
    order = np.argsort(-lengths, kind="stable")
    least = needs.min(axis=0) if len(lengths) else full
    free, number = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    n_open = n_used = 0
    out = np.empty(len(lengths), np.int64)
    for k in order:
        need, room = needs[k], free[:n_open]
        fits = np.flatnonzero((room >= need).all(axis=1))
        if len(fits):
            left = room[fits] / full
            score = ((left - need / full) ** 2 @ weight) if rule == "norm" else -(left * (need / full) @ weight)
            at = fits[np.argmin(score)]
        else:
            at = n_open
            free[at], number[at] = full, n_used
            n_open, n_used = n_open + 1, n_used + 1
        free[at] -= need
        out[k] = number[at]
        if (free[at] < least).any():  # nothing fits any more: close it
            free[at:n_open - 1], number[at:n_open - 1] = free[at + 1:n_open].copy(), number[at + 1:n_open].copy()
            n_open -= 1
    return out


def packed(cut: DataFrame, capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1, 0, 0),
           rule: str = "norm", group_tokens: int = 8_000_000) -> DataFrame:
    """``cut`` (pieces with a ``length``) with ``sequence_id`` and ``offset``,
    the place in that sequence."""
    total = cut.agg(F.sum("length")).first()[0] or 0
    groups = 1 + total // group_tokens
    kept = [c for c in cut.columns if c not in ("sequence_id", "offset")]
    dealt = cut.select(*kept, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group"))
    schema = ", ".join(f"{c} {cut.schema[c].dataType.simpleString()}" for c in kept) + ", sequence_id bigint, offset bigint"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False, kind="stable")
        lengths = rows["length"].to_numpy()
        number = best_fit(lengths, capacity, weights, rule)
        rows["sequence_id"] = int(rows["_group"].iloc[0]) * (1 << 32) + number
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - lengths
        return rows.drop(columns="_group")

    return dealt.groupBy("_group").applyInPandas(pack, schema)


def token_sequences(docs: DataFrame, ranks_file: str, capacity: Capacity = Capacity(), **options) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its token ``ids`` and
    the lengths of the pieces in them, in order."""
    cut = written(token_pieces(docs, ranks_file, capacity.tokens, with_ids=True, **options), "token-pieces")
    part = F.struct("offset", "length", "ids")
    rows = F.sort_array(F.collect_list(part))
    return (packed(cut, capacity).groupBy("sequence_id").agg(rows.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths")))


def packing_layout(docs: DataFrame, ranks_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed(written(token_pieces(docs, ranks_file, capacity.tokens), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as best-fit finds."""
    return packing_layout(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
