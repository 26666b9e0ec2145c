"""Removing long byte strings that occur more than once, with a growing family
of suffix arrays.

A suffix array here holds the suffixes that start at synchronising places: of
all places in a window, the one whose next ``GRAM`` bytes hash lowest. Equal
windows pick the same place, so a sparse array finds every match of a window's
length. Each batch of documents gets an array of its own, sorted by the hash of
the suffixes' first bytes, and is merge-joined with the arrays already there.
Two arrays of one size are merged into one of twice that size, so a batch meets
only as many arrays as the logarithm of their number.

Suffixes that met are then compared window by window, byte for byte."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, pieces, written
from nimbuslake.llm.repeats import STRETCH, covered, names_again, stretches, with_removed
from nimbuslake.llm.words import U, joined_bytes, mix, runs_to_mask, window_names

GRAM = 32
PIECE_BYTES = 500_000
_BYTES = mix(np.arange(1, 257, dtype=U))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def suffixes(docs: DataFrame, width: int) -> DataFrame:
    """The synchronising suffixes of each text with the windows that chose them."""
    def run(batches):
        for rows in pieces(batches, "text", PIECE_BYTES):
            data, begin = joined_bytes(rows.column("text"))
            grams = window_names(_BYTES[data], GRAM)
            windows = window_names(_BYTES[data], width)
            names = _lowest(grams, width - GRAM + 1) if len(windows) else windows
            yield stretches(names, windows, begin, rows.column("id"), width, 1, grams[:len(names)] == names)
    return docs.select("id", "text").mapInArrow(run, STRETCH)


class SuffixIndex:
    """Suffix arrays of 1, 2, 4, ... batches, as tables in the shared folder."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index a batch of suffixes and note which of them match older ones or each other."""
        new = written(batch.repartition("name").sortWithinPartitions("name"), "suffixes")
        met = [level.select("name").join(new.select("name").distinct(), "name", "left_semi") for _, level in self.levels]
        self.matches.append(written(reduce(DataFrame.unionByName, [names_again(new), *met]), "matches"))
        size, merged = 1, [new]
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        if size > 1:
            new = written(reduce(DataFrame.unionByName, merged).repartition("name").sortWithinPartitions("name"), "suffixes")
        self.levels.append((size, new))

    def matching(self) -> DataFrame:
        """All suffixes that met an equal one."""
        every = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        names = reduce(DataFrame.unionByName, self.matches)
        return every.join(names.distinct(), "name", "left_semi")


def _cut(rows: pa.RecordBatch):
    texts = rows.column("text")
    last = (-1, b"")

    def take(k: int, at: int, length: int) -> bytes:
        nonlocal last
        if last[0] != k:
            last = (k, texts[k].as_buffer().to_pybytes())
        return last[1][at:at + length]
    return take


def _window_hashes(width: int):
    def hashes(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in parts], np.int64)
        windows = window_names(_BYTES[np.frombuffer(b"".join(parts), np.uint8)], width)
        count, begin = sizes - width + 1, np.cumsum(sizes) - sizes
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
        return windows[at], np.r_[0, np.cumsum(count)]
    return hashes


def without_repeated_bytes(docs: DataFrame, width: int = 400, batches: int = 2, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes
    left) for each document.

    A byte goes if a string of ``width`` bytes around it starts anywhere else
    too, in any document. Strings are judged on the texts as they come in and
    never cross documents. A null text is empty. Ids are distinct integers.
    The documents enter the index in ``batches`` parts, by a hash of their id."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    index = SuffixIndex()
    for k in range(batches):
        index.add(suffixes(docs.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k), width))
    ranges = covered(docs, index.matching(), width, _cut, _window_hashes(width), False)

    def make(rows: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for t, spans in zip(rows.column("text"), rows.column("ranges").to_pylist(), strict=True):
            data = np.frombuffer(t.as_buffer() if t.is_valid else b"", np.uint8)
            gone = np.zeros(len(data), bool)
            if spans:
                gone = runs_to_mask(np.array([s["first"] for s in spans]), np.array([s["last"] for s in spans]), len(data))
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()))
            out["kept"].append(data[~gone].tobytes())
        return out

    fields = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return with_removed(docs, ranges, make, fields).drop("text")


def document_byte_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur twice."""
    return without_repeated_bytes(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
