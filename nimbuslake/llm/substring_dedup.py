"""Removing long word sequences that an earlier document already has.

Texts are recompressed: runs of one symbol, then pairs of neighbouring symbols,
are replaced by new symbols, round after round. A new symbol's name is a hash
of what it replaces, so all tasks name alike, and which pairs are replaced
depends only on the symbols themselves. Two copies of a passage therefore get
the same symbols except near its ends. How far the surroundings can have
influenced a symbol is kept with it. Each window of words is named by one
high-level symbol that only the window's own words decide; Spark brings windows
of one name together and compares them word by word.

A window without such a symbol (a long run of one word, say) is named by all of
its words, so every window is compared with its equals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, pieces, written
from nimbuslake.llm.repeats import STRETCH, covered, repeated_names, stretches, with_removed
from nimbuslake.llm.words import U, mix, runs_to_mask, window_names, words_of

ROUNDS = 5


def recompress(name: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols of the texts after ``rounds`` rounds: their names, sizes in
    words, and the words from ``low`` to ``high`` that decided on them. A
    symbol that the end of its text decided on reaches beyond it."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    low, high, size = np.arange(len(name)), np.arange(1, len(name) + 1), np.ones(len(name), np.int64)
    for step in range(rounds + 1):
        if len(name) < 2:
            break
        same_doc = doc[1:] == doc[:-1]
        before = np.r_[first[doc[0]] - 1, np.where(same_doc, low[:-1], first[doc[1:]] - 1)]
        after = np.r_[np.where(same_doc, high[1:], first[doc[:-1] + 1] + 1), first[doc[-1] + 1] + 1]
        if step == 0:  # runs of one word
            begin = np.flatnonzero(np.r_[True, ~same_doc | (name[1:] != name[:-1])])
            last = np.r_[begin[1:], len(name)] - 1
            times = last - begin + 1
            low, high, size = before[begin], after[last], np.add.reduceat(size, begin)
            name, doc = np.where(times > 1, mix(name[begin], times.astype(U)), name[begin]), doc[begin]
            continue
        right = (mix(name, step) & U(1)).astype(bool)
        joins = np.r_[~right[:-1] & right[1:] & same_doc, False]
        second = np.r_[False, joins[:-1]]
        low = np.where(right & ~second, before, low)
        high = np.where(~right & ~joins, after, high)
        partner = np.flatnonzero(joins) + 1
        name, size = name.copy(), size.copy()
        name[partner - 1] = mix(name[partner - 1], name[partner])
        size[partner - 1] += size[partner]
        high[partner - 1] = high[partner]
        name, size, low, high, doc = (x[~second] for x in (name, size, low, high, doc))
    return name, size, low, high


def name_windows(name: np.ndarray, first: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """For the window that starts at each word, the symbol it is named by: of
    those its words decide on, one of three words or more if there is one, and
    then the one with the smallest name."""
    symbol, size, low, high = recompress(name, first)
    rank = (mix(symbol) >> U(1)) | ((size < 3).astype(U) << U(63))
    place = np.arange(len(windows))
    a, b = np.searchsorted(low, place), np.searchsorted(high, place + width, "right")
    out = mix(windows, 1)
    level, reach = rank, 1
    most = int((b - a).max(initial=0))
    while reach <= most:
        mine = np.flatnonzero((b - a >= reach) & (b - a < 2 * reach))
        out[mine] = np.minimum(level[a[mine]], level[b[mine] - reach])
        level = np.minimum(level[:-reach], level[reach:]) if len(level) > reach else level
        reach *= 2
    return out


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for rows in pieces(batches, "text"):
            words = words_of(rows.column("text"))
            windows = window_names(words.name, width)
            names = name_windows(words.name, words.first, windows, width) if len(windows) else windows
            yield stretches(names, windows, words.first, rows.column("id"), width)
    return docs.select("id", "text").mapInArrow(run, STRETCH)


def _cut(rows: pa.RecordBatch):
    texts = rows.column("text")
    last = (-1, [])

    def take(k: int, at: int, length: int) -> bytes:
        nonlocal last
        if last[0] != k:
            last = (k, (texts[k].as_py() or "").encode().split())
        return b" ".join(last[1][at:at + length])
    return take


def _window_hashes(width: int):
    def hashes(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(pa.array(parts, pa.binary()).cast(pa.large_string()))
        windows, count = window_names(words.name, width), np.diff(words.first) - width + 1
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.first[:-1], count)
        return windows[at], np.r_[0, np.cumsum(count)]
    return hashes


def without_repeats(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined
    by blanks) for each document.

    A word goes if a window of ``width`` consecutive words around it also
    starts in a document with a smaller id. Windows are judged on the texts as
    they come in. A null text has no words. Ids are distinct integers."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    shared = repeated_names(written(_stretches(docs, width), "word-stretches"))
    ranges = covered(docs, shared, width, _cut, _window_hashes(width), True)

    def make(rows: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for t, spans in zip(rows.column("text").to_pylist(), rows.column("ranges").to_pylist(), strict=True):
            words = (t or "").encode().split()
            gone = 0
            out["n_words"].append(len(words))
            if spans:
                mask = runs_to_mask(np.array([s["first"] for s in spans]), np.array([s["last"] for s in spans]), len(words))
                gone = int(mask.sum())
                words = [w for w, g in zip(words, mask.tolist(), strict=True) if not g]
            out["n_removed"].append(gone)
            out["kept"].append(b" ".join(words).decode())
        return out

    return with_removed(docs, ranges, make, {"n_words": "bigint", "n_removed": "bigint", "kept": "string"}).drop("text")


def document_word_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    return without_repeats(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
