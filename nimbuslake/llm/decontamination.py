"""Finding benchmark passages in training documents with suffix arrays.

Every piece of the corpus gets a suffix array over its words, sorted by the
first ``window`` words of each suffix. Suffixes that run into a word no
benchmark item holds cannot match and are left out. Each passage of each item
is looked up by binary search; its range in the array holds all places where
it occurs verbatim, and places that follow each other on one diagonal join
into longer matches. Documents never leave their partition, so nothing is
shuffled.

The benchmark is sent to the executors in blocks of at most ``block_bytes``
of text; a larger one takes one pass over the documents for each block."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import add_columns, documents, written
from nimbuslake.llm.words import NOT_ALNUM, mask_to_runs, runs_to_mask, words_of

WINDOW = 13
BLOCK_BYTES = 16_000_000
FIELDS = {"bench_words": "bigint", "bench_hits": "array<struct<first:int,last:int>>", "bench_items": "array<string>",
          "bench_longest": "struct<words:int,item:string,at:int>"}


class Passages(NamedTuple):
    vocabulary: np.ndarray  #: sorted names of the items' words; a word's id is its index + 1
    keys: dict[int, np.ndarray]  #: by length in words: sorted distinct passages, as packed ids
    owners: dict[int, list[list[tuple[int, int]]]]  #: the (item, word position) pairs each passage comes from
    items: list[str]


def _packed(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ids from each place on, as byte strings that sort as they do."""
    rows = np.ascontiguousarray(ids[at[:, None] + np.arange(length)].astype(">u4"))
    return rows.view(f"S{4 * length}").ravel()


def passages_of(items: list[tuple[str, str | None]], window: int = WINDOW) -> Passages:
    """What to look for: each ``window``-word passage of an item, or the whole
    of a shorter one. An item without words has no passage."""
    words = words_of(pa.array([t for _, t in items], pa.large_string()), NOT_ALNUM, lower=True)
    vocabulary = np.unique(words.name)
    ids = np.searchsorted(vocabulary, words.name) + 1
    found: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
    for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        length = min(int(b - a), window)
        if length:
            for j, key in enumerate(_packed(ids, np.arange(a, b - length + 1), length).tolist()):
                found.setdefault(length, {}).setdefault(key, []).append((k, j))
    keys = {n: np.array(sorted(group), f"S{4 * n}") for n, group in found.items()}
    owners = {n: [group[k] for k in sorted(group)] for n, group in found.items()}
    return Passages(vocabulary, keys, owners, [i for i, _ in items])


def find_passages(passages: Passages, texts: pa.Array) -> dict[str, list]:
    """For each text: its number of words, the runs of words inside any
    occurrence, the items found, and the longest match with its place."""
    words = words_of(texts, NOT_ALNUM, lower=True)
    doc, total = words.doc(), len(words.name)
    ids = np.zeros(total + len(texts) + 1, np.int64)  # a zero after each document ends all matches there
    if len(passages.vocabulary) and total:
        at = np.minimum(np.searchsorted(passages.vocabulary, words.name), len(passages.vocabulary) - 1)
        ids[np.arange(total) + doc] = np.where(passages.vocabulary[at] == words.name, at + 1, 0)
    known, breaks = np.flatnonzero(ids), np.flatnonzero(ids == 0)
    left = breaks[np.searchsorted(breaks, known)] - known
    hit = np.zeros(total, bool)
    items: dict[int, set[str]] = {}
    best: dict[int, tuple[int, int, str]] = {}
    for length, keys in passages.keys.items():
        place = known[left >= length]
        suffixes = _packed(ids, place, length)
        order = np.argsort(suffixes, kind="stable")
        suffixes, place = suffixes[order], place[order]
        place = place - np.searchsorted(words.first[1:] + np.arange(len(texts)), place)  # back to word numbers
        low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        covered = place[runs_to_mask(low, high, len(place))]
        hit |= runs_to_mask(covered, covered + length, total)
        by_item: dict[int, list[tuple[np.ndarray, int]]] = {}
        for k in np.flatnonzero(high > low):
            for item, position in passages.owners[length][k]:
                by_item.setdefault(item, []).append((place[low[k]:high[k]], position))
        for item, parts in by_item.items():
            where = np.concatenate([p for p, _ in parts])
            diagonal = where - np.concatenate([np.full(len(p), j) for p, j in parts])
            where = where[np.lexsort((where, diagonal))]
            diagonal = np.sort(diagonal)
            begin = np.flatnonzero(np.r_[True, (np.diff(diagonal) != 0) | (np.diff(where) != 1)])
            for start, n in zip(where[begin].tolist(), np.diff(np.r_[begin, len(where)]).tolist(), strict=True):
                d = int(doc[start])
                items.setdefault(d, set()).add(passages.items[item])
                best[d] = max(best.get(d, (0, 0, "")), (n + length - 1, -start, passages.items[item]))
    hits: list[list] = [[] for _ in range(len(texts))]
    for d in items:
        a = int(words.first[d])
        runs = mask_to_runs(hit[a:words.first[d + 1]])
        hits[d] = [{"first": int(x), "last": int(y)} for x, y in zip(*runs, strict=True)]
    longest = [{"words": best[d][0], "item": best[d][2], "at": -best[d][1] - int(words.first[d])} if d in best else None
               for d in range(len(texts))]
    return {"bench_words": np.diff(words.first), "bench_hits": hits,
            "bench_items": [sorted(items.get(d, ())) for d in range(len(texts))], "bench_longest": longest}


def _joined(old: dict[str, list], new: dict[str, list]) -> dict[str, list]:
    """What two blocks of the benchmark found in the same texts."""
    hits = []
    for a, b in zip(old["bench_hits"], new["bench_hits"], strict=True):
        runs: list[dict] = []
        for r in sorted([*a, *b], key=lambda r: r["first"]):
            if runs and r["first"] <= runs[-1]["last"]:
                runs[-1] = {"first": runs[-1]["first"], "last": max(runs[-1]["last"], r["last"])}
            else:
                runs.append(r)
        hits.append(runs)
    size = lambda m: m["words"] if m else 0
    return {"bench_words": new["bench_words"], "bench_hits": hits,
            "bench_items": [sorted({*a, *b}) for a, b in zip(old["bench_items"], new["bench_items"], strict=True)],
            "bench_longest": [max(a, b, key=size) for a, b in zip(old["bench_longest"], new["bench_longest"], strict=True)]}


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                           item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what each text shares verbatim with the benchmark:
    ``bench_words`` (its words), ``bench_hits`` (runs of words inside a shared
    passage, end excluded), ``bench_items`` and ``bench_longest``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z read as a-z. A null text has no words. Repeated items count once;
    items with a null id or text are never found. Columns named as the new
    ones are replaced."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("t")).dropna()
    size = items.agg(F.sum(F.octet_length("t") + 16)).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        mine = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block)
        passages = passages_of([tuple(r) for r in mine.distinct().collect()], window)

        def make(piece, passages=passages, block=block):
            new = find_passages(passages, piece.column(text))
            if block:
                new = _joined({n: piece.column(n).to_pylist() for n in FIELDS}, new)
            return new

        docs = add_columns(docs, make, FIELDS, text)
        if block < blocks - 1:
            docs = written(docs, "benchmark-matches")
    return docs


def _share(hits: str) -> F.Column:
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05, **options) -> DataFrame:
    """The documents of which less than ``least_share`` of the words lie in
    benchmark passages, with their own columns."""
    found = with_benchmark_matches(docs, benchmark, **options).withColumn("bench_hit", _share("bench_hits"))
    bad = (F.col("bench_hit") > 0) & (F.col("bench_hit") >= least_share * F.col("bench_words"))
    return found.where(~bad).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words
    those cover, and whether that is a twentieth of the words or more."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = with_benchmark_matches(docs, benchmark).withColumn("n_hit", _share("bench_hits"))
    return found.select(
        "doc_id", F.col("bench_words").alias("n_words"), "n_hit", F.size("bench_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "bench_items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("bench_words"))).alias("contaminated"),
        F.col("bench_longest.words").alias("longest_match"), F.col("bench_longest.item").alias("longest_item"))
