"""Finding every repeated window of a fixed length in a corpus, exactly.

A caller names each window after some part of its own content, so equal windows
have equal names wherever they are, and neighbouring windows mostly share one.
A *stretch* is a run of windows of one name in one text. Almost all text is
settled by comparing stretches as a whole; only where one name covers different
stretches are their contents brought together and compared window by window."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import add_columns, pieces, sorted_groups, written
from nimbuslake.llm.words import U, mask_to_runs, mix

STRETCH = "id bigint, name bigint, content bigint, at bigint, size bigint, inner boolean"


def stretches(name: np.ndarray, windows: np.ndarray, first: np.ndarray, ids: pa.Array, width: int,
               gap: int = 0, chosen: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per stretch: ``at`` is its first window in the text and ``size``
    its number of windows.

    ``name`` and ``windows`` hold, for each place, the name and the hash of the
    window that starts there; ``first`` is where each text starts. Windows that
    would cross the end of a text are left out, as is a ``gap`` after each text.

    ``chosen`` says whether a window is named by what it starts with. If so,
    and the next window has the same name, that part comes again at once, and
    the stretch may repeat a window within itself: ``inner``."""
    count = np.maximum(np.diff(first) - gap - width + 1, 0)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[:-1], count)
    doc, name = np.repeat(np.arange(len(count)), count), name[start]
    begin = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else doc
    size = np.diff(np.r_[begin, len(doc)])
    within = (np.arange(len(doc)) - np.repeat(begin, size)).astype(U)
    content = np.add.reduceat(mix(windows[start], within), begin) if len(begin) else np.empty(0, U)
    inner = np.zeros(len(begin), bool)
    if chosen is not None and len(begin):
        ends = np.zeros(len(doc), bool)
        ends[begin + size - 1] = True
        inner = np.logical_or.reduceat(chosen[start] & ~ends, begin)
    signed = lambda x: pa.array(x.astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(doc[begin])), signed(name[begin]), signed(content), signed(start[begin] - first[doc[begin]]),
         signed(size), pa.array(inner)], names=["id", "name", "content", "at", "size", "inner"])


def _open_stretches(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct stretches with their first place and count, and those to compare window by window."""
    place = F.struct("id", "at", "size")
    distinct = shared.groupBy("name", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"),
                                                     F.max("inner").alias("inner"))
    mixed = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"), F.max("inner").alias("inner"))
    mixed = mixed.where("kinds > 1 or inner").select("name")
    return distinct, distinct.join(mixed, "name")


def covered(docs: DataFrame, shared: DataFrame, width: int, cut: Callable, window_hashes: Callable,
            earlier_only: bool) -> DataFrame:
    """(id, ranges): the parts of each text that repeated windows cover, as
    first and end place.

    ``shared`` holds the stretches whose names occur more than once. A window
    counts as repeated if it also starts anywhere else or, with
    ``earlier_only``, in a text with a smaller id. ``cut(rows)`` gives a
    function from (row, at, length) to the bytes of that part of a text, and
    ``window_hashes(list of bytes)`` the hashes of all windows in such parts,
    and where each part's begin."""
    shared = written(shared, "shared-stretches")
    distinct, compare = _open_stretches(shared)
    wanted = compare.groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("name", "content", "first.at", "first.size")).alias("parts"))

    def contents(batches):
        for rows in pieces(batches, "text"):
            take, out = cut(rows), []
            for k, (i, parts) in enumerate(zip(rows.column("id").to_pylist(), rows.column("parts").to_pylist(), strict=True)):
                out += [(p["name"], p["content"], i, take(k, p["at"], p["size"] + width - 1)) for p in parts or ()]
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["name", "content", "id", "data"])

    def repeated(batches):
        for table in sorted_groups(batches, ["name"]):
            hashes, first = window_hashes(table.column("data").to_pylist())
            part = np.repeat(np.arange(table.num_rows), np.diff(first))
            key = mix(hashes, table.column("name").to_numpy().view(U)[part])
            owner = table.column("id").to_numpy()[part]
            order = np.lexsort((owner, key))
            new = np.r_[True, key[order][1:] != key[order][:-1]] if len(order) else np.empty(0, bool)
            begin = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            hit = np.zeros(len(order), bool)
            hit[order] = (owner[order][begin][group] < owner[order] if earlier_only
                          else np.diff(np.r_[begin, len(order)])[group] > 1)
            apart = np.zeros(len(hit) + table.num_rows, bool)  # a gap after each part, so that no run crosses
            apart[np.arange(len(hit)) + part] = hit
            low, high = mask_to_runs(apart)
            base = first[:-1] + np.arange(table.num_rows)
            row = np.searchsorted(base, low, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(table.column(c).combine_chunks().take(pa.array(row)) for c in ("name", "content")),
                 pa.array(low - base[row]), pa.array(high - base[row])],
                names=["name", "content", "low", "high"])

    # a left join, as in with_removed(): both read one exchange of the texts
    sliced = docs.join(wanted, "id", "left").select("id", "text", "parts").mapInArrow(contents, "name bigint, content bigint, id bigint, data binary")
    partly = (sliced.repartition("name").sortWithinPartitions("name")
              .mapInArrow(repeated, "name bigint, content bigint, low bigint, high bigint"))
    known = shared.join(distinct, ["name", "content"])
    whole = F.col("first.id") < F.col("id") if earlier_only else F.col("n") > 1
    span = lambda low, high: F.struct((F.col("at") + low).alias("first"), (F.col("at") + high + width - 1).alias("last"))
    all_of = known.where(whole).select("id", span(F.lit(0), F.col("size")).alias("range"))
    part_of = known.where(~whole).select("id", "name", "content", "at").join(partly, ["name", "content"]).select(
        "id", span(F.col("low"), F.col("high")).alias("range"))
    return all_of.unionByName(part_of).groupBy("id").agg(F.collect_list("range").alias("ranges"))


def with_removed(docs: DataFrame, ranges: DataFrame, make: Callable[[pa.RecordBatch], dict], fields: dict[str, str]) -> DataFrame:
    """``docs`` with the columns that ``make`` derives from each text and its ``ranges``."""
    joined = docs.join(ranges, "id", "left")
    return add_columns(joined, make, fields, "text").drop("ranges")


def names_again(found: DataFrame) -> DataFrame:
    """The names of which ``found`` has more than one window at different places."""
    count = found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"))
    return count.where("n > 1 or inner").select("name")


def repeated_names(found: DataFrame) -> DataFrame:
    """The stretches with such a name."""
    return found.join(names_again(found), "name", "left_semi")
