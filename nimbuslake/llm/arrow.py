"""Running numpy code over document tables in bounded pieces.

Texts arrive in Arrow batches whose size in bytes nobody bounds, so every
batch is cut into pieces of a few megabytes before any array is built on it.
One text longer than a piece is a piece of its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from nimbuslake.sources.storage import new_work_dir

PIECE_BYTES = 2_000_000
PIECE_ROWS = 50_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def free_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, for columns that exist only for a while."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared working folder and read back:
    later steps start from the files, also after an executor is lost."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + PIECE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict], fields: dict[str, str],
                text: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` (its ``keep`` columns, all by default) with the columns that
    ``make`` computes for each piece, as lists or arrays by name. A new column
    replaces an old one of the same name."""
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    new = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = {f.name: to_arrow_type(f.dataType) for f in new.fields}

    def run(batches):
        for piece in pieces(batches, text):
            made = make(piece)
            columns = [piece.column(c) for c in kept]
            columns += [c if isinstance(c := made[n], pa.Array) else pa.array(c, types[n]) for n in fields]
            yield pa.RecordBatch.from_arrays(columns, names=kept + list(fields))

    return df.mapInArrow(run, schema) if keep is None else df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that each hold whole groups of rows equal in ``keys``, from
    batches sorted by them. A group that crosses batches is put together, so
    many small groups share one table and one pass of numpy code."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
            if open_rows:
                new[0] |= open_rows[-1].column(k)[-1].as_py() != v[0]
        cuts = np.flatnonzero(new)
        if len(cuts):
            if open_rows or cuts[-1]:
                yield pa.Table.from_batches([*open_rows, batch.slice(0, int(cuts[-1]))])
            open_rows = [batch.slice(int(cuts[-1]))]
        else:
            open_rows.append(batch)
    if open_rows:
        yield pa.Table.from_batches(open_rows)
