"""Writing and reading tables of many small partitions.

Hadoop's local file system starts a process for every file and folder it makes,
which costs far more than a file of a few rows. There each Spark task writes the
files of its rows itself. Names and layout are those of a partitioned table, so
Spark reads the result like any other. But its reader takes several times as long
to open such a file as the file's rows need, so where small files are many, tasks
read them directly too."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from nimbuslake.functions.shipping import ship_by_value
from nimbuslake.sources.storage import Files

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that a partitioned table writes as %XX in folder names.
ESCAPED = {c: f"%{c:02X}" for c in [*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^")]}


def partition_folder(columns: list[str], values: tuple) -> str:
    """``a=1/b=x`` for a partition; NULL and '' share the default partition's name."""
    texts = ["" if v is None else str(v).translate(ESCAPED) for v in values]
    return "/".join(f"{c}={t or DEFAULT_PARTITION}" for c, t in zip(columns, texts, strict=True))


class _ParquetFile:
    def __init__(self, path: str, schema: pa.Schema):
        self.writer = pq.ParquetWriter(path, schema, use_dictionary=False, store_schema=False)

    def write(self, rows: pa.RecordBatch) -> None:
        self.writer.write_batch(rows)

    def close(self) -> None:
        self.writer.close()


class _TextFile:
    """One line per row of a single text column; NULL gives an empty line."""

    def __init__(self, path: str, schema: pa.Schema):
        self.out = open(path, "w", encoding="utf-8", newline="")

    def write(self, rows: pa.RecordBatch) -> None:
        self.out.writelines(f"{line or ''}\n" for line in rows.column(0).to_pylist())

    def close(self) -> None:
        self.out.close()


KINDS = {"parquet": (_ParquetFile, ".parquet"), "text": (_TextFile, ".txt")}


def _file_writer(root: str, columns: list[str], kind: type, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's part: rows come sorted by partition, so one file is open at a time."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = name.format(task=task.partitionId())
        draft = f".{file_name}.{task.taskAttemptId()}"
        files, folder, out = 0, None, None

        def finish() -> None:
            out.close()
            # A repeated task replaces the files of its first attempt.
            os.replace(f"{folder}/{draft}", f"{folder}/{file_name}")

        for batch in batches:
            start, rows = 0, batch.drop_columns(columns)
            for values, run in groupby(zip(*[batch.column(c).to_pylist() for c in columns], strict=True)):
                n = sum(1 for _ in run)
                target = f"{root}/{partition_folder(columns, values)}"
                if target != folder:
                    if out:
                        finish()
                    files, folder = files + 1, target
                    os.makedirs(folder, exist_ok=True)
                    out = kind(f"{folder}/{draft}", rows.schema)
                out.write(rows.slice(start, n))
                start += n
        if out:
            finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def writing_tasks(spark: SparkSession) -> int:
    """How many tasks to deal many small files over: enough for every core, whatever their bytes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists",
                      fmt: str = "parquet", name: str | None = None) -> None:
    """Write rows partitioned by ``columns``; each task makes one file for each of its partitions.

    On local and mounted disks the files are written beside ``path`` and moved
    into it once all are complete; what ``overwrite`` replaces stays in a
    ``.replaced-*`` folder. Other file systems get Spark's own writer.

    ``name`` (local disks only) is the name of every file. A partition that has a
    file of that name keeps it, so the same rows can be appended again without
    repeating any, if all rows of a partition are in one task."""
    files = Files(df.sparkSession)
    if files.local_path(path) is None:
        df.write.format(fmt).mode(mode).partitionBy(*columns).save(path)
        return
    path, tag = path.rstrip("/"), uuid.uuid4().hex[:12]
    if mode == "errorifexists" and files.exists(path):
        raise FileExistsError(path)
    kind, suffix = KINDS[fmt]
    staging = f"{path}.writing-{tag}"
    write = _file_writer(files.local_path(staging), columns, kind, (name or "part-{task:05d}-" + tag) + suffix)
    df.sortWithinPartitions(*columns).mapInArrow(write, "files BIGINT").agg(F.sum("files")).collect()
    files.write_text(f"{staging}/_SUCCESS", "")
    if mode == "overwrite" and files.exists(path):
        files.rename(path, f"{path}.replaced-{tag}")
    files.move_tree(staging, path, suffix)
    files.delete(staging)


MANY_FILES, SMALL_FILE, BATCH_BYTES = 1000, 1 << 20, 1 << 24


def data_files(folder: str) -> Iterator[os.DirEntry]:
    """The data files under a folder; names that start with . or _ are no data."""
    with os.scandir(folder) as entries:
        for e in entries:
            if e.name[0] not in "._":
                if e.is_dir():
                    yield from data_files(e.path)
                else:
                    yield e


def has_many_small_files(root: str) -> bool:
    """Judged by the first files found, so it takes no longer for a larger table."""
    sizes = [e.stat().st_size for e in islice(data_files(root), MANY_FILES)]
    return len(sizes) == MANY_FILES and sum(sizes) < MANY_FILES * SMALL_FILE


def list_partition_files(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """(``columns`` as text, path) of every data file under a local folder.

    The driver lists the first level of folders only, tasks the others."""
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                paths = [e.path for e in data_files(f"{root}/{folder}")]
                values = [[unquote(part.split("=", 1)[1]) for part in p[len(root) + 1:].split("/")[:-1]] for p in paths]
                texts = [[None if v == DEFAULT_PARTITION else v for v in column] for column in zip(*values, strict=True)]
                if paths:
                    yield pa.RecordBatch.from_arrays([pa.array(t, pa.string()) for t in [*texts, paths]], [*columns, "path"])

    with os.scandir(root) as entries:
        first = [(e.name,) for e in entries if e.is_dir() and e.name.startswith(f"{columns[0]}=")]
    folders = spark.createDataFrame(first, "folder STRING").repartition(writing_tasks(spark))
    return folders.mapInArrow(files, ", ".join(f"`{c}` STRING" for c in [*columns, "path"]))


def read_partition_files(files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of the Parquet files that ``files`` lists in ``path``, behind them its other columns.

    ``schema`` names the stored columns to read, NULL where a file has none of
    that name. With no column, only the files' row counts are read."""
    stored, kept = to_arrow_schema(schema), [f for f in files.schema if f.name != "path"]

    def tables(path: str) -> Iterator[tuple[pa.Table, int]]:
        """One table per row group and its bytes, so a large file is never held whole."""
        with pq.ParquetFile(path) as file:
            if not stored.names:
                yield pa.table({"n": pa.nulls(file.metadata.num_rows)}), 0
                return
            for group in range(file.num_row_groups):
                yield file.read_row_group(group, columns=stored.names, use_threads=False), file.metadata.row_group(group).total_byte_size

    def joined(held: list[pa.Table], parts: pa.RecordBatch, sources: list[int]) -> list[pa.RecordBatch]:
        # Files may differ in their columns and in which of them may be NULL.
        rows = pa.concat_tables(held, promote_options="permissive").combine_chunks()
        columns = [rows[f.name].cast(f.type) if f.name in rows.column_names else pa.nulls(len(rows), f.type) for f in stored]
        source = parts.take(pa.array(np.repeat(sources, [len(t) for t in held])))
        return pa.table([*columns, *source.columns], [*stored.names, *parts.schema.names]).to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held, sources, size = batch.drop_columns(["path"]), [], [], 0
            for i, path in enumerate(batch.column("path").to_pylist()):
                for rows, n in tables(path):
                    held.append(rows)
                    sources.append(i)
                    size += n
                    if size > BATCH_BYTES:
                        yield from joined(held, parts, sources)
                        held, sources, size = [], [], 0
            if held:
                yield from joined(held, parts, sources)

    return files.repartition(writing_tasks(files.sparkSession)).mapInArrow(read, T.StructType([*schema.fields, *kept]))


def percent_decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def partition_value(column: str) -> Column:
    """A partition column's text in the path of the file that a row is read from."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]*)/(?:[^/=]*=[^/]*/)*[^/]*$", 1)
    # The path is written as a URI, and the folder's name has escapes of its own.
    return F.nullif(percent_decoded(percent_decoded(folder)), F.lit(DEFAULT_PARTITION))


ship_by_value(__name__)
