"""A table of one row per key that is updated often and read cheaply.

Each update writes only the rows it changes, as a version of its own behind a
snapshot of the whole table. Readers take a key's latest version. After
``most`` updates a new snapshot takes the place of the old one and of the
updates it holds, so what a reader opens doesn't grow with the number of updates.

Layout: ``snapshot-N`` holds all keys as of version N, ``version-N`` the keys
that update N changed. A folder counts once Spark has marked it complete, so a
lost or repeated writer leaves nothing half done. Replaced folders stay for the
caller's retention policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbuslake.sources.storage import Files


class KeyedTable:
    """``schema`` as DDL; ``keys`` name the columns that identify a row, NULLs being equal."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, most: int = 20):
        self.spark, self.root, self.keys, self.most = spark, root.rstrip("/"), keys, most
        self.schema = T.StructType.fromDDL(schema)
        self.files = Files(spark)

    def _complete(self, kind: str) -> list[int]:
        names = [n for n, _ in self.files.children(self.root) if n.startswith(f"{kind}-")]
        return sorted(int(n.rsplit("-", 1)[1]) for n in names if self.files.exists(f"{self.root}/{n}/_SUCCESS"))

    def _folders(self) -> tuple[int, list[int]]:
        """The newest snapshot (-1: none) and the versions behind it."""
        snapshot = max(self._complete("snapshot"), default=-1)
        return snapshot, [v for v in self._complete("version") if v > snapshot]

    def last_version(self) -> int:
        """The number of the latest update, -1 before the first."""
        snapshot, versions = self._folders()
        return max([snapshot, *versions])

    def read(self) -> DataFrame:
        snapshot, versions = self._folders()
        paths = [(snapshot, f"snapshot-{snapshot}")] * (snapshot >= 0) + [(v, f"version-{v}") for v in versions]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        if len(paths) == 1:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/{paths[0][1]}")
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p}" for _, p in paths])
        version = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:snapshot|version)-(\d+)/[^/]*$", 1).cast("bigint")
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.names), version).alias("r"))
        return latest.select("r.*")

    def update(self, rows: DataFrame, version: int | None = None) -> None:
        """Set the rows' keys to them. A caller that may repeat an update, such as
        a stream that starts again, gives it a ``version``: the same number again
        replaces the first attempt, or changes nothing once a snapshot holds it."""
        version = self.last_version() + 1 if version is None else version
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/version-{version}")
        snapshot, versions = self._folders()
        if len(versions) >= self.most:
            self.read().write.mode("overwrite").parquet(f"{self.root}/snapshot-{versions[-1]}")
