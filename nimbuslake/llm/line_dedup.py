"""Removing blocks of lines that documents share.

Every two neighbouring lines that aren't blank, with the blank ones between
them, are a chunk. Chunks overlap by a line, so a shared block of two lines is
one and a longer block is covered by several, whatever stands around it. Hashes
of chunks are counted over the corpus; only chunks whose hash occurs again are
brought together with their text and compared byte for byte. The first copy, by
document id and place, stays."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import add_columns, documents, free_prefix, pieces, written


def chunks(text: str) -> Iterator[tuple[int, int, str]]:
    """(first line, end, text) of each chunk."""
    lines = text.split("\n")
    full = [i for i, line in enumerate(lines) if line.strip()]
    for a, b in zip(full, full[1:], strict=False):
        yield a, b + 1, "\n".join(lines[a:b + 1])


def _chunk_rows(docs: DataFrame, with_text: bool) -> DataFrame:
    """All chunks; or those at the places in ``wanted``, with their end and text."""
    schema = "id bigint, at int, h bigint" + ", end int, chunk string" * with_text

    def run(batches):
        for rows in pieces(batches, "text"):
            out = []
            wanted = rows.column("wanted").to_pylist() if with_text else [None] * rows.num_rows
            for i, t, places in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist(), wanted, strict=True):
                places = places and set(places)
                for a, b, chunk in chunks(t or ""):
                    if not with_text or a in places:
                        h = xxhash.xxh3_64_intdigest(chunk.encode()) - (1 << 63)
                        out.append((i, a, h, b, chunk) if with_text else (i, a, h))
            columns = list(zip(*out, strict=True)) or [()] * (3 + 2 * with_text)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["id", "at", "h", "end", "chunk"][:3 + 2 * with_text])

    return docs.mapInArrow(run, schema)


def without_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines of all chunks that came before cut out of
    ``text``, and the number of lines before (``n_lines``) and of lines cut
    (``n_cut``).

    A line is never cut by itself, however common; nor is a chunk a copy of one
    that it overlaps. The first of equal lines always stays. A null text stays
    null and has no lines. Ids are distinct integers."""
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    found = written(_chunk_rows(narrow, False), "line-chunks")
    again = found.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    wanted = found.join(again, "h", "left_semi").groupBy("id").agg(F.collect_list("at").alias("wanted"))
    shared = written(_chunk_rows(narrow.join(wanted, "id"), True), "shared-chunks")
    first = shared.groupBy("h", "chunk").agg(F.min(F.struct("id", "at", "end")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (shared.join(first.where("n > 1"), ["h", "chunk"])
              .where(F.struct("id", "at") >= F.struct("first.id", F.col("first.end").alias("at")))
              .groupBy("id").agg(F.collect_list(F.struct("at", "end")).alias("cut")))
    key, cut = (free_prefix(docs) + name for name in ("id", "cut"))

    def make(rows: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {text: [], "n_lines": [], "n_cut": []}
        for t, places in zip(rows.column(text).to_pylist(), rows.column(cut).to_pylist(), strict=True):
            lines = [] if t is None else t.split("\n")
            gone = {k for p in places or () for k in range(p["at"], p["end"])}
            if gone:
                t = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            for name, value in ((text, t), ("n_lines", len(lines)), ("n_cut", len(gone))):
                out[name].append(value)
        return out

    joined = docs.join(copies.toDF(key, cut), F.col(doc_id) == F.col(key), "left").drop(key)
    return add_columns(joined, make, {text: "string", "n_lines": "bigint", "n_cut": "bigint"}, text).drop(cut)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without blocks of lines that came before."""
    return without_shared_lines(documents(spark, tables_dir).select("doc_id", "text"))
