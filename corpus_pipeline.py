"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written out
before the next one starts, so a lost executor costs a part of one stage."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, written
from nimbuslake.llm.decontamination import without_contaminated
from nimbuslake.llm.line_dedup import without_shared_lines
from nimbuslake.llm.packing import packing_layout
from nimbuslake.llm.quality import good_documents
from nimbuslake.llm.shingle_join import one_of_each_group


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut blocks of lines that earlier documents have. A document of which
    nothing else is left was a copy and goes."""
    cut = without_shared_lines(docs).where((F.col("n_cut") == 0) | (F.trim(F.col("text"), F.lit(" \t\r\n")) != ""))
    return cut.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are four fifths alike."""
    return one_of_each_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens."""
    return packing_layout(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_shared_lines),
    ("n-gram join", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    return reduce(lambda docs, stage: written(stage[1](spark, docs, tables_dir), "stage"), STAGES, documents(spark, tables_dir))
