"""The physical plans Catalyst picks for the core operators, and the mark rules."""

import datetime as dt

from pyspark.sql import functions as F
from nimbuslake.operators.silver_tables import alert_rows, climate_rows, weather_rows
from nimbuslake.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_builders_do_not_shuffle_and_prune_columns(spark, sample_dir):
    obs = tables.observations(spark, sample_dir)
    for build in (climate_rows, weather_rows, alert_rows):
        assert "Exchange" not in plan(build(obs))
    assert "lat:" not in plan(climate_rows(obs)).split("ReadSchema:")[1]


def test_distinct_rows_take_one_scan_and_no_join(spark, sample_dir):
    from nimbuslake.operators.dedup import distinct_rows
    p = plan(distinct_rows(tables.observations(spark, sample_dir), ["capital", "landed_at"]))
    assert p.count("FileScan") == 1 and "Join" not in p and p.count("Exchange") == 1


def test_rows_are_told_apart_as_grouping_does(spark):
    from nimbuslake.operators.dedup import distinct_rows
    from nimbuslake.operators.quality import dropped_copies
    nan, rows = float("nan"), [(None, 5, 1.0, [None, 1]), (5, None, 1.0, [None, 1]), (5, None, 1.0, [1, None]), (5, None, 1.0, None), (5, None, 1.0, [])]
    rows += [(1, 1, nan, []), (1, 1, nan, []), (1, 1, 0.0, []), (1, 1, -0.0, []), (1, 1, None, [])]
    df = spark.createDataFrame(rows, "a INT, b INT, x DOUBLE, l ARRAY<INT>").withColumn("s", F.struct("b", "x"))
    df = df.unionByName(df.where("b = 5").withColumn("s", F.lit(None).cast(df.schema["s"].dataType)))
    stamps = df.crossJoin(spark.sql("SELECT timestamp_micros(id) AS t FROM range(2)"))
    for d in (df, stamps):
        assert distinct_rows(d, d.columns).count() == d.dropDuplicates().count() == d.count() - dropped_copies(d)
    assert df.dropDuplicates().count() == 9
