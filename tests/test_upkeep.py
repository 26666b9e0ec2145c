"""Repairing silver, refreshing gold, and the keyed table behind it."""

from collections import Counter

from pyspark.sql import functions as F
from nimbuslake.operators.silver_tables import silver_rows
from nimbuslake.plans.gold import distinct_readings, gold_table, refresh_daily
from nimbuslake.sources import tables
from nimbuslake.sources.keyed import KeyedTable
from nimbuslake.sources.storage import Files, new_work_dir
from tests.compare import normalise


def multiset(df):
    return Counter(map(repr, df.collect()))


def test_refreshes_equal_one_build_and_repeat_as_no_op(spark, odd_dir):
    obs = tables.observations(spark, odd_dir).where("date BETWEEN '2026-03-09' AND '2026-03-13'")
    step, whole = gold_table(spark, new_work_dir(spark, "gold")), gold_table(spark, new_work_dir(spark, "gold"))
    refresh_daily(step, obs, "2026-01-01", "2026-03-11")
    for day in ("2026-03-12", "2026-03-13"):
        assert refresh_daily(step, obs, day, day) > 0
        assert refresh_daily(step, obs, day, day) == 0
    refresh_daily(whole, obs, "2026-01-01", "2026-04-30")
    assert normalise(step.read().collect()) == normalise(whole.read().collect())


def test_a_daily_build_shuffles_only_what_it_needs(spark, odd_dir):
    obs = tables.observations(spark, odd_dir).withColumn("day", F.col("date"))
    plan = distinct_readings(obs)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert len(shuffled) == 1 and "warnings" in shuffled[0] and "current#" not in shuffled[0]


def test_keyed_table_keeps_the_latest_row_of_each_key(spark):
    table = KeyedTable(spark, new_work_dir(spark, "keyed"), ["k"], "k STRING, v INT", most=3)
    assert table.read().count() == 0 and table.last_version() == -1
    want = {}
    for n in range(8):
        rows = [(k, n) for k in ("a", None, f"own {n}")][n % 2:]
        want |= dict(rows)
        for _ in range(1 + (n == 5)):  # the sixth update is repeated, as after a restart
            table.update(spark.createDataFrame(rows, "k STRING, v INT"), n)
        assert {r.k: r.v for r in table.read().collect()} == want
    snapshot, versions = table._folders()
    assert snapshot == 5 and versions == [6, 7]
    Files(spark).mkdirs(f"{table.root}/version-9")  # an update that never finished
    assert {r.k: r.v for r in table.read().collect()} == want
