"""Bronze and silver storage: laws of the sinks and scans, the incremental run
protocol, backfill, compaction and merge."""

import datetime as dt
import json
from collections import Counter

from nimbuslake import SILVER_TABLES
from nimbuslake.operators.quality import bronze_quarantine, schema_drift
from nimbuslake.operators.silver_tables import climate_rows, silver_rows
from nimbuslake.sources import tables
from nimbuslake.sources.storage import Files


def _child_page_faults(spark):
    """Page faults of all processes that the JVM has started and that have ended."""
    with open(f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/stat") as f:
        return int(f.read().rsplit(")", 1)[1].split()[8])


def _report(df):
    return Counter({(r.table_name, r.capital, r.day, r.hour): r.rows for r in df.collect()})


def test_every_silver_table_builds(spark, odd_dir):
    obs = tables.observations(spark, odd_dir)
    for t in SILVER_TABLES:
        assert silver_rows(t, obs).count() > 0


def test_refused_rename_raises(spark, tmp_path):
    import pytest
    from nimbuslake.sources.storage import Files
    with pytest.raises(Exception):
        Files(spark).rename(str(tmp_path / "missing"), str(tmp_path / "there"))
