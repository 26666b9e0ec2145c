"""Every job that has expected-result SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from nimbuslake.oracle import ORACLE_SQL
from nimbuslake.plans import gold, report_jobs, silver_jobs
from tests.compare import assert_same

RENAMED = {"silver_sink": silver_jobs.silver_sink_job, "silver_scan": silver_jobs.silver_scan_job}


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    for mod in (silver_jobs, report_jobs, gold):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


#: Decimals compared, where means of few values often lie half way between two roundings.
DIGITS = {"neighbour_temperature_check": 9}
SCALES = os.environ.get("ORACLE_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_expected_sql(spark, name, scale):
    from tests.conftest import data_root
    tables_dir = str(data_root() / scale)
    assert_same(job(name)(spark, tables_dir), tables_dir, ORACLE_SQL[name], DIGITS.get(name, 6))
