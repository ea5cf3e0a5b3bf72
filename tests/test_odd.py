"""Jobs on the odd tables: nulls, repeated rows and conflicting versions of a key."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from holdwise.plans import reports


@pytest.fixture(scope="module")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("job", ["panel_key_versions", "late_rows_by_month", "scoring_duplicate_keys"])
def test_raw_audits_match_sql(spark, odd_dir, job):
    con = duckdb.connect()
    for t in ("panel", "scoring"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    exp = sorted((tuple(norm(x) for x in r) for r in con.sql(getattr(reports, job.upper() + "_SQL")).fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in getattr(reports, job)(spark, odd_dir).collect()), key=repr)
    assert got == exp


def test_conflicting_versions_stop_history_jobs(spark, odd_dir):
    conflicts = reports.panel_key_versions(spark, odd_dir).where("conflict").count()
    if conflicts == 0:
        pytest.skip("odd panel has no conflicting versions")
    with pytest.raises((PySparkException, Py4JJavaError)):
        reports.monthly_product_penetration(spark, odd_dir).collect()
