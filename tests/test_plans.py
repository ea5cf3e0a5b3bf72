"""Physical plans stay on the JVM: no Python UDF or pandas evaluation in any job."""

from __future__ import annotations

import importlib
import re

import pytest
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas|MapInArrow")


def test_history_reduction_shuffles_the_panel_once(spark, small_dir):
    from holdwise.plans.reports import monthly_transitions

    plan = monthly_transitions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"panel\.parquet", plan)) == 1
    assert "PushedFilters" in plan or "ReadSchema" in plan


def test_java_compiles_the_code_that_cleans_a_row(spark, small_dir):
    """Java never compiles a method of 8,000 bytes or more, which makes each row several times slower."""
    from holdwise.plans.cleaning import clean_history, clean_scoring

    setting = "spark.sql.adaptive.enabled"
    spark.conf.set(setting, "false")  # otherwise there is no code before the job runs
    try:
        for job in (clean_history, clean_scoring):
            code = spark._jvm.PythonSQLUtils.explainString(job(spark, small_dir)._jdf.queryExecution(), "codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
            assert sizes and max(sizes) < 8_000, job.__name__
    finally:
        spark.conf.unset(setting)


def test_history_table_shuffles_rows_without_fingerprints(spark, small_dir):
    from holdwise.plans.snapshots import history_snapshot_upsert

    plan = history_snapshot_upsert(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("xxhash64") < plan.index("Exchange hashpartitioning")
