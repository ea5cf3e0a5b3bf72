"""Streaming upserts: stop after some deliveries, resume, replay a file; the result equals the batch job."""

from __future__ import annotations

import os

import pytest
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from holdwise.operators.history import latest_versions
from holdwise.plans.reports import penetration
from holdwise.plans.snapshots import read_history_table, upsert_history
from holdwise.sources.tables import read_panel, stream_panel
from holdwise.streaming.upserts import history_snapshot_stream, on_time_monthly_holders, on_time_rows, read_counts, run_upsert_stream, stream_monthly_holders


def deliveries(small_dir, landing, parts=4):
    """Write the panel as ``parts`` arrival files in load order."""
    table = pq.read_table(os.path.join(small_dir, "panel.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(landing, f"panel_{i:03d}.parquet")
        files.append((path, chunk))
    return files


def test_stream_survives_restart_and_replay(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = deliveries(small_dir, str(landing))
    table, counts, cp = str(tmp_path / "table"), str(tmp_path / "counts"), str(tmp_path / "cp")
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    run_upsert_stream(stream_panel(spark, str(landing), max_files_per_trigger=1), table, cp, counts_path=counts)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    pq.write_table(files[0][1], str(landing / "panel_replay.parquet"))   # a delivery sent twice
    run_upsert_stream(stream_panel(spark, str(landing), max_files_per_trigger=1), table, cp, counts_path=counts)

    expected = latest_versions(read_panel(spark, small_dir))
    got = read_history_table(spark, table)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    exp_counts = penetration(expected)
    assert sorted(read_counts(spark, counts).collect()) == sorted(exp_counts.collect())


def test_stream_reads_a_panel_stored_as_a_folder(spark, small_dir, tmp_path):
    panel = read_panel(spark, small_dir)
    panel.repartition(3).write.parquet(str(tmp_path / "data" / "panel.parquet"))
    seen = []
    (stream_panel(spark, str(tmp_path / "data")).writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
     .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start().awaitTermination())
    assert sum(seen) == panel.count()


def test_batch_upsert_is_idempotent_and_merges_later_rows(spark, small_dir, tmp_path):
    panel = read_panel(spark, small_dir)
    cut = panel.agg(F.expr("percentile_approx(loaded_at, 0.5)")).collect()[0][0]
    path = str(tmp_path / "history")
    upsert_history(panel.where(F.col("loaded_at") <= F.lit(cut)), path)
    upsert_history(panel.where(F.col("loaded_at") > F.lit(cut)), path)
    upsert_history(panel, path)
    expected = latest_versions(panel)
    got = read_history_table(spark, path)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_on_time_filter(spark):
    df = spark.createDataFrame(
        [("2015-01-28", "2015-03-03 23:59:59"), ("2015-01-28", "2015-03-04 00:00:00"), ("2015-02-28", "2015-03-01 00:00:00")],
        "d string, t string").select(F.col("d").cast("date").alias("fecha_dato"),
                                     F.col("t").cast("timestamp_ntz").alias("loaded_at"))
    assert on_time_rows(df).count() == 2


def test_registered_job_resumes_and_repeats_after_a_stop_change_nothing(spark, small_dir, tmp_path):
    panel = read_panel(spark, small_dir)
    data, folder = str(tmp_path / "data"), str(tmp_path / "job")
    panel.where("ncodpers % 2 = 0").coalesce(1).write.parquet(f"{data}/panel.parquet")
    history_snapshot_stream(spark, data, folder)
    # A stop between the write and its commit: the rows are stored, and the batch comes again.
    upsert_history(panel.where("ncodpers % 2 = 1"), f"{folder}/table")
    panel.where("ncodpers % 2 = 1").coalesce(1).write.mode("append").parquet(f"{data}/panel.parquet")
    got, expected = history_snapshot_stream(spark, data, folder), latest_versions(panel)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("split", [False, True])
def test_older_tie_fails_whatever_the_batches(spark, small_dir, tmp_path, split):
    row = read_panel(spark, small_dir).limit(1)
    older = row.unionByName(row.withColumn("segmento", F.lit("made up for the test")))
    newer = row.withColumn("loaded_at", F.expr("loaded_at + interval 1 day"))
    data = str(tmp_path / "data")
    for part in ([older, newer] if split else [older.unionByName(newer)]):
        part.coalesce(1).write.mode("append").parquet(f"{data}/panel.parquet")
    with pytest.raises(Exception, match="share the same loaded_at"):
        history_snapshot_stream(spark, data).collect()
    with pytest.raises(Exception, match="share the same loaded_at"):
        stream_monthly_holders(spark, data).collect()


def test_no_row_on_time_gives_no_counts(spark, small_dir, tmp_path):
    late = read_panel(spark, small_dir).limit(5).withColumn("loaded_at", F.expr("loaded_at + interval 1 year"))
    late.coalesce(1).write.parquet(str(tmp_path / "panel.parquet"))
    assert on_time_monthly_holders(spark, str(tmp_path)).collect() == []
