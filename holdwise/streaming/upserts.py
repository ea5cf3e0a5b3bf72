"""Streaming maintenance of the history table and of monthly holder counts.

The panel arrives as files of rows in load order, months late at times.
Each micro-batch is added to the history table
(:func:`holdwise.plans.snapshots.upsert_history`); the partial holder
counts of the (month, bucket) partitions it touched are then computed from
those partitions alone and added to the counts table under the batch's
number.  Reading the counts takes the latest of each partition and adds
them up per month and product.

Both tables only grow and count repeats once, so a batch replayed after a
stop changes nothing, and a stopped query resumes from the last committed
batch.  To resume a job, give it the folder of its earlier run.  There is no
late-data cut-off unless a row filter sets one (:func:`on_time_rows`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators.history import latest_versions
from holdwise.plans.reports import PENETRATION_SQL_BODY, penetration
from holdwise.plans.sql_common import HISTORY_CTE, history_cte
from holdwise.plans.snapshots import BUCKET, customer_bucket, read_deliveries, read_history_table, touched_partitions, upsert_history
from holdwise.schema import LOADED_AT, PERIOD
from holdwise.sources.tables import job_path, read_written, stream_panel

ON_TIME_DAYS = 35
COUNTS_SCHEMA = f"batch long, {PERIOD} date, {BUCKET} int, product string, rows_known long, holders long"


def on_time_rows(df: DataFrame, days: int = ON_TIME_DAYS) -> DataFrame:
    """Rows loaded before midnight at the start of their snapshot date plus ``days`` days."""
    deadline = F.date_add(F.col(PERIOD), days).cast("timestamp_ntz")
    return df.where(F.col(LOADED_AT) < deadline)


def run_upsert_stream(
    source: DataFrame,
    table_path: str,
    checkpoint_path: str,
    counts_path: str | None = None,
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
    every_tie: bool = True,
    available_now: bool = True,
):
    """Start (and with ``available_now`` run to completion) the upsert stream.

    ``source`` is a streaming panel.  With ``counts_path`` the monthly
    holder counts are maintained next to the table; different rows tied at
    a load time (``every_tie``: any, else the latest) fail them.  Returns the query.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = row_filter(batch) if row_filter else batch
        upsert_history(rows, table_path)
        if counts_path:
            touched = [tuple(r) for r in rows.select(PERIOD, customer_bucket()).distinct().collect()]
            stored = touched_partitions(read_deliveries(spark, table_path), touched)
            partial = penetration(latest_versions(stored, every_tie=every_tie), extra_keys=[BUCKET])
            partial.select(F.lit(batch_id).cast("long").alias("batch"), PERIOD, BUCKET, "product", "rows_known", "holders").write.mode("append").parquet(counts_path)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Monthly holder counts: the latest partial counts of each bucket added up per month and product."""
    latest = read_written(spark, path, COUNTS_SCHEMA).groupBy(PERIOD, BUCKET, "product").agg(
        F.max_by(F.struct("rows_known", "holders"), "batch").alias("latest"))
    totals = latest.groupBy(PERIOD, "product").agg(
        F.sum("latest.rows_known").alias("rows_known"), F.sum("latest.holders").alias("holders"))
    return totals.withColumn("share", F.when(F.col("rows_known") > 0, F.col("holders") / F.col("rows_known")))


def history_snapshot_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the history table current from the panel read as a stream; return the current history.

    ``folder`` holds the job's table and progress; one from an earlier run is resumed.
    """
    folder = folder or job_path(spark, "history_stream")
    run_upsert_stream(stream_panel(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint")
    return read_history_table(spark, f"{folder}/table", every_tie=True)


def stream_monthly_holders(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-month product holder counts kept current from the panel stream, restatements replacing old versions."""
    folder = folder or job_path(spark, "holders_stream")
    run_upsert_stream(stream_panel(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint", f"{folder}/counts")
    return read_counts(spark, f"{folder}/counts")


def on_time_monthly_holders(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-month product holder counts from rows loaded within 35 days of their snapshot only."""
    folder = folder or job_path(spark, "on_time_stream")
    run_upsert_stream(stream_panel(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint", f"{folder}/counts",
                      row_filter=on_time_rows, every_tie=False)
    return read_counts(spark, f"{folder}/counts")


HISTORY_SNAPSHOT_STREAM_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

STREAM_MONTHLY_HOLDERS_SQL = f"WITH {HISTORY_CTE}, {PENETRATION_SQL_BODY}"

ON_TIME_MONTHLY_HOLDERS_SQL = f"""
WITH on_time AS (SELECT * FROM panel WHERE loaded_at < CAST(fecha_dato + INTERVAL {ON_TIME_DAYS} DAY AS TIMESTAMP)),
{history_cte("on_time")}, {PENETRATION_SQL_BODY}"""
