"""The history table: every delivered row, reduced to the latest version per (month, customer) on read.

The table is Parquet partitioned by ``fecha_dato`` and a customer bucket (a
fixed hash of ``ncodpers``).  A delivery only adds files, so a stop at any
moment leaves earlier rows as they are.  A delivery that arrives again, or is
replayed after a stop, adds exact repeats, which the reduction counts once.
Readers of a few (month, bucket) partitions scan no others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.operators.history import as_of, clustered, latest_versions
from holdwise.plans.sql_common import HISTORY_CTE, history_cte
from holdwise.schema import KEY, PANEL_COLUMNS, PANEL_SCHEMA, PERIOD, month_index, month_number
from holdwise.sources.tables import append_partitioned, job_path, read_panel, read_written

AS_OF_DEFAULT = _dt.datetime(2016, 2, 1, 0, 0, 0)
CUSTOMER_BUCKETS = 16
BUCKET = "customer_bucket"


def customer_bucket(buckets: int = CUSTOMER_BUCKETS) -> Column:
    """Fixed hash bucket of the customer key, the second partition level of the history table."""
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("int")


def partition_key(period: Column | str = PERIOD, bucket: Column | str = BUCKET) -> Column:
    """One integer naming a (month, bucket) partition: ``month_index * 1000 + bucket``."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return month_index(period) * 1000 + b


def touched_partitions(table: DataFrame, touched: list) -> DataFrame:
    """Rows of ``table`` in exactly the (month, bucket) partitions listed in ``touched``.

    The predicate uses partition columns only, so the scan reads just those
    partitions; the list has at most months x buckets entries.
    """
    keys = sorted({month_number(m) * 1000 + b for m, b in touched})
    return table.where(partition_key().isin(keys))


def upsert_history(rows: DataFrame, path: str, buckets: int = CUSTOMER_BUCKETS) -> None:
    """Add delivered panel rows to the history table at ``path``."""
    append_partitioned(rows.select(*PANEL_COLUMNS).withColumn(BUCKET, customer_bucket(buckets)), path, [PERIOD, BUCKET])


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """All delivered rows with their bucket, typed as the panel."""
    return read_written(spark, path, T.StructType(PANEL_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())]))


def read_history_table(spark: SparkSession, path: str, every_tie: bool = False) -> DataFrame:
    """The current history: the latest version of each (month, customer).

    Different rows tied at a key's latest load time fail the read; with
    ``every_tie``, so do rows tied at an earlier one.
    """
    rows = read_deliveries(spark, path).select(*PANEL_COLUMNS)
    # Fingerprints do not compress: taken after the shuffle, they are not part of it.
    return latest_versions(clustered(rows, rows, KEY), cluster_by=None, every_tie=every_tie)


def history_snapshot_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the panel into the history table at ``table`` (default: a new one) and return the current history."""
    table = table or job_path(spark, "history_snapshot")
    upsert_history(read_panel(spark, data_dir), table)
    return read_history_table(spark, table)


def history_as_of(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The history as it stood at load time ``cutoff``: only rows loaded by then take part."""
    return latest_versions(as_of(read_panel(spark, data_dir), cutoff))


HISTORY_SNAPSHOT_UPSERT_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

HISTORY_AS_OF_SQL = f"""
WITH early AS (SELECT * FROM panel WHERE loaded_at <= TIMESTAMP '{AS_OF_DEFAULT}'), {history_cte("early")}
SELECT * FROM history"""
