"""Readers and writers for the panel, the scoring set and the code dictionaries.

Every reader declares its schema instead of inferring it: the panel's number
columns are dirty text, and an inferred type (or a code read as a number,
``'004'`` becoming 4) would silently change values.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from holdwise.schema import (
    CHANNEL_CODES_SCHEMA,
    COUNTRY_CODES_SCHEMA,
    PANEL_SCHEMA,
    SCORING_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly panel, one row per delivered snapshot row."""
    return spark.read.schema(PANEL_SCHEMA).parquet(table_path(data_dir, "panel"))


def read_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw scoring set: customers to rank, attributes only."""
    return spark.read.schema(SCORING_SCHEMA).parquet(table_path(data_dir, "scoring"))


def read_channel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-channel dictionary ``(canal_entrada, code)``."""
    return spark.read.schema(CHANNEL_CODES_SCHEMA).parquet(table_path(data_dir, "channel_codes"))


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dictionary ``(pais_residencia, code)``."""
    return spark.read.schema(COUNTRY_CODES_SCHEMA).parquet(table_path(data_dir, "country_codes"))


def stream_panel(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The panel as a stream of arriving files.

    ``data_dir`` is watched for Parquet files, or folders of part files, named
    like the panel table; each new file is one delivery.  The schema is
    declared, never inferred.
    """
    reader = spark.readStream.schema(PANEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, "panel*"))


def stream_scoring(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scoring customers as a stream of arriving files, named like the scoring table."""
    reader = spark.readStream.schema(SCORING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, "scoring*"))


#: How text is written and read back unchanged: padded (' 35'), quoted, with line breaks, times to the microsecond.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, missing: str = "NA", line_breaks: bool = True) -> DataFrame:
    """Headed CSV files at ``path`` (a file, a folder or a pattern), typed by ``schema``.

    An empty field or one that reads ``missing`` is null; all other text stays
    as it is.  Reading fails at a header or record with other columns and at a
    value that does not fit its type.  Types are checked in the columns that a
    job reads: :func:`import_csv` checks all.  Files whose texts have no
    ``line_breaks`` can be split over several tasks.
    """
    reader = spark.read.options(**CSV_FORMAT).options(
        mode="FAILFAST", enforceSchema=False, columnPruning=False, enableDateTimeParsingFallback=False,
        nullValue=missing, emptyValue=missing, multiLine=line_breaks)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    return reader.schema(nullable).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """A CSV delivery as a typed table, every value of which has been checked."""
    return written(csv_scan(spark, path, schema), name)


#: A file whose texts may hold line breaks is read by one task, so files are kept small.
CSV_FILE_RECORDS = 250_000


def csv_sink(df: DataFrame, path: str, records: int = CSV_FILE_RECORDS) -> None:
    """Write a table as headed CSV files of up to ``records`` records with no index column; nulls are empty fields."""
    df.write.options(**CSV_FORMAT).option("maxRecordsPerFile", records).csv(path)


def result_sink(df: DataFrame, path: str, order_col: str = "ncodpers") -> None:
    """Write the ``ncodpers,changed`` result with a header, ordered by ``order_col``."""
    csv_sink(df.orderBy(order_col).select("ncodpers", "changed"), path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """A result written by :func:`result_sink`."""
    return spark.read.option("header", True).schema("ncodpers long, changed string").csv(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A session without one must be given one by its owner.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root


def job_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))
    return os.path.join(checkpoint_root(spark), "holdwise", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder and read back, so that later reads scan only the columns they use."""
    path = job_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Add rows to a partitioned table.

    The ``rebalance`` hint clusters rows by the partition columns, so each
    table partition gets few files, while adaptive execution splits an
    oversized table partition over several tasks instead of one straggler.
    """
    df.hint("rebalance", *columns).write.mode("append").option("compression", "zstd").partitionBy(*columns).parquet(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table with the columns of ``schema`` in their order; empty if nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in df.schema.fields]) if isinstance(schema, str) else df.select(*schema.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
