"""Delivered rows that would stop or distort later jobs, set apart from usable ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.operators.history import row_fingerprint
from holdwise.schema import KEY, LOADED_AT, PERIOD, PRODUCTS
from holdwise.sources.tables import job_path, read_channel_codes, read_country_codes, read_panel


def with_reasons(panel: DataFrame, channels: DataFrame, countries: DataFrame) -> DataFrame:
    """``panel`` with column ``reasons``: why a row is bad, in a fixed order and joined by commas; empty for usable rows.

    ``channel`` and ``country``: the code is not in its dictionary; ``flag``:
    a product flag other than 0 and 1; ``date``: not the 28th; ``conflict``:
    another row has the same month, customer and load time but other values.
    """
    known = {"canal_entrada": channels, "pais_residencia": countries}
    rows = panel.withColumn("_print", row_fingerprint(panel))
    for column, codes in known.items():
        rows = rows.join(codes.select(F.col(column).alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    same_load = Window.partitionBy(PERIOD, KEY, LOADED_AT)
    bad: dict[str, Column] = {
        "channel": F.col("canal_entrada").isNotNull() & F.col("_canal_entrada").isNull(),
        "country": F.col("pais_residencia").isNotNull() & F.col("_pais_residencia").isNull(),
        "flag": F.exists(F.array(*PRODUCTS), lambda flag: flag.isNotNull() & ~flag.isin(0, 1)),
        "date": F.dayofmonth(PERIOD) != 28,
        "conflict": F.min("_print").over(same_load) != F.max("_print").over(same_load),
    }
    return rows.select(*panel.columns, F.concat_ws(",", *[F.when(condition, F.lit(reason)) for reason, condition in bad.items()]).alias("reasons"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write usable and bad panel rows apart, below ``folder``/usable=true and =false, and return the bad ones with their reasons."""
    folder = folder or job_path(spark, "quarantine")
    checked = with_reasons(read_panel(spark, data_dir), read_channel_codes(spark, data_dir), read_country_codes(spark, data_dir))
    checked.withColumn("usable", F.col("reasons") == "").write.partitionBy("usable").parquet(folder)
    stored = checked.schema.add("usable", "boolean")
    return spark.read.schema(stored).parquet(folder).where("not usable").drop("usable")
