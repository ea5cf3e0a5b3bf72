"""From raw documents to token ids for language-model training.

Junk goes first, then exact copies, then near copies; what is left is mixed to
the sources' target weights and encoded.  Each stage takes
``(spark, docs, data_dir)`` and returns the documents it keeps, with all their
columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import exact_dedup, mixing, near_dedup, pieces, quality
from holdwise.llm.store import documents, saved
from holdwise.sources.tables import table_path


def keep_well_written(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, scores below 0.3."""
    model = quality.learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality.quality_score(model, "text") >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that share 80 % of their five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources, weighing 3, 1 and 2 in turn, make up one and a half times all words."""
    copies = mixing.mix_sources(docs, [3, 1, 2], 1.5).groupBy("id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    # Packed, so that no column of the documents can clash with those of the mix.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    repeated = whole.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("id"))).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_documents(docs, pieces.read_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_well_written),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table of ``data_dir``, each written before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
