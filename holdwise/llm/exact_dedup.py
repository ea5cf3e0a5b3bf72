"""Exact deduplication by a streaming aggregation whose keyed state lives on disk and never expires.

Documents are equal when their texts are identical after lower-casing A-Z
only; a null text counts as empty.  The state keeps, per SHA-256 digest, the
largest document id seen, the row that holds its content, and a count.  It is
a RocksDB store, so the number of distinct texts is not bounded by memory.
Every digest that more than one document hit is checked on the full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.store import documents, saved, scratch_path, setting

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def stream_digests(spark: SparkSession, folder: str, schema, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Fold the files of ``folder`` that the state at ``checkpoint`` has not seen into it; return the whole state.

    Rows: ``digest``, ``keeper`` (struct of the largest id and its row) and
    ``group_size``.  A stopped run goes on where it was, and a later run adds
    only files that came meanwhile.
    """
    # Each partition has a store of its own, most of them small: do not reserve disk for their logs.
    with setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB), \
            setting(spark, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false"):
        arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        (arriving.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keeper"), F.count("*").alias("group_size"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("group_size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> tuple[DataFrame, DataFrame]:
    """Group equal texts; returns the documents as stored, with ``row``, and one row per document about its group.

    The second table has ``row``, ``id``, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.  Of each group exactly one row is kept: the
    one with the largest id, of repeated ids the last stored; a null id comes
    before all others.  All columns of ``docs`` are stored under their names.
    Two different texts with one digest stop the job instead of losing one.
    """
    spark = docs.sparkSession
    content = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                F.monotonically_increasing_id().alias("row")), "content")
    text = lower_ascii(F.col(f"doc.`{text_col}`"))
    arrivals = scratch_path(spark, "digests")
    slim = content.select("row", F.col(f"doc.`{id_col}`").alias("id"), digest(text).alias("digest"))
    slim.write.parquet(arrivals)
    slim = spark.read.schema(slim.schema).parquet(arrivals)
    state = saved(stream_digests(spark, arrivals, slim.schema, scratch_path(spark, "digest-state")), "groups")
    groups = slim.join(state, "digest").select(
        "row", "id", "digest", F.col("keeper.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"))

    hits = groups.where("group_size > 1").select("row", "digest")
    texts = content.select("row", text.alias("content")).join(hits, "row").groupBy("digest", "content").count()
    clash = texts.groupBy("digest").count().where("count > 1").limit(1).collect()
    if clash:
        raise ValueError(f"different texts share the digest {clash[0].digest!r}")
    return content, groups


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one."""
    content, groups = exact_groups(docs, id_col, text_col)
    return content.join(groups.where("kept").select("row"), "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: the copy that stays, the size of its group and the digest of its text."""
    _, groups = exact_groups(documents(spark, data_dir).select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
