"""Recommendations for customers as they arrive, from models and statistics saved before.

A training run saves the product models, the cleaning recipe and each known
customer's history.  The stream only loads them.  A customer's key stays in the
stream's state, so a copy that arrives later, or after a restart, counts once; the
state is kept on disk.  To resume a stream, give it the folder of its earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.boosting import BoostingParams
from holdwise.operators.models import ProductModels, fit_product_classifiers
from holdwise.plans.kept_histories import HISTORY_BASE, add_histories, current_histories
from holdwise.plans.models import FeatureSet, model_features, rank_changes, scoring_table
from holdwise.plans.saved_recipe import load_recipe, save_recipe
from holdwise.schema import EARLY_ANCHOR, KEY, PRODUCTS, RECENT_ANCHOR, SCORING_MONTH
from holdwise.sources.tables import job_path, path_exists, read_result, read_written, result_sink, stream_scoring, written

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def save_training_run(spark: SparkSession, data_dir: str, folder: str, params: BoostingParams = BoostingParams(), panel: DataFrame | None = None) -> None:
    """Fit all that scoring needs on the history alone, by default that of ``data_dir``, and save it below ``folder``."""
    features = FeatureSet(spark, data_dir, donors="history", panel=panel)
    fit_product_classifiers(features.training_table(), model_features(), PRODUCTS, params).save(f"{folder}/models", spark)
    save_recipe(features.cleaning, f"{folder}/recipe", spark)
    add_histories(features.masks, f"{folder}/histories")


def score_arriving(customers: DataFrame, folder: str) -> DataFrame:
    """``(ncodpers, changed)`` of raw scoring rows, streamed or not, from what :func:`save_training_run` saved."""
    spark = customers.sparkSession
    clean = load_recipe(spark, f"{folder}/recipe").transform_scoring(customers.dropDuplicates([KEY]))
    histories = written(current_histories(spark, f"{folder}/histories"), "histories")
    features = scoring_table(clean, histories, HISTORY_BASE, SCORING_MONTH, (EARLY_ANCHOR, RECENT_ANCHOR))
    return rank_changes(features, ProductModels.load(f"{folder}/models", spark))


def run_scoring_stream(customers: DataFrame, saved: str, folder: str, available_now: bool = True):
    """Score a stream of customers into the table ``folder``/ranked; with ``available_now`` until all that is there is done."""
    spark = customers.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        writer = (score_arriving(customers, saved).writeStream.format("parquet").option("path", f"{folder}/ranked")
                  .option("checkpointLocation", f"{folder}/checkpoint"))
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
        if available_now:
            query.awaitTermination()
        return query
    finally:
        spark.conf.set(STATE_STORE, before)


def score_customer_stream(spark: SparkSession, data_dir: str, folder: str | None = None, params: BoostingParams = BoostingParams(),
                          files_per_batch: int | None = None) -> DataFrame:
    """Five recommendations for each customer of the scoring stream; models are trained only if ``folder`` holds none."""
    folder = folder or job_path(spark, "scoring_stream")
    if not path_exists(spark, f"{folder}/saved/histories"):
        save_training_run(spark, data_dir, f"{folder}/saved", params)
    run_scoring_stream(stream_scoring(spark, data_dir, files_per_batch), f"{folder}/saved", folder)
    result = job_path(spark, "scoring_stream_result")
    result_sink(read_written(spark, f"{folder}/ranked", "ncodpers long, changed string"), result)
    return read_result(spark, result)
