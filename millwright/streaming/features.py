"""Streaming jobs that incrementally update feature and score tables from readings.

A late reading changes the features of subsequent rows, and may change every ``ts_hours`` value of
its machine. Keyed streaming state would have to hold each machine's full history in one task, so
the history is persisted in a ``FeatureStore`` and each micro-batch is merged into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.jobs.feature_store import Enrichment, FeatureStore
from millwright.jobs.train import load_latest_model
from millwright.sources.folders import StrPath
from millwright.sources.scratch import scratch_scope
from millwright.sources.versions import VersionStore
from millwright.streaming.runner import POLLING, Trigger, is_stored, start_batches
from millwright.streaming.watchers import RawWatcher

_SCORE_COLUMN_TYPES = {
    "probability": "double",
    "prediction": "bigint",
    "model_no": "bigint",
}


def start_feature_stream(
    readings: DataFrame,
    store: FeatureStore,
    *,
    enrich: Enrichment | None = None,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of readings into the feature store."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_stored(store.versions, batch_id):
            store.merge(batch_df, enrich)

    return start_batches(readings, merge_batch, store.versions.root.path, trigger)


def start_scoring(
    readings: DataFrame,
    store: FeatureStore,
    model_dir: StrPath,
    *,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Start a query that updates features and scores using the latest model as of startup."""
    _, model = load_latest_model(readings.sparkSession, model_dir)
    return start_feature_stream(readings, store, enrich=model.score, trigger=trigger)


def start_live_scoring(
    spark: SparkSession,
    raw_dir: StrPath,
    store: FeatureStore,
    model_dir: StrPath,
    *,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Score new raw CSV files, hot-reloading newly saved models between micro-batches.

    Intended to run alongside the retraining loop. ``model_no`` records the model version that
    scored a row; rows are rescored only when their features change. Scores are null until the
    first model is available.
    """
    watcher, model_store = RawWatcher(spark, raw_dir), VersionStore(spark, model_dir)
    model_version, model = 0, None

    def add_scores(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumns(
                {
                    name: F.lit(None).cast(_SCORE_COLUMN_TYPES[name])
                    for name in _SCORE_COLUMN_TYPES
                }
            )
        return model.score(df).withColumn(
            "model_no", F.lit(model_version).cast("bigint")
        )

    def process_new_files(*_micro_batch) -> None:
        nonlocal model_version, model
        with scratch_scope():
            new_files = watcher.arrivals(watcher.raw.entries(), store.files())
            if new_files is None:
                return
            if model_store.latest_number() != model_version:
                model_version, model = load_latest_model(spark, model_dir)
            store.merge(
                watcher.raw.read_csv(new_files).materialized().readings(),
                add_scores,
                files=new_files,
            )

    return start_batches(
        watcher.stream, process_new_files, store.versions.root.path, trigger
    )
