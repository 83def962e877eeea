"""The failure classifier: a scaler and a class-balanced random forest."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.numbers import is_finite
from millwright.ml.binned import BinnedExamples
from millwright.ml.matrix import require_finite, with_model_features
from millwright.ml.metrics import DECISION_THRESHOLD
from millwright.ml.scaler import SCALED_COLUMNS, build_scaler_stage
from millwright.ml.split import (
    HOLDOUT_FRACTION,
    SEED,
    Deck,
    compute_balanced_weights,
    map_label_to_value,
    validate_label_counts,
    compute_training_sizes,
)
from millwright.ml.trees import to_spark_model
from millwright.ml.voting import Voters
from millwright.schema import LABEL, MODEL_FEATURES
from millwright.shipping import ship_package
from millwright.sources.folders import Folder, literal_path
from millwright.sources.scratch import materialize

MIN_ROWS_PER_LABEL = 2

# Column metadata that lets Spark ML skip a pass over the labels.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_TRAINING_METADATA_FILE = "training.json"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and the fraction of data held out for evaluation.

    The model depends only on these settings and the data, not on the cluster. ``partitions`` is a
    setting because Spark ML draws bootstrap samples per partition. Spark ML also caches over 1 KB
    per row, so datasets with more than ``binned_above`` rows are trained as ``BinnedExamples``,
    using as many partitions as needed. ``max_fit_rows``, if set, caps the training set with a
    seeded sample of at most half that many rows per label.
    """

    trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    seed: int = SEED
    holdout_share: Fraction = HOLDOUT_FRACTION
    partitions: int = 8
    max_fit_rows: int | None = None
    binned_above: int = 300_000


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Scaled and weighted examples that can be reused to train multiple forests."""

    examples: DataFrame | BinnedExamples
    preparation: Sequence[Transformer]
    scaling: Mapping[str, tuple[float, float]]
    size: int


def prepare_training_set(
    rows: DataFrame, settings: ForestSettings, size: int | None = None
) -> AbstractContextManager[TrainingSet]:
    """Fit the scaler and class weights on ``Deck`` rows, caching them until the context exits.

    Pass ``size`` to skip counting the rows if the count is already known.
    """
    if settings.max_fit_rows is not None:
        rows = rows.filter(F.col("draw") <= settings.max_fit_rows // 2)
        size = None
    if size is None:
        size = rows.count()
    prepare = (
        _prepare_binned_set if size > settings.binned_above else _prepare_vector_set
    )
    return prepare(rows.select(*MODEL_FEATURES, LABEL, "draw"), settings)


@contextmanager
def _prepare_binned_set(
    rows: DataFrame, settings: ForestSettings
) -> Iterator[TrainingSet]:
    label_counts, moments = _compute_training_stats(rows)
    # Round the moments, because their last digits depend on partitioning and row order.
    scaling = {
        name: tuple(float(f"{x:.9g}") for x in pair) for name, pair in moments.items()
    }
    preprocessing_stages = _build_preprocessing_stages(scaling)
    scaled_df = preprocessing_stages[0].transform(rows)
    examples = BinnedExamples.of(
        scaled_df, list(SCALED_COLUMNS.values()), label_counts, settings.max_bins
    )
    examples.blocks.persist()
    try:
        yield TrainingSet(
            examples, preprocessing_stages, scaling, sum(label_counts.values())
        )
    finally:
        examples.blocks.unpersist()


@contextmanager
def _prepare_vector_set(
    rows: DataFrame, settings: ForestSettings
) -> Iterator[TrainingSet]:
    """Prepare examples for Spark ML, whose bootstrap samples depend on partitioning and row order.

    Rows are partitioned and sorted by ``draw`` so that sampling is deterministic across clusters
    and across task retries after executor loss.
    """
    repartitioned_df = rows.repartition(settings.partitions, "draw")
    sorted_df = repartitioned_df.sortWithinPartitions("draw", LABEL).persist()
    try:
        label_counts, scaling = _compute_training_stats(sorted_df)
        preprocessing_stages = _build_preprocessing_stages(scaling)
        weight = map_label_to_value(compute_balanced_weights(label_counts)).alias(
            "_weight"
        )
        label = F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA)
        examples = (
            PipelineModel(preprocessing_stages)
            .transform(sorted_df)
            .select("_features", label, weight)
        )
        yield TrainingSet(
            examples, preprocessing_stages, scaling, sum(label_counts.values())
        )
    finally:
        sorted_df.unpersist()


@dataclass(frozen=True)
class FailureModel:
    """A fitted scaler and random forest, bundled so that they stay in sync.

    ``record`` holds the training metadata: ``settings``, ``fit_rows`` and ``scaling``.
    Models that were loaded or trained on binned rows also have ``voters`` for faster scoring.
    """

    stages: PipelineModel
    record: Mapping[str, object]
    voters: Voters | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST,
        size: int | None = None,
    ) -> "FailureModel":
        """Fit the scaler, class weights and forest on ``Deck`` rows (``size`` rows, if known)."""
        with prepare_training_set(rows, settings, size) as training_set:
            return cls.grow(training_set, settings)

    @classmethod
    def grow(
        cls, training_set: TrainingSet, settings: ForestSettings
    ) -> "FailureModel":
        """Train a forest on a prepared training set."""
        examples, voters = training_set.examples, None
        if isinstance(examples, BinnedExamples):
            nodes = examples.grow(settings.trees, settings.max_depth, settings.seed)
            voters = Voters.of(nodes, len(MODEL_FEATURES))
            forest = to_spark_model(
                examples.blocks.sparkSession, nodes, len(MODEL_FEATURES)
            )
            forest.setFeaturesCol("_features").setProbabilityCol("_probabilities")
        else:
            forest = _build_classifier(settings).fit(examples)
            # Drop the training summary: it references the session, which is not always serializable.
            forest._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        forest.setRawPredictionCol("").setPredictionCol("")
        metadata = {
            "settings": {
                **asdict(settings),
                "holdout_share": str(settings.holdout_share),
            },
            "fit_rows": training_set.size,
            "scaling": {
                name: list(moments) for name, moments in training_set.scaling.items()
            },
        }
        return cls(PipelineModel([*training_set.preparation, forest]), metadata, voters)

    @classmethod
    def load(cls, path: str) -> "FailureModel":
        """Load a model written by ``save``."""
        spark = SparkSession.active()
        folder = Folder(spark, path)
        metadata = (
            json.loads(folder.read_file(_TRAINING_METADATA_FILE))
            if folder.holds(_TRAINING_METADATA_FILE)
            else {}
        )
        model = PipelineModel.load(path)
        forest_dir = f"{len(model.stages) - 1}_{model.stages[-1].uid}"
        nodes = spark.read.parquet(
            literal_path(folder / f"stages/{forest_dir}/data")
        ).toArrow()
        return cls(model, metadata, Voters.of(nodes, len(MODEL_FEATURES)))

    def save(self, path: str) -> None:
        """Save the model to a new folder in Spark ML format, with its training metadata as JSON."""
        self.stages.save(path)
        content = json.dumps(self.record, indent=2).encode()
        Folder(SparkSession.active(), path).write_file(_TRAINING_METADATA_FILE, content)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (the mean failure probability across trees) and ``prediction``."""
        if self.voters is None:
            transformed_df = self.stages.transform(with_model_features(rows))
            probability = vector_to_array(F.col("_probabilities"))[1]
        else:
            ship_package(rows.sparkSession)
            transformed_df = self.stages.stages[0].transform(with_model_features(rows))
            probability = self.voters.probability(list(SCALED_COLUMNS.values()))
        scored_df = transformed_df.select(
            *rows.columns, probability.alias("probability")
        )
        prediction = (F.col("probability") > DECISION_THRESHOLD).cast("bigint")
        return scored_df.withColumn("prediction", prediction)

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized decrease in Gini impurity, averaged over the trees."""
        importance_values = self.stages.stages[-1].featureImportances.toArray().tolist()
        return dict(zip(MODEL_FEATURES, importance_values, strict=True))

    def split_thresholds(self) -> dict[str, set[float]]:
        """Return each feature's split thresholds across all trees, in unscaled units."""
        thresholds = {name: set() for name in MODEL_FEATURES}
        debug_string = self.stages.stages[-1].toDebugString
        for feature_index, scaled_threshold in re.findall(
            r"\(feature (\d+) <= ([^)]+)\)", debug_string
        ):
            name = MODEL_FEATURES[int(feature_index)]
            mean, scale = self.record["scaling"][name]
            thresholds[name].add(mean + scale * float(scaled_threshold))
        return thresholds


@dataclass(frozen=True)
class HoldoutFit:
    """A fitted model and its scored holdout set."""

    model: FailureModel
    holdout: DataFrame
    train_rows: int
    holdout_rows: int


def prepare_deck(
    features: DataFrame, seed: int, min_rows_per_label: int, keep: Sequence[str] = ()
) -> Deck:
    """Shuffle, validate and materialize the labeled rows of a feature table for training.

    Only the model's columns and those in ``keep`` are retained.
    """
    has_invalid_features = ~reduce(operator.and_, map(is_finite, MODEL_FEATURES))
    columns = list(dict.fromkeys([*keep, *MODEL_FEATURES, LABEL]))
    dataset = Deck.shuffle(
        with_model_features(features), seed, has_invalid_features, columns
    )
    validate_label_counts(dataset.counts, min_rows_per_label)
    if dataset.flagged:
        require_finite(dataset.rows)
    return Deck(materialize(dataset.rows), dataset.counts)


def fit_with_holdout(
    features: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    keep: Sequence[str] = (),
) -> HoldoutFit:
    """Split a feature table, fit on the training set only and score the holdout set.

    The holdout contains the model's columns and those in ``keep``.
    """
    dataset = prepare_deck(features, settings.seed, MIN_ROWS_PER_LABEL, keep)
    is_holdout = dataset.is_holdout(settings.holdout_share)
    train_rows = sum(
        compute_training_sizes(dataset.counts, settings.holdout_share).values()
    )
    model = FailureModel.fit(dataset.rows.filter(~is_holdout), settings, train_rows)
    holdout_df = model.score(dataset.rows.filter(is_holdout).drop("draw"))
    return HoldoutFit(
        model, holdout_df, train_rows, sum(dataset.counts.values()) - train_rows
    )


def _build_preprocessing_stages(
    scaling: Mapping[str, tuple[float, float]],
) -> list[Transformer]:
    assembler = VectorAssembler(
        inputCols=list(SCALED_COLUMNS.values()),
        outputCol="_features",
        handleInvalid="keep",
    )
    return [build_scaler_stage(scaling), assembler]


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_features",
        labelCol=LABEL,
        weightCol="_weight",
        probabilityCol="_probabilities",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        # Use the conventional floor(sqrt(feature count)); Spark's "sqrt" would round up.
        featureSubsetStrategy=str(math.isqrt(len(MODEL_FEATURES))),
        cacheNodeIds=True,
        # Cap a task's histogram memory per pass. Finer bins take more passes, not more memory.
        maxMemoryInMB=64,
        # Measured in passes. Longer fits checkpoint to the shared folder to truncate their lineage.
        checkpointInterval=12,
    )


def _compute_training_stats(
    df: DataFrame,
) -> tuple[dict[int, int], dict[str, tuple[float, float]]]:
    """Compute the label counts and each feature's mean and scale in a single aggregation.

    Per-partition results are merged on the driver in a fixed order for bitwise reproducibility.
    """
    agg_funcs = (F.avg, F.var_pop, F.min, F.max)
    agg_exprs = [F.array(*map(agg_func, MODEL_FEATURES)) for agg_func in agg_funcs]
    summary_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(LABEL), *agg_exprs
    )
    partition_stats = sorted(summary_df.collect())
    sizes = [row[1] for row in partition_stats]
    num_failures = int(sum(row[2] for row in partition_stats))
    label_counts = {0: sum(sizes) - num_failures, 1: num_failures}
    validate_label_counts(label_counts, 1)
    means, variances, mins, maxs = np.array(
        [row[3:] for row in partition_stats]
    ).transpose(1, 0, 2)
    mean = np.average(means, axis=0, weights=sizes)
    stddev = np.sqrt(np.average(variances + (means - mean) ** 2, axis=0, weights=sizes))
    is_constant = (mins.min(axis=0) == maxs.max(axis=0)) | (stddev == 0)
    centers = np.where(is_constant, mins.min(axis=0), mean)
    scales = np.where(is_constant, 1, stddev)
    return label_counts, dict(
        zip(MODEL_FEATURES, zip(centers.tolist(), scales.tolist()), strict=True)
    )
