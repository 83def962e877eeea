"""Corpus pipeline: language identification, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus folder containing the benchmark and labels. Each stage is fitted on its own
input, passes input columns through unchanged, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from millwright.llm import recipe, tables
from millwright.llm.decontamination import drop_contaminated
from millwright.llm.near_dedup import drop_near_duplicates
from millwright.llm.sharding import repartition_by_shard, assign_shards
from millwright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    A document's ``lang`` may be null or wrong. If it is null for all documents, all are dropped.
    """
    return recipe.train_language_model(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows so that each domain reaches its target token share.

    If no document has a label, there are no domains and every row is kept once.
    """
    return recipe.fit_domain_mixture(docs, tables.labels(spark, sf_dir)).sample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard to every row, including duplicates and null ids, and repartition by shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's documents, writing each stage's output as Parquet.

    A stage's intermediate input and scratch data are deleted as soon as its output is written.
    """
    docs = tables.documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), folder / name)
        if previous_folder is not None:
            previous_folder.delete()
        previous_folder = folder
    return docs
