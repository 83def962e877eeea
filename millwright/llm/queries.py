"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from millwright.llm import recipe, tables
from millwright.llm.decontamination import contamination_report
from millwright.llm.html_extraction import BlockLabeller
from millwright.llm.line_dedup import deduplicate_lines
from millwright.llm.near_dedup import near_duplicate_groups
from millwright.llm.quality import QualityModel, measure
from millwright.llm.sharding import assign_shards, write_shards
from millwright.llm.simhash import as_hex
from millwright.llm.token_store import TokenStore
from millwright.sources.scratch import create_scratch_folder


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one block per line."""
    pages = tables.read_pages(spark, data_dir)
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out of training."""
    documents = tables.documents(spark, data_dir)
    is_holdout = recipe.is_language_holdout().alias("held_out")
    predictions_df = recipe.train_language_model(documents).identify(documents)
    return predictions_df.select("doc_id", is_holdout, "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(tables.documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", as_hex("fingerprint"))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and its sampling rate in the target mixture."""
    documents = tables.documents(spark, data_dir)
    mixture = recipe.fit_domain_mixture(documents, tables.labels(spark, data_dir))
    columns = "doc_id", "source", "n_tokens", "domain", "posteriors", "rate", "copies"
    return mixture.assess(documents).select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag the holdout rows."""
    is_holdout = recipe.is_quality_holdout()
    stats_df = measure(tables.documents(spark, data_dir))
    model = QualityModel.fit(
        stats_df, tables.labels(spark, data_dir).filter(~is_holdout)
    )
    return model.score(stats_df).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as compressed token ids, then read back each one's location and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark) / "tokens")
    store.write(tables.documents(spark, data_dir))
    return store.documents(with_ids=False)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(tables.documents(spark, data_dir).select("doc_id", "text"))


def extendible_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to size-bounded shards, then read back each one's shard assignment."""
    sharded_df = assign_shards(tables.documents(spark, data_dir))
    written_df = write_shards(sharded_df, create_scratch_folder(spark) / "shards")
    return written_df.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matching item and its position."""
    documents = tables.documents(spark, data_dir)
    return contamination_report(documents, tables.benchmark(spark, data_dir))
