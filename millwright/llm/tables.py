"""Readers for the corpus tables, which are stored in one directory as ``<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.folders import StrPath, literal_path


def documents(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, declared ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``, for a subset of documents."""
    return _read_table(spark, data_dir, "labels")


def benchmark(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not leak into training data."""
    return _read_table(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and raw ``html``."""
    return _read_table(spark, data_dir, "pages")


def _read_table(spark: SparkSession, data_dir: StrPath, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{os.fspath(data_dir)}/{name}.parquet"))
