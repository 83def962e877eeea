"""Weighted SimHash document fingerprints and exact Hamming-distance search.

A fingerprint depends only on its text, so fingerprints are comparable across corpora and runs.
Search uses the permuted block tables in ``hamming`` to find every match within a radius.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import make_text_udf
from millwright.llm.hamming import summarize_close_pairs
from millwright.llm.simhash import compute_simhash
from millwright.llm.text import Characters, Words, count_terms
from millwright.operators.skew import shuffle_lookup_join
from millwright.sources.scratch import materialize

DEFAULT_RADIUS = 3


def term_fingerprint(text: Column | str) -> Column:
    """Return the 64-bit SimHash of the full text, or zero if it is null or has no words.

    Terms are word bigrams, ignoring case and punctuation. A term that occurs n times has weight
    1 + ln n, so that a repeated phrase does not dominate the fingerprint.
    """
    return make_text_udf(_compute_fingerprints, "long")(text)


def count_neighbours(rows: DataFrame, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows with a ``fingerprint`` within ``radius`` bits.

    Duplicate rows count as neighbours of each other, and a null fingerprint has none. Pairs are
    counted in the task that finds them and never written out. ``rows`` is read more than once.
    """
    non_null_df = rows.select("fingerprint").dropna()
    row_counts = materialize(
        non_null_df.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    )
    partial_counts = summarize_close_pairs(
        row_counts, radius, _count_nearby_rows, "fingerprint long, rows long"
    )
    neighbour_counts = (
        partial_counts.union(row_counts.select("fingerprint", F.col("rows") - 1))
        .filter(F.col("rows") > 0)
        .groupBy("fingerprint")
        .agg(F.sum("rows").alias("n_neighbours"))
    )
    joined_df = shuffle_lookup_join(
        rows.drop("n_neighbours"), materialize(neighbour_counts), ["fingerprint"]
    )
    return joined_df.withColumn("n_neighbours", F.coalesce("n_neighbours", F.lit(0)))


def search(
    queries: DataFrame, corpus: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Pair each ``query`` fingerprint with every corpus ``match`` within ``radius`` bits.

    Both inputs need a ``fingerprint`` column; nulls are ignored. Each distinct pair of fingerprints
    is returned once, with its ``distance``. Join back to the inputs to get the matching rows.
    """
    is_query = F.col("is_query")
    in_corpus = F.col("in_corpus")
    tagged_df = queries.select("fingerprint", F.lit(True).alias("is_query")).union(
        corpus.select("fingerprint", F.lit(False))
    )
    source_flags = [
        F.bool_or(is_query).alias("is_query"),
        F.bool_or(~is_query).alias("in_corpus"),
    ]
    distinct_df = materialize(
        tagged_df.dropna().groupBy("fingerprint").agg(*source_flags)
    )
    near_matches = summarize_close_pairs(
        distinct_df, radius, _collect_matches, "query long, match long"
    )
    exact_matches = distinct_df.filter(is_query & in_corpus).select(
        "fingerprint", "fingerprint"
    )
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("match")))
    return near_matches.union(exact_matches).withColumn("distance", distance)


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    words = Words.of(Characters.of(texts))
    hashes, doc_indices, term_counts = count_terms(words.pair_hashes(), words.owners)
    return pa.array(
        compute_simhash(
            hashes, doc_indices, len(texts), np.round(256 * (1 + np.log(term_counts)))
        )
    )


def _count_nearby_rows(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict:
    row_counts = rows["rows"].to_numpy()
    neighbour_counts = np.zeros(len(rows), np.int64)
    np.add.at(neighbour_counts, left, row_counts[right])
    np.add.at(neighbour_counts, right, row_counts[left])
    return {
        "fingerprint": rows["fingerprint"].to_numpy()[neighbour_counts > 0],
        "rows": neighbour_counts[neighbour_counts > 0],
    }


def _collect_matches(rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray) -> dict:
    query_idx = np.append(left, right)
    match_idx = np.append(right, left)
    is_match = (
        np.asarray(rows["is_query"])[query_idx]
        & np.asarray(rows["in_corpus"])[match_idx]
    )
    fingerprints = rows["fingerprint"].to_numpy()
    return {
        "query": fingerprints[query_idx[is_match]],
        "match": fingerprints[match_idx[is_match]],
    }
