"""Near-duplicate detection using SimHash over word shingles, joined on pigeonhole blocks.

Grouping shuffles fingerprints rather than texts, and deduplicates them first, so a million copies
of a text contribute only one row to the join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.columns import document_key, make_text_udf, unique_column_name
from millwright.llm.components import connected_components
from millwright.llm.hamming import find_spanning_edges
from millwright.llm.simhash import compute_simhash
from millwright.operators.skew import shuffle_lookup_join
from millwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42


def shingle_fingerprint(
    text: Column | str, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle is one shingle; null or blank text hashes to zero.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word.")
    return make_text_udf(partial(_compute_fingerprints, size=shingle_size), "long")(
        text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. Null and blank texts are treated
    as duplicates of each other. Rows with a null id are connected like any other; a component
    containing only such rows has a null ``component_id``.
    """
    fingerprint = shingle_fingerprint("text", shingle_size).alias("fingerprint")
    fingerprints_df = materialize(documents.select("doc_id", fingerprint))
    distinct_df, linked_df = _find_group_representatives(
        fingerprints_df, "doc_id", max_distance
    )
    groups_df = distinct_df.join(linked_df.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("component_id")
    )
    labelled_df = shuffle_lookup_join(
        fingerprints_df, materialize(groups_df), ["fingerprint"]
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, with all its columns.

    The row with the lowest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    fingerprint = shingle_fingerprint("text", shingle_size).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(document_key().alias("key"), fingerprint)
    )
    distinct_df, linked_df = _find_group_representatives(
        fingerprints_df, "key", max_distance
    )
    key_col = unique_column_name(documents, "key")
    retained_keys_df = (
        distinct_df.join(linked_df.hint("merge"), "fingerprint", "left")
        .filter(
            F.col("group_first").isNull() | (F.col("group_first") == F.col("first"))
        )
        .select(F.col("first").alias(key_col))
    )
    # dropDuplicates pre-aggregates before the shuffle, and the join reuses its partitioning. Spark
    # would push a semi join below that step; the keys are distinct, so an inner join is equivalent.
    deduped_df = documents.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduped_df.join(retained_keys_df.hint("merge"), key_col).drop(key_col)


def _find_group_representatives(
    df: DataFrame, id_col: str, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Find the minimum ``id_col`` per fingerprint and per connected component.

    Returns two DataFrames: ``first`` for every distinct fingerprint, and ``group_first`` for every
    fingerprint that is linked to another.
    """
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, "fingerprint"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    min_ids_df = (
        components_df.join(distinct_df.hint("merge"), "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("group_first"))
    )
    return distinct_df, shuffle_lookup_join(
        components_df, materialize(min_ids_df), ["component"]
    )


def _compute_fingerprints(texts: list[bytes], size: int) -> pa.Array:
    hashes = [_hash_shingles(text, size) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_hashes) for text_hashes in hashes]
    )
    return pa.array(compute_simhash(np.concatenate(hashes), text_indices, len(texts)))


def _hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Hash each word shingle, normalizing whitespace first so that shingles are plain slices."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces[size - 1 :].tolist(), len(normalized)]
    spans = zip(starts, ends, strict=False)
    return np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans],
        np.uint64,
    )
