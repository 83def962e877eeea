"""Detect benchmark items in documents by greedy string tiling, even if their parts are reordered.

A seed is an n-gram of ``min_match`` words, and every tile consists of seeds shared by both texts. A
single scan of the documents keeps only the segments whose seeds match a Bloom filter built from the
benchmark. A join on seeds generates candidate document-item pairs, which tiling then verifies. Full
texts are not shuffled, and the benchmark can be any size: only the size-capped filter is broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.bloom import BitSlicedBloom
from millwright.llm.columns import (
    make_arrow_udf,
    document_key,
    to_list_array,
    records,
    make_text_udf,
    unique_column_name,
)
from millwright.llm.text import HASH_MULTIPLIER, Characters, Words, mix64
from millwright.llm.tiling import tile_patterns
from millwright.operators.skew import lookup_join, shuffle_lookup_join
from millwright.sources.scratch import materialize

_SEGMENTS_SCHEMA = (
    "words array<long>, starts array<long>, ends array<long>, seeds array<long>"
)
_TILINGS_SCHEMA = (
    "array<struct<covered: long, spans: array<struct<start: long, end: long>>>>"
)
# Seeds found in more items than this count as template text, such as a standard question prefix.
_TEMPLATE_ITEM_THRESHOLD = 8
# Maximum number of candidate items tiled against a document in one batch.
_ITEMS_PER_BATCH = 1024


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for detecting a leaked benchmark item.

    An item has leaked if tiles of at least ``min_match`` words cover at least ``min_coverage`` of
    it. Words are case-insensitive sequences of letters and digits. Items with fewer than
    ``min_match`` words, including null items, are too generic to count as leaked.
    """

    min_match: int = 5
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1."
            )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report each document row's overlap with a benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the leaked item count ``n_items``, the ``item_id`` and
    ``coverage`` of the item with the highest coverage, and the sorted, distinct tile ``spans`` of
    all leaked items as code point offsets. The last three are null for a clean document. Ties go to
    the lowest item id, and items with identical words count once. Duplicate documents each get the
    same result. Use ``find_leaked_items`` for per-item results.
    """
    segments, leaks = _find_leaks(documents, benchmark, rule)
    ranked_item = F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage")
    leak_stats = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"), F.min(ranked_item).alias("best")
    )
    tiles = leaks.select("key", F.explode("spans").alias("span"))
    spans = tiles.groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    leak_summary = materialize(leak_stats.join(spans, "key"))
    return shuffle_lookup_join(
        segments.select("key", "doc_id"), leak_summary, ["key"]
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "spans",
    )


def find_leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``spans`` per document and leaked item.

    Items with identical words are each listed under their own id. Duplicate rows are listed once.
    """
    segments, leaks = _find_leaks(documents, benchmark, rule)
    doc_ids = segments.select("key", "doc_id").distinct()
    digest = F.xxhash64(_full_text_segments(rule)["words"]).alias("digest")
    item_ids = benchmark.select("item_id", digest).distinct()
    leaks_with_ids = leaks.drop("item_id").join(doc_ids, "key").join(item_ids, "digest")
    return leaks_with_ids.select("doc_id", "item_id", "coverage", "spans")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving other rows unchanged."""
    key_col = unique_column_name(documents, "key")
    leaks = _find_leaks(documents, benchmark, rule)[1]
    contaminated_keys = materialize(
        leaks.select(F.col("key").alias(key_col)).distinct()
    )
    return lookup_join(
        documents.withColumn(key_col, document_key()),
        contaminated_keys,
        [key_col],
        "left_anti",
    ).drop(key_col)


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return each row's candidate segments and a DataFrame of leaked (document, item) pairs."""
    items = materialize(_deduplicate_items(benchmark, rule))
    seeds = items.select(F.explode("seeds").alias("key"))
    # Partition the seeds across the filter's eight bit slices by their top three bits.
    bloom = BitSlicedBloom.build(
        seeds.withColumn("set_no", F.shiftrightunsigned("key", 61)), 8
    )
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return (
            bloom_broadcast.value.masks(hashes)[:, 0] >> (hashes >> 61).astype(np.uint8)
            & 1
            == 1
        )

    segments_col = _extract_segments(rule.min_match, might_contain).alias("found")
    scanned_docs = documents.select(document_key().alias("key"), "doc_id", segments_col)
    segments = materialize(scanned_docs.select("key", "doc_id", "found.*"))
    candidate_docs = materialize(
        segments.filter(F.array_size("seeds") > 0).dropDuplicates(["key"])
    )
    candidate_pairs = materialize(_find_candidate_pairs(candidate_docs, items, rule))
    scored_pairs = materialize(
        _compute_coverage(candidate_pairs, candidate_docs, items, rule)
    )
    return segments, scored_pairs.filter(F.col("coverage") >= rule.min_coverage)


def _full_text_segments(rule: ContaminationRule) -> Column:
    return _extract_segments(rule.min_match, lambda hashes: np.ones(len(hashes), bool))


def _deduplicate_items(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    segments_col = _full_text_segments(rule).alias("whole")
    return (
        benchmark.select("item_id", segments_col)
        .groupBy("whole.words", "whole.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("length", F.array_size("seeds") + rule.min_match - 1)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _find_candidate_pairs(
    candidate_docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the (document, item) pairs whose shared seeds could reach ``min_coverage``.

    Seed coverage is an upper bound on tile coverage. Joining on template seeds would pair every
    item using a template with every document containing it. If an item's template seeds cannot
    reach the threshold on their own, they are excluded from the join and assumed to match.
    """
    item_seeds = items.select(
        "item", "length", F.posexplode("seeds").alias("place", "seed")
    )
    seed_frequencies = item_seeds.groupBy("seed").agg(
        F.count_distinct("item").alias("items")
    )
    template_seeds = materialize(
        seed_frequencies.filter(F.col("items") > _TEMPLATE_ITEM_THRESHOLD)
    )
    item_seeds = lookup_join(item_seeds, template_seeds, ["seed"])
    template_coverage = (
        item_seeds.filter(F.col("items").isNotNull())
        .groupBy("item", "length")
        .agg(_count_covered_words(rule).alias("assumed"))
        .filter(F.col("assumed") / F.col("length") < rule.min_coverage)
    )
    inverted_index = materialize(
        item_seeds.join(template_coverage, ["item", "length"], "left")
        .filter(F.col("items").isNull() | F.col("assumed").isNull())
        .select(
            "seed",
            "item",
            "length",
            "place",
            F.coalesce("assumed", F.lit(0)).alias("assumed"),
        )
    )
    doc_seeds = candidate_docs.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    return (
        lookup_join(doc_seeds, inverted_index, ["seed"], "inner")
        .groupBy("key", "item", "length", "assumed")
        .agg(_count_covered_words(rule).alias("reached"))
        .filter(
            (F.col("reached") + F.col("assumed")) / F.col("length") >= rule.min_coverage
        )
        .select("key", "item")
    )


def _compute_coverage(
    candidate_pairs: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule,
) -> DataFrame:
    """Compute ``coverage`` and ``spans`` for every candidate pair.

    Items are batched before the join with documents, so a page that contains an entire benchmark is
    not replicated once per item.
    """
    patterns = items.select(
        "item", F.struct("item_id", "length", "words").alias("pattern")
    )
    tiled_batches = (
        lookup_join(candidate_pairs, patterns, ["item"], "inner")
        .groupBy("key", F.expr(f"item div {_ITEMS_PER_BATCH}"))
        .agg(F.collect_list("pattern").alias("pattern"))
        .join(candidate_docs.hint("merge"), "key")
        .select("key", "pattern", _compute_tilings(rule.min_match).alias("tiling"))
    )
    pairs = tiled_batches.select("key", F.inline(F.arrays_zip("pattern", "tiling")))
    coverage = (F.col("tiling.covered") / F.col("pattern.length")).alias("coverage")
    digest = F.xxhash64("pattern.words").alias("digest")
    return pairs.select("key", "pattern.item_id", digest, coverage, "tiling.spans")


def _count_covered_words(rule: ContaminationRule) -> Column:
    """Count the item words covered by a group's seeds. Group size is bounded by the item length."""
    spans = F.transform(
        F.collect_set("place"), lambda pos: F.sequence(pos, pos + rule.min_match - 1)
    )
    return F.array_size(F.array_distinct(F.flatten(spans)))


def _extract_segments(
    ngram_size: int, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Extract the seeds that pass ``seed_filter`` and their words. A null word marks a gap."""

    def extract(texts: list[bytes]) -> pa.Array:
        characters = Characters.of(texts)
        words = Words.of(characters)
        seeds = words.hashes
        for offset in range(1, ngram_size):
            seeds = seeds[:-1] * HASH_MULTIPLIER + words.hashes[offset:]
        seeds = mix64(seeds)
        in_same_text = words.owners[: len(seeds)] == words.owners[ngram_size - 1 :]
        seed_indices = np.flatnonzero(seed_filter(seeds) & in_same_text)
        is_covered = np.zeros(len(words.hashes), bool)
        for offset in range(ngram_size):
            is_covered[seed_indices + offset] = True
        follows_covered = np.roll(is_covered, 1) & (
            np.diff(words.owners, prepend=-1) == 0
        )
        word_indices = np.flatnonzero(is_covered | follows_covered)
        text_offsets = characters.bounds[words.owners[word_indices]]
        word_counts, seed_counts = (
            np.bincount(words.owners[indices], minlength=len(texts))
            for indices in (word_indices, seed_indices)
        )
        return records(
            words=to_list_array(
                pa.array(
                    words.hashes[word_indices].view(np.int64),
                    mask=~is_covered[word_indices],
                ),
                word_counts,
            ),
            starts=to_list_array(
                words.starts[word_indices] - text_offsets, word_counts
            ),
            ends=to_list_array(words.ends[word_indices] - text_offsets, word_counts),
            seeds=to_list_array(seeds[seed_indices].view(np.int64), seed_counts),
        )

    return make_text_udf(extract, _SEGMENTS_SCHEMA)("text")


def _compute_tilings(min_match: int) -> Column:
    """Compute the covered word count and the tiles' document spans for each item in a batch."""

    def tile_batches(
        item_batches: pa.Array, texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        covered_counts, tile_counts, spans = [], [], []
        for row in zip(item_batches, texts, starts, ends, strict=True):
            patterns, text, word_starts, word_ends = (value.as_py() for value in row)
            for tiles in tile_patterns(patterns, text, min_match):
                covered_counts.append(sum(tile.length for tile in tiles))
                tile_counts.append(len(tiles))
                spans += sorted(
                    (word_starts[pos], word_ends[pos + length - 1])
                    for _, pos, length in tiles
                )
        start, end = np.array(spans, np.int64).reshape(-1, 2).T
        span_lists = to_list_array(records(start=start, end=end), tile_counts)
        tilings = records(covered=np.array(covered_counts, np.int64), spans=span_lists)
        return to_list_array(tilings, item_batches.value_lengths().to_numpy())

    return make_arrow_udf(tile_batches, _TILINGS_SCHEMA)(
        "pattern.words", "words", "starts", "ends"
    )
