"""Corpus-wide fuzzy line deduplication.

Two lines are a candidate pair if the SimHashes of their character n-grams share a bucket key and
are within a maximum Hamming distance. They are linked if their normalized text also meets an edit
similarity threshold. One occurrence is kept per connected component. The hash-based search can miss
similar pairs, especially those with edits in nearly every word, but never links a dissimilar pair.

Identical lines share one ``form`` id and are sketched once. Lines are shuffled as hashes, and text
is fetched only for candidates. To avoid all-pairs comparison of, say, a million variants of one
footer, each form in a large bucket is first verified against its predecessor, and then only
candidates still in different components are verified. The resulting components are the same as if
every candidate had been verified.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import (
    Batches,
    list_array_to_matrix,
    document_key,
    map_batches,
    unique_column_name,
    expand_struct,
)
from millwright.llm.components import connected_components
from millwright.llm.lines import (
    KEYS_PER_SKETCH,
    allowed_edits,
    are_similar,
    line_fingerprints,
    normalized_lines,
    filter_lines,
)
from millwright.llm.text import HASH_MULTIPLIER, find_run_starts, mix64
from millwright.operators.skew import lookup_join, shuffle_lookup_join
from millwright.settings import get_shuffle_partitions
from millwright.sources.folders import read_parquet
from millwright.sources.scratch import (
    freeing_shuffles,
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

# Maximum Hamming distance, out of 256 bits. Unrelated lines differ in about half of the bits.
MAX_DISTANCE = 96
MIN_SIMILARITY = 0.8
# Buckets with more forms than this are treated as large. Does not affect results.
_LARGE_BUCKET_THRESHOLD = 16
# Approximate number of forms per slice when a bucket is self-joined.
_FORMS_PER_SLICE = 256
# Approximate number of sketch pairs compared at a time.
_STEP_PAIRS = 2**14
# Buckets with more forms than this skip prefiltering and are passed intact to the slicing stage.
_SIFTED_FORMS = 2048
# Maximum and minimum number of keys per sketch shuffled in one pass, and the byte budget that
# selects a value in that range. These do not affect results.
_PASS_KEYS = 29
_FEWEST_PASS_KEYS = 3
_PASS_BYTES = 100 * 2**20
_BIT_COLUMNS = [f"bits_{i}" for i in range(4)]
_KEY_COLUMNS = [f"keys_{i}" for i in range(KEYS_PER_SKETCH)]
# A sketch indexed under one of its keys. ``rest`` is the key's offset within its key range.
_ENTRY_DTYPE = np.dtype(
    [
        ("bits", "u8", 4),
        ("form", "i8"),
        ("length", "i4"),
        ("rest", "i4"),
        ("level", "i1"),
    ]
)


def deduplicate_lines(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Keeps the first occurrence in the document with the lowest id. Null ids sort last, and ties are
    broken by a hash of the text. Lines with no words, including blank lines, are always kept. A
    document with every line removed gets an empty text, and null text stays null. Rows with the
    same id and text are collapsed into one.
    """
    key_col = unique_column_name(documents, "key")
    kept_col = unique_column_name(documents, "kept")
    output_path = create_scratch_folder(documents.sparkSession) / "kept"
    with scratch_scope():
        texts_df = documents.select(document_key().alias("key"), "text")
        occurrences_df = _find_first_occurrences(texts_df, max_distance, min_similarity)
        kept_lines_df = write_and_read(
            _group_by_document(occurrences_df), output_path
        ).toDF(key_col, kept_col)
    # Duplicate rows are merged before the shuffle, and the join then reuses its partitioning.
    deduplicated_df = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    joined_df = deduplicated_df.join(kept_lines_df.hint("merge"), key_col, "left")
    return expand_struct(joined_df, filter_lines("text", kept_col)).drop(
        key_col, kept_col
    )


def _find_first_occurrences(
    texts_df: DataFrame, radius: int, min_similarity: float
) -> DataFrame:
    """Return the ``first`` occurrence (document key and line number) of each component."""
    scratch_dir = create_scratch_folder(texts_df.sparkSession)
    lines_df = texts_df.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    form = F.xxhash64("line").alias("form")
    first = F.min(
        F.struct("key", F.col("line_no").cast("long").alias("line_no"))
    ).alias("first")
    forms_df = write_and_read(lines_df.groupBy(form).agg(first), scratch_dir / "forms")
    fingerprint = F.inline(line_fingerprints("line", min_similarity))
    fingerprints_df = lines_df.select("line").distinct().select(form, fingerprint)
    with scratch_scope():
        members_df = _find_bucket_members(
            fingerprints_df, forms_df, radius, min_similarity
        )
        members_df = write_and_read(members_df, scratch_dir / "members")

    def verify_candidates(pairs_df: DataFrame, *endpoint_cols: str) -> DataFrame:
        ordered_cols = F.least(*endpoint_cols).alias("source"), F.greatest(
            *endpoint_cols
        ).alias("target")
        links = materialize(pairs_df.select(*ordered_cols).distinct())
        candidate_lines_df = materialize(_fetch_lines(texts_df, forms_df, links))
        return materialize(
            _verify_pairs(_join_line_text(links, candidate_lines_df), min_similarity)
        )

    neighbours_df = _pair_neighbours_in_large_buckets(members_df).filter(
        _is_candidate_pair(radius, min_similarity)
    )
    neighbour_links_df = verify_candidates(neighbours_df, "one.form", "other.form")
    slices_df = _build_sorted_slices(
        members_df, connected_components(neighbour_links_df), min_similarity
    )
    cross_pairs_df = map_batches(
        slices_df, partial(_find_cross_group_pairs, radius), "one long, other long"
    )
    cross_links_df = verify_candidates(cross_pairs_df, "one", "other")
    groups_df = connected_components(neighbour_links_df.union(cross_links_df)).toDF(
        "form", "group"
    )
    representatives_df = (
        forms_df.join(groups_df, "form")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )
    singletons_df = forms_df.join(groups_df, "form", "left_anti")
    return singletons_df.select("first").union(representatives_df.select("first"))


def _group_by_document(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy("first.key").agg(
        F.collect_list("first.line_no").alias("line_numbers")
    )


def _find_bucket_members(
    fingerprints_df: DataFrame,
    forms_df: DataFrame,
    radius: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return a row with a form's length and bits for each bucket where it may have a candidate."""
    scratch_dir = create_scratch_folder(fingerprints_df.sparkSession)
    n_forms = max(forms_df.count(), 1)
    keys_per_pass = min(
        _PASS_KEYS,
        max(_FEWEST_PASS_KEYS, _PASS_BYTES // (n_forms * _ENTRY_DTYPE.itemsize)),
    )
    schema = f"form long, level int, length long, {', '.join(f'{name} long' for name in _BIT_COLUMNS)}"
    # The keys take more space than the texts, so free them before joining the members.
    with scratch_scope():
        blocks = _stored_blocks(fingerprints_df)
        pass_dfs = []
        for key_indices in np.split(
            np.arange(KEYS_PER_SKETCH),
            range(keys_per_pass, KEYS_PER_SKETCH, keys_per_pass),
        ):
            pass_df = _bucket_by_keys(
                blocks, key_indices, n_forms, radius, min_similarity
            )
            pass_dfs.append(
                write_and_read(pass_df, scratch_dir / f"from_{key_indices[0]}")
            )
        decoded_df = map_batches(blocks.select("entries"), _decode_entries, schema)
        sketches_df = write_and_read(decoded_df, scratch_dir / "sketches")
    members_df = (
        reduce(DataFrame.union, pass_dfs).repartition("form", "level").distinct()
    )
    return members_df.join(sketches_df.hint("merge"), ["form", "level"]).drop("level")


def _stored_blocks(fingerprints_df: DataFrame) -> DataFrame:
    """Write and read back one row per batch of sketches: ``entries`` plus one column per key."""

    def pack_sketches(batches: Batches) -> Batches:
        for batch in batches:
            n_levels = batch["sketches"].value_lengths().to_numpy()
            bits, keys = batch["sketches"].flatten().flatten()
            entries = np.zeros(len(bits), _ENTRY_DTYPE)
            entries["bits"] = list_array_to_matrix(bits, len(_BIT_COLUMNS)).view(
                np.uint64
            )
            entries["level"] = np.arange(len(entries)) - np.repeat(
                n_levels.cumsum() - n_levels, n_levels
            )
            for name in ("form", "length"):
                entries[name] = np.repeat(batch[name].to_numpy(), n_levels)
            key_columns = (
                np.frombuffer(b"".join(keys.to_pylist()), np.uint32)
                .reshape(-1, KEYS_PER_SKETCH)
                .T
            )
            yield pa.record_batch(
                [[values.tobytes()] for values in (entries, *key_columns)], column_names
            )

    column_names = ["entries", *_KEY_COLUMNS]
    path = create_scratch_folder(fingerprints_df.sparkSession) / "blocks"
    schema = ", ".join(f"{name} binary" for name in column_names)
    # Hashes do not benefit from dictionary encoding, and rows are too large to buffer 100 at once.
    options = {"parquet.enable.dictionary": False, "parquet.page.size.row.check.min": 1}
    blocks = map_batches(
        fingerprints_df.select("form", "length", "sketches"), pack_sketches, schema
    )
    with freeing_shuffles(fingerprints_df.sparkSession):
        blocks.write.options(**options).parquet(path)
    return read_parquet(fingerprints_df.sparkSession, schema, path)


def _decode_entries(blocks: Batches) -> Batches:
    for block in (block for batch in blocks for block in batch["entries"]):
        entries = np.frombuffer(block.as_py(), _ENTRY_DTYPE)
        dtypes = {"form": np.int64, "level": np.int32, "length": np.int64}
        bits = dict(
            zip(_BIT_COLUMNS, entries["bits"].T.copy().view(np.int64), strict=True)
        )
        yield pa.record_batch(
            {name: entries[name].astype(dtypes[name]) for name in dtypes} | bits
        )


def _bucket_by_keys(
    blocks: DataFrame,
    key_indices: np.ndarray,
    n_forms: int,
    radius: int,
    min_similarity: float,
) -> DataFrame:
    """Bucket sketches by their keys at ``key_indices`` and return ``_build_member_table`` rows.

    Most keys produce no candidates, so they are shuffled as packed arrays per key range instead of
    one row per key, and are filtered immediately after the shuffle.
    """
    n_ranges = max(
        2 * get_shuffle_partitions(blocks.sparkSession),
        n_forms * len(key_indices) // 2**18,
    )
    range_size = min(len(key_indices) * 2**32 // n_ranges + 1, 2**30)
    key_cols = [_KEY_COLUMNS[i] for i in key_indices]

    def pack_by_range(batches: Batches) -> Batches:
        for batch in batches:
            entry_buffer, *key_buffers = (
                b"".join(column.to_pylist()) for column in batch.columns
            )
            keys = np.column_stack(
                [np.frombuffer(buffer, np.uint32) for buffer in key_buffers]
            )
            buckets = (keys + (key_indices << 32)).ravel()
            order = np.argsort(buckets)
            entries = np.frombuffer(entry_buffer, _ENTRY_DTYPE).take(
                order // len(key_indices)
            )
            range_ids, entries["rest"] = np.divmod(buckets[order], range_size)
            run_starts = find_run_starts(range_ids)
            packed = [chunk.tobytes() for chunk in np.split(entries, run_starts[1:])]
            yield pa.record_batch(
                {"start": range_ids[run_starts] * range_size, "entries": packed}
            )

    def filter_range(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].to_pylist()), _ENTRY_DTYPE)
        return _build_member_table(
            _filter_candidate_entries(entries, radius, min_similarity)
        )

    packed_df = map_batches(
        blocks.select("entries", *key_cols), pack_by_range, "start long, entries binary"
    )
    schema = "bucket long, size long, form long, level int, before long"
    return packed_df.groupBy("start").applyInArrow(filter_range, schema)


def _filter_candidate_entries(
    entries: np.ndarray, radius: int, min_similarity: float
) -> np.ndarray:
    """Keep entries close to another in their bucket, and all entries of oversized buckets."""
    sort_keys = (entries["rest"].astype(np.int64) << 32) + entries["length"]
    order = np.argsort(sort_keys)
    sizes = np.diff(find_run_starts(sort_keys[order] >> 32), append=len(order))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    entries = entries.take(order)
    sort_keys = sort_keys[order]
    keep_mask = np.repeat(sizes > _SIFTED_FORMS, sizes)
    bits = entries["bits"].T.copy()
    lower_bounds = sort_keys - ((1 - min_similarity) * entries["length"] + 1e-9).astype(
        np.int64
    )
    pair_counts = np.searchsorted(lower_bounds, sort_keys, "right") - np.arange(
        1, len(sort_keys) + 1
    )
    probe_idx = np.flatnonzero(~keep_mask & (pair_counts > 0))
    for left, right in _generate_range_pairs(
        probe_idx, probe_idx + 1, pair_counts[probe_idx]
    ):
        bit_diffs = (np.bitwise_count(word[left] ^ word[right]) for word in bits)
        close_idx = np.flatnonzero(sum(bit_diffs, np.int16(0)) <= radius)
        keep_mask[left[close_idx]] = keep_mask[right[close_idx]] = True
    return entries[keep_mask]


def _build_member_table(entries: np.ndarray) -> pa.Table:
    """Return each entry with its ``bucket``, the bucket ``size`` and the form ``before`` it.

    The bucket id is a hash of its members, so the many keys shared by near-duplicates produce
    identical rows.
    """
    entries = entries.take(
        np.lexsort([entries[name] for name in ("level", "form", "rest")])
    )
    form = entries["form"].copy()
    level = entries["level"].astype(np.int32)
    bucket_starts = find_run_starts(entries["rest"])
    sizes = np.diff(bucket_starts, append=len(form))
    hashes = mix64(
        mix64(form.view(np.uint64)) + (level.astype(np.uint64) + 1) * HASH_MULTIPLIER
    )
    return pa.table(
        {
            "bucket": np.repeat(
                np.add.reduceat(hashes, bucket_starts).view(np.int64), sizes
            ),
            "size": np.repeat(sizes, sizes),
            "form": form,
            "level": level,
            "before": pa.array(
                np.roll(form, 1), mask=np.diff(entries["rest"], prepend=-1) != 0
            ),
        }
    )


def _generate_range_pairs(
    left_idx: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each of ``left_idx`` with ``counts`` consecutive indices from ``starts``, in chunks."""
    for chunk in np.split(
        np.arange(len(left_idx)), find_run_starts(counts.cumsum() // _STEP_PAIRS)[1:]
    ):
        sizes = counts[chunk]
        offsets = np.repeat(starts[chunk] + sizes - sizes.cumsum(), sizes)
        yield np.repeat(left_idx[chunk], sizes), offsets + np.arange(len(offsets))


def _is_candidate_pair(radius: int, min_similarity: float) -> Column:
    """Check that ``one`` and ``other`` pass both the length and Hamming distance filters."""
    left_length = F.col("one.length")
    right_length = F.col("other.length")
    xor_cols = [
        F.col(f"one.{name}").bitwiseXOR(F.col(f"other.{name}")) for name in _BIT_COLUMNS
    ]
    length_ok = F.abs(left_length - right_length) <= allowed_edits(
        F.greatest(left_length, right_length), min_similarity
    )
    return length_ok & (sum(map(F.bit_count, xor_cols)) <= radius)


def _pair_neighbours_in_large_buckets(members_df: DataFrame) -> DataFrame:
    """Join each form in a large bucket (``one``) to its predecessor (``other``)."""
    large_buckets_df = members_df.filter(F.col("size") > _LARGE_BUCKET_THRESHOLD)
    predecessors_df = large_buckets_df.withColumn("before", F.col("form"))
    return large_buckets_df.alias("one").join(
        predecessors_df.alias("other").hint("merge"), ["bucket", "before"]
    )


def _fetch_lines(
    texts_df: DataFrame, forms_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the forms that appear in ``links``, with their normalized text as ``line``."""
    endpoints_df = links.select(
        F.explode(F.array("source", "target")).alias("form")
    ).distinct()
    linked_forms_df = materialize(forms_df.join(endpoints_df, "form", "left_semi"))
    documents_df = lookup_join(
        texts_df, materialize(_group_by_document(linked_forms_df)), ["key"], "inner"
    )
    lines_df = documents_df.select(
        "key", F.inline(normalized_lines("text", "line_numbers"))
    )
    keyed_lines_df = lines_df.select(
        F.struct("key", "line_no").alias("first"), "line"
    ).distinct()
    return linked_forms_df.join(keyed_lines_df, "first")


def _join_line_text(links: DataFrame, candidate_lines_df: DataFrame) -> DataFrame:
    for endpoint in ("target", "source"):
        lines_df = candidate_lines_df.select("form", "line").toDF(
            endpoint, f"{endpoint}_line"
        )
        links = shuffle_lookup_join(links, lines_df, [endpoint], "inner")
    return links


def _verify_pairs(pairs_df: DataFrame, min_similarity: float) -> DataFrame:
    is_similar = are_similar("source_line", "target_line", min_similarity)
    return pairs_df.filter(is_similar).select("source", "target")


def _build_sorted_slices(
    members_df: DataFrame, components_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Split buckets into length-sorted slices, adding the ``shortest`` length a form can match.

    Each form has one ``home`` slice and is replicated to all the others, unless it is ``settled``,
    i.e. in the largest group of a large bucket. This avoids generating pairs within that group.
    """
    grouped_df = lookup_join(
        members_df.drop("before"), components_df.toDF("form", "group"), ["form"]
    )
    grouped_df = grouped_df.withColumn("group", F.coalesce("group", "form"))
    group_sizes_df = (
        grouped_df.filter(F.col("size") > _LARGE_BUCKET_THRESHOLD)
        .groupBy("bucket", "group")
        .count()
    )
    largest_df = materialize(
        group_sizes_df.groupBy("bucket").agg(
            F.max_by("group", "count").alias("largest")
        )
    )
    in_largest_group = F.col("group").eqNullSafe(F.col("largest"))
    flagged_df = lookup_join(grouped_df, largest_df, ["bucket"]).withColumn(
        "settled", in_largest_group
    )
    n_slices = F.ceil(F.col("size") / _FORMS_PER_SLICE)
    home_slice = F.pmod(F.xxhash64("form"), n_slices)
    target_slices = F.when(F.col("settled"), F.array(home_slice)).otherwise(
        F.sequence(F.lit(0), n_slices - 1)
    )
    return (
        flagged_df.withColumn("slice", F.explode(target_slices))
        .withColumn("home", F.col("slice") == home_slice)
        .drop("size", "largest")
        .repartition("bucket", "slice")
        .sortWithinPartitions("bucket", "slice", "length")
        .withColumn(
            "shortest", F.col("length") - allowed_edits(F.col("length"), min_similarity)
        )
    )


def _find_cross_group_pairs(radius: int, batches: Batches) -> Batches:
    """Yield same-slice pairs from different groups that pass the length and Hamming filters."""
    for rows in _rebatch_by_slice(batches):
        form, group, in_largest_group, length = (
            rows[name] for name in ("form", "group", "settled", "length")
        )
        slice_offsets = np.cumsum(_find_slice_starts(rows)) << 32
        build_idx = np.flatnonzero(rows["home"])
        probe_idx = np.flatnonzero(~in_largest_group)
        sort_keys = slice_offsets + length
        lower_bounds = slice_offsets + rows["shortest"]
        starts = np.searchsorted(sort_keys[build_idx], lower_bounds[probe_idx])
        counts = (
            np.searchsorted(lower_bounds[build_idx], sort_keys[probe_idx], "right")
            - starts
        ).clip(0)
        for left, positions in _generate_range_pairs(probe_idx, starts, counts):
            right = build_idx[positions]
            cross_group_idx = np.flatnonzero(
                in_largest_group[right] | (group[left] < group[right])
            )
            left, right = left[cross_group_idx], right[cross_group_idx]
            bit_diffs = (
                np.bitwise_count(rows[name][left] ^ rows[name][right])
                for name in _BIT_COLUMNS
            )
            is_close = sum(bit_diffs, np.int16(0)) <= radius
            yield pa.record_batch(
                {"one": form[left[is_close]], "other": form[right[is_close]]}
            )


def _rebatch_by_slice(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch sorted rows into column arrays so that no slice spans two batches."""
    pending = []
    for batch in batches:
        rows = {name: np.asarray(batch[name]) for name in batch.column_names}
        rows |= {name: rows[name].view(np.uint64) for name in _BIT_COLUMNS}
        if last_start := np.flatnonzero(_find_slice_starts(rows)).max(initial=0):
            yield _concat_columns(
                [*pending, {name: values[:last_start] for name, values in rows.items()}]
            )
            pending = []
        pending.append({name: values[last_start:] for name, values in rows.items()})
    if pending:
        yield _concat_columns(pending)


def _find_slice_starts(rows: dict[str, np.ndarray]) -> np.ndarray:
    bucket_changed, slice_changed = (
        np.diff(rows[name], prepend=-1) != 0 for name in ("bucket", "slice")
    )
    return bucket_changed | slice_changed


def _concat_columns(chunks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
