"""Test fingerprints, the Hamming join, connected components and near-duplicate removal."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from millwright.llm import queries, tables
from millwright.llm.components import EDGE_SCHEMA, connected_components
from millwright.llm.fingerprints import count_neighbours, search, term_fingerprint
from millwright.llm.hamming import (
    MAX_BUCKET_ROWS,
    build_block_tables,
    find_spanning_edges,
)
from millwright.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from millwright.sources.literals import create_small_df
from tests.llm import by_hand
from tests.llm.made_up import (
    conflicting_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.llm.plans import count_left_input_shuffles
from tests.support import assert_same_rows, configured, collect_tuples


def make_clustered_fingerprints() -> list[int]:
    """Return random fingerprints plus a dense cluster around one of them, with some duplicates."""
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(fingerprints[0] ^ sum(1 << bit for bit in flipped_bits))
    return [value - 2**63 for value in fingerprints + fingerprints[50:70]]


def create_fingerprint_df(spark, fingerprints):
    return create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )


@pytest.fixture
def small_buckets(spark):
    limits = {
        MAX_BUCKET_ROWS.name: "64",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with configured(spark, limits):
        yield


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_neighbour_counts_are_exact_in_dense_cluster(spark, small_buckets, radius):
    fingerprints = make_clustered_fingerprints()
    expected = [
        (a, sum(by_hand.distance(a, b) <= radius for b in fingerprints) - 1)
        for a in fingerprints
    ]
    counts_df = count_neighbours(
        create_fingerprint_df(spark, [*fingerprints, None]), radius
    )
    assert_same_rows(counts_df, [*expected, (None, 0)])


def test_oversized_buckets_are_split_to_fit_row_limit(spark, small_buckets):
    entries_df = build_block_tables(
        create_fingerprint_df(spark, set(make_clustered_fingerprints())), 3
    )
    assert (
        entries_df.groupBy("table", "prefix").count().agg(F.max("count")).first()[0]
        <= 64
    )


def test_search_finds_all_matches_within_radius_and_spanning_edges_are_sparse(spark):
    fingerprints = make_clustered_fingerprints()
    query_values = [*fingerprints[::50], fingerprints[0] ^ 1 << 40]
    df = create_fingerprint_df(spark, fingerprints)
    all_pairs = {
        (a, b, by_hand.distance(a, b)) for a in query_values for b in fingerprints
    }
    matches_df = search(create_fingerprint_df(spark, [*query_values, None]), df)
    assert_same_rows(matches_df, [row for row in all_pairs if row[2] <= 3])
    edges = collect_tuples(find_spanning_edges(df.distinct(), 3, "fingerprint"))
    expected = by_hand.group_linked_items(
        list(set(fingerprints)), lambda a, b: by_hand.distance(a, b) <= 3
    )
    assert by_hand.find_connected_components(fingerprints, edges) == expected
    assert len(edges) < 4 * len(fingerprints) and all(
        by_hand.distance(*edge) <= 3 for edge in edges
    )


def test_connected_components_of_graph_too_large_for_one_task(spark, crowded):
    chain = [(n, n + 1) for n in range(120)]
    hub = [(500, n) for n in range(501, 560)]
    edges = [*chain, *hub, (-5, -6), (-6, -5), (900, 900)]
    components = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_small_df(spark, edges, EDGE_SCHEMA))
    ):
        components[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(
        map(frozenset, components.values())
    ) == by_hand.find_connected_components(nodes, edges)
    assert all(component in members for component, members in components.items())


def test_term_fingerprint_distance_grows_with_text_changes(spark):
    rng = Random(2)
    text = generate_text(rng, 900)
    versions = [
        text,
        text.upper() + "!",
        perturb_text(rng, text),
        perturb_text(rng, text, 150),
    ]
    rows = [
        *enumerate([*versions, generate_text(rng, 900)]),
        *make_edge_case_documents(),
    ]
    fingerprints = [
        value
        for value, in collect_tuples(
            documents(spark, rows).select(term_fingerprint("text"))
        )
    ]
    same, small_edit, large_edit, unrelated = (
        by_hand.distance(fingerprints[0], value) for value in fingerprints[1:5]
    )
    assert same == 0 and small_edit <= 3 < large_edit < unrelated
    assert fingerprints[5:8] == [0, 0, 0] and fingerprints[11] == fingerprints[12]
    assert count_neighbours(create_fingerprint_df(spark, [])).count() == 0


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [by_hand.shingle_simhash(row[1]) for row in rows]
    min_doc_ids = {}
    for group in by_hand.group_linked_items(
        list(set(fingerprints)), lambda a, b: by_hand.distance(a, b) <= 3
    ):
        ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in group and row[0] is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (row[0], value, min_doc_ids[value]) for row, value in zip(rows, fingerprints)
    ]


def test_sample_corpus_groups_match_reference(spark, corpus_dir):
    rows = collect_tuples(tables.documents(spark, corpus_dir).select("doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, corpus_dir), expected)


def test_edge_case_documents_and_transitive_near_duplicates(spark):
    rng = Random(3)
    chain = [generate_text(rng, 1500)]
    for _ in range(30):
        chain.append(perturb_text(rng, chain[-1]))
    rows = [
        *zip(range(31, 0, -1), chain),
        (50, "One\x0bTWO"),
        (51, "one two"),
        *make_edge_case_documents(),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    expected = expected_groups(rows)
    groups = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_tuples(near_duplicate_groups(df))
    ]
    assert_same_rows(groups, expected)
    deduplicated_df = drop_near_duplicates(df)
    assert count_left_input_shuffles(deduplicated_df) == 1
    assert deduplicated_df.columns == df.columns and conflicting_columns_unchanged(
        result := deduplicated_df.collect()
    )
    # Two different texts share doc_id 9007, so one row is kept for each.
    assert_same_rows(
        [row[:1] for row in result], [*{row[2:] for row in expected}, (9007,)]
    )


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
