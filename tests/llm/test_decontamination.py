from itertools import accumulate
from random import Random

import pytest

from millwright.llm import queries, tables
from millwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaked_items,
)
from millwright.llm.tiling import tile_patterns
from millwright.sources.literals import create_small_df
from tests.llm import by_hand
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def test_report_matches_brute_force_tiling(spark):
    rng = Random(1)
    common_prefix = generate_text(rng, 9)
    items = [
        f"{common_prefix} {generate_text(rng, rng.choice([4, 14, 24]))}"
        for _ in range(10)
    ]
    rows = []
    for doc_id in range(60):
        words = perturb_text(rng, rng.choice(items), rng.randint(0, 2)).split()
        split_points = sorted(rng.choices(range(len(words)), k=2))
        segments = [
            " ".join(words[start:end])
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        separator = f". {generate_text(rng, 2)}\n"
        rows.append((doc_id, separator.join(rng.sample(segments, rng.randint(1, 3)))))
    expected = []
    for doc_id, text in rows:
        tilings = [
            by_hand.greedy_string_tiling(item.split(), by_hand.tokenize_words(text), 5)
            for item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item.split())
            for tiles, item in zip(tilings, items)
        ]
        num_leaks = sum(coverage >= 0.5 for coverage in coverages)
        best_match = (
            (coverages.index(max(coverages)), max(coverages))
            if num_leaks
            else (None, None)
        )
        expected.append((doc_id, num_leaks > 0, num_leaks, *best_match))
    benchmark_df = create_small_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    assert 15 < sum(row[1] for row in expected) < 50
    report_df = contamination_report(documents(spark, rows), benchmark_df)
    assert_same_rows(report_df.drop("spans"), expected)


def test_pruning_unmatched_windows_preserves_tiles():
    rng = Random(4)
    for _ in range(200):
        patterns = [rng.choices([1, 2, 3], k=rng.randint(0, 16)) for _ in range(3)]
        text = rng.choices([1, 2, 3, 4, None], [9, 9, 9, 2, 1], k=rng.randint(0, 50))
        min_match = rng.randint(1, 4)
        expected = [
            by_hand.greedy_string_tiling(pattern, text, min_match)
            for pattern in patterns
        ]
        assert list(tile_patterns(patterns, text, min_match)) == expected


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    rng = Random(3)
    items = [generate_text(rng, 30) for _ in range(5000)]
    benchmark_df = create_small_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    [row] = contamination_report(
        documents(spark, [(1, "\n".join(items))]), benchmark_df
    ).collect()
    offsets = accumulate((len(item) + 1 for item in items), initial=0)
    spans = [(start, start + len(item)) for start, item in zip(offsets, items)]
    assert tuple(row) == (1, True, len(items), 0, 1.0, spans)


def test_reports_coverage_and_spans_per_leaked_item(spark):
    rng = Random(5)
    full_item, prefix, suffix, absent_item = (
        generate_text(rng, num_words) for num_words in (10, 9, 3, 10)
    )
    text = f"{prefix}. Then: {full_item}"
    items = [
        (1, full_item),
        (2, f"{prefix} {suffix}"),
        (3, absent_item),
        (4, full_item.upper()),
    ]
    benchmark_df = create_small_df(spark, items, BENCHMARK_SCHEMA)
    docs_df = documents(spark, [(7, text), (7, text), (None, text), (8, suffix)])
    first_span = (0, len(prefix))
    last_span = (len(text) - len(full_item), len(text))
    expected_leaks = [
        (1, 1.0, [last_span]),
        (2, 0.75, [first_span]),
        (4, 1.0, [last_span]),
    ]
    rows = (
        find_leaked_items(docs_df, benchmark_df).orderBy("doc_id", "item_id").collect()
    )
    assert rows == [(doc_id, *leak) for doc_id in (None, 7) for leak in expected_leaks]
    report_rows = (
        contamination_report(docs_df, benchmark_df).orderBy("doc_id").collect()
    )
    assert [row.spans for row in report_rows] == [[first_span, last_span]] * 3 + [None]


@pytest.fixture
def leaky(spark):
    rng = Random(2)
    first = generate_text(rng, 12)
    second = generate_text(rng, 8)
    text = f"é字 {second.upper()}! {generate_text(rng, 9, 'de')} ({first})"
    items = [(7, f"{first}. {second}"), (8, f"{first} {second}")]
    items += [(9, None), (10, "x y"), (None, "")]
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (1, second),
        *make_edge_case_documents(),
    ]
    return with_conflicting_columns(documents(spark, rows)), create_small_df(
        spark, items, BENCHMARK_SCHEMA
    )


def test_locates_reordered_passage(leaky):
    docs_df, benchmark_df = leaky
    report_rows = contamination_report(docs_df, benchmark_df).collect()
    text = docs_df.first().text
    contaminated_rows = [row for row in report_rows if row.contaminated]
    assert len(report_rows) == docs_df.count()
    assert_same_rows(
        [row[:5] for row in contaminated_rows],
        [(doc_id, True, 1, 7, 1.0) for doc_id in (1, 1, None)],
    )
    second, first = (text[span.start : span.end] for span in contaminated_rows[0].spans)
    assert f"{first}. {second.lower()}" == benchmark_df.first().text


def test_drops_only_contaminated_rows_with_broadcast_disabled(leaky, crowded):
    docs_df, benchmark_df = leaky
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), collect_tuples(docs_df)[3:]
    )


def test_empty_benchmark_drops_no_rows(leaky):
    docs_df, benchmark_df = leaky
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_flags_sample_documents_containing_benchmark_item(spark, corpus_dir):
    benchmark_df = tables.benchmark(spark, corpus_dir)
    items = [
        " ".join(by_hand.tokenize_words(row.text)) for row in benchmark_df.collect()
    ]
    rows = collect_tuples(tables.documents(spark, corpus_dir).select("doc_id", "text"))
    normalized_rows = [
        (doc_id, " ".join(by_hand.tokenize_words(text))) for doc_id, text in rows
    ]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_rows
    ]
    report_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)
