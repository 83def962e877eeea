from collections import Counter
from itertools import combinations, pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from millwright.llm import line_dedup
from millwright.llm.line_dedup import MIN_SIMILARITY, deduplicate_lines
from millwright.llm.lines import line_fingerprints, is_within_edit_distance
from millwright.sources.scratch import materialize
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
from tests.support import assert_same_rows, collect_tuples


def collect_sketches_by_line(df) -> dict[tuple[int, int], list]:
    lines_df = df.select("doc_id", F.inline(line_fingerprints("text", MIN_SIMILARITY)))
    return {(row.doc_id, row.line_no): row.sketches for row in lines_df.collect()}


def min_sketch_distance(left: list, right: list) -> float:
    """Return the Hamming distance of the closest pair of sketches, normalized to 64 bits."""
    return (
        min(sum(map(by_hand.distance, a.bits, b.bits)) for a in left for b in right) / 4
    )


def is_similar(left: str, right: str) -> bool:
    return is_within_edit_distance(left, right, max(len(left), len(right)) // 5)


def test_deduplication_matches_brute_force_pairwise_comparison(spark):
    rng = Random(1)
    footer = generate_text(rng, 60)
    phrase = generate_text(rng, 6).split()
    all_lines = [perturb_text(rng, footer, rng.randint(0, 3)) for _ in range(120)]
    # These lines share a fingerprint, but only some are similar, and some only transitively.
    all_lines += [
        " ".join(["again"] * length) for length in (3, 4, 10, 12, 14, 17, 20, 40, 45)
    ]
    all_lines += [" ".join(rng.sample(phrase, 6)) for _ in range(40)]
    all_lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)] + [
        "",
        "---",
        "---",
        "",
    ]
    rng.shuffle(all_lines)
    rows = [(doc_id, "\n".join(all_lines[doc_id::40])) for doc_id in range(40)]
    df = documents(spark, rows)
    lines_by_key = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    normalized = {
        key: form
        for key, line in lines_by_key.items()
        if (form := " ".join(by_hand.tokenize_words(line)))
    }
    groups = by_hand.group_linked_items(
        list(normalized), lambda a, b: is_similar(normalized[a], normalized[b])
    )
    removed_keys = set(normalized) - set(map(min, groups))
    expected = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed_keys
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert len(removed_keys) > 110
    assert_same_rows(deduplicate_lines(df).drop("lang"), expected)


def test_most_lines_with_one_word_changed_have_close_fingerprints(spark):
    rng = Random(2)
    lines = [generate_text(rng, 40) for _ in range(300)]
    df = documents(
        spark,
        [(n, f"{line}\n{perturb_text(rng, line)}") for n, line in enumerate(lines)],
    )
    sketches = collect_sketches_by_line(df)
    assert (
        sum(
            min_sketch_distance(sketches[n, 0], sketches[n, 1]) <= 3 for n in range(300)
        )
        >= 240
    )
    assert (
        min(min_sketch_distance(sketches[n, 0], sketches[n + 1, 0]) for n in range(299))
        > 10
    )


def test_near_duplicate_recall_is_close_to_exact_edit_similarity(spark):
    rng = Random(3)

    # The typos and dates are synthetic test data.
    def add_typos(line: str) -> str:
        positions = rng.sample(range(len(line)), len(line) // 10)
        return "".join(
            "x" if pos in positions else char for pos, char in enumerate(line)
        )

    def append_date(line: str) -> str:
        year = rng.randint(1990, 2030)
        month = rng.randint(1, 12)
        day = rng.randint(1, 28)
        return f"{line} {year} {month} {day}"

    pairs = []
    for num_words in (5, 7, 10, 15, 20, 60):
        for _ in range(100):
            a, b, c, d = (generate_text(rng, num_words) for _ in range(4))
            pairs += [
                ((num_words, "one word"), a, perturb_text(rng, a)),
                ((num_words, "a fifth"), b, perturb_text(rng, b, num_words // 5)),
                ((num_words, "mistyped"), c, add_typos(c)),
                ((num_words, "dated"), append_date(d), append_date(d)),
            ]
    df = documents(
        spark, [(n, f"{left}\n{right}") for n, (_, left, right) in enumerate(pairs)]
    )
    removed_counts = dict(
        collect_tuples(deduplicate_lines(df).select("doc_id", "n_removed"))
    )
    expected_cases = {
        n: case
        for n, (case, left, right) in enumerate(pairs)
        if is_similar(left, right)
    }
    detected = Counter(case for n, case in expected_cases.items() if removed_counts[n])
    recall = {
        case: detected[case] / count
        for case, count in Counter(expected_cases.values()).items()
    }
    assert min(recall.values()) >= 0.95 and detected.total() >= 0.99 * len(
        expected_cases
    ), recall
    assert not any(
        count for n, count in removed_counts.items() if n not in expected_cases
    )


def test_unrelated_lines_are_rejected_without_banded_edit_distance(monkeypatch):
    rng = Random(4)
    monkeypatch.setattr("millwright.llm.lines.within_band", lambda *_: 1 / 0)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(200)
    ]
    lines = [" ".join(rng.choices(words, k=80)) for _ in range(100)]
    assert not any(
        is_similar(left[:250], right[:240]) for left, right in pairwise(lines)
    )


def test_lines_at_edit_distance_threshold_are_similar():
    rng = Random(5)
    for _ in range(2000):
        line = generate_text(rng, rng.randint(1, 30))
        edits = rng.randint(0, 20)
        # The typos are synthetic test data.
        edited, edit_ops = line, rng.sample(
            [("#", 0), ("#", 1), ("", 1)], rng.randint(1, 3)
        )
        for inserted, num_deleted in rng.choices(edit_ops, k=edits):
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited = edited[:pos] + inserted + edited[pos + num_deleted :]
        assert is_within_edit_distance(line, edited, edits)


def test_cross_group_pairs_are_emitted_once_for_any_batch_size():
    rng = Random(6)
    rows = [
        {"bucket": rng.randrange(5), "slice": 0, "length": length, "form": form_id}
        | {
            "group": form_id // 2,
            "settled": False,
            "home": True,
            "shortest": length - length // 5,
        }
        | {f"bits_{part}": rng.getrandbits(64) - 2**63 for part in range(4)}
        for form_id, length in enumerate(rng.choices(range(20, 60), k=200))
    ]
    rows.sort(key=lambda row: (row["bucket"], row["length"]))
    expected = [
        sorted([a["form"], b["form"]])
        for a, b in combinations(rows, 2)
        if a["bucket"] == b["bucket"]
        and a["group"] != b["group"]
        and a["length"] >= b["shortest"]
        if sum(
            by_hand.distance(a[f"bits_{part}"], b[f"bits_{part}"]) for part in range(4)
        )
        <= 125
    ]
    for batch_size in (1, 7, 200):
        batches = pa.Table.from_pylist(rows).to_batches(batch_size)
        pairs = pa.Table.from_batches(line_dedup._find_cross_group_pairs(125, batches))
        assert sorted(map(sorted, collect_tuples(pairs))) == sorted(expected) != []


def test_edge_case_documents(spark):
    rows = [
        (2, "Read more!\n\nown words\nREAD  MORE"),
        (3, "read, more\r"),
        *make_edge_case_documents(),
    ]
    deduplicated_df = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert count_left_input_shuffles(deduplicated_df) == 1
    result = deduplicated_df.collect()
    unchanged_rows = {
        (doc_id, text, 0) for doc_id, text, _ in make_edge_case_documents()
    }
    expected = [(2, "Read more!\n\nown words", 1), (3, "", 1), *unchanged_rows]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in result], expected
    )
    assert conflicting_columns_unchanged(result)


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_multi_pass_shuffle_matches_single_pass_buckets(spark, monkeypatch):
    texts = [(n, f"Page {n} of the made-up manual for the pump") for n in range(20)]
    df = spark.createDataFrame(texts, "form long, text string")
    lines_df = materialize(
        df.select("form", F.inline(line_fingerprints("text", MIN_SIMILARITY)))
    )
    assert line_dedup._PASS_KEYS < line_dedup.KEYS_PER_SKETCH
    multi_pass = sorted(
        collect_tuples(line_dedup._find_bucket_members(lines_df, lines_df))
    )
    monkeypatch.setattr(line_dedup, "_PASS_KEYS", line_dedup.KEYS_PER_SKETCH)
    assert multi_pass and multi_pass == sorted(
        collect_tuples(line_dedup._find_bucket_members(lines_df, lines_df))
    )


def test_bucket_members_include_only_candidate_lines_without_duplicates(spark):
    rng = Random(7)
    # Synthetic test data: unrelated random strings, plus near-duplicates of a few of them.
    texts = ["".join(rng.choices(ascii_lowercase, k=120)) for _ in range(300)]
    texts += [f"{text}s" for text in texts[:20]]
    df = spark.createDataFrame(list(enumerate(texts)), "form long, text string")
    lines_df = materialize(
        df.select("form", F.inline(line_fingerprints("text", MIN_SIMILARITY)))
    )
    members = [
        row.form
        for row in line_dedup._find_bucket_members(lines_df, lines_df).collect()
    ]
    assert sorted(members) == [*range(20), *range(300, 320)]


def test_candidate_filter_keeps_only_close_entries_and_oversized_buckets(monkeypatch):
    monkeypatch.setattr(line_dedup, "_SIFTED_FORMS", 50)
    monkeypatch.setattr(line_dedup, "_STEP_PAIRS", 16)
    rng = np.random.default_rng(8)
    entries = np.zeros(400, line_dedup._ENTRY_DTYPE)
    entries["form"], entries["length"] = np.arange(400), rng.integers(20, 60, 400)
    entries["bits"] = rng.integers(2**64, size=(400, 4), dtype=np.uint64)
    entries["rest"][51:] = rng.integers(1, 60, 349)
    expected = set(range(51))
    for a, b in combinations(np.sort(entries, order=["length", "form"]), 2):
        comparable = (
            a["rest"] == b["rest"] and a["length"] >= b["length"] - b["length"] // 5
        )
        if comparable and np.bitwise_count(a["bits"] ^ b["bits"]).sum() <= 120:
            expected |= {a["form"], b["form"]}
    assert 100 < len(expected) < 300
    assert sorted(
        line_dedup._filter_candidate_entries(entries, 120, 0.8)["form"]
    ) == sorted(expected)
