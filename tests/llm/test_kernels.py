"""Test task-level kernels against reference implementations and with round trips."""

import os
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwright.llm import language_id, rans
from millwright.llm.components import label_components
from millwright.llm.html_blocks import parse_page
from millwright.llm.html_features import NUM_FEATURES, PageOutline
from millwright.llm.lines import within_band, is_within_edit_distance
from millwright.llm.lstm import BiLstm
from millwright.llm.quality import isotonic_fit
from millwright.llm.simhash import compute_simhash
from millwright.llm.text import Characters, Words
from millwright.llm.tiling import greedy_tiles
from millwright.llm.tokenizing import BulkEncoder
from tests.llm import by_hand

examples = settings(deadline=None, database=None, derandomize=True, max_examples=200)


@examples
@given(st.lists(st.text("abAB é字1.\n", max_size=12), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(Characters.of([text.encode() for text in texts]))
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in by_hand.tokenize_words(text)
    ]
    assert words.owners.tolist() == [text_idx for text_idx, _ in expected]
    pairs = set(zip(words.hashes.tolist(), [word for _, word in expected], strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@pytest.mark.parametrize("window", [1, 3, 16])
def test_ngrams_are_independent_of_window_size(monkeypatch, window):
    rng = Random(window)
    texts = [
        "".join(rng.choices("abcÉ字 .1", k=rng.randint(0, 40))) for _ in range(300)
    ]

    def count_ngrams() -> Counter:
        batches = language_id._hash_ngrams([text.encode() for text in texts])
        return Counter(
            pair
            for hashes, text_indices in batches
            for pair in zip(text_indices, hashes)
        )

    baseline = count_ngrams()
    monkeypatch.setattr(language_id, "_WINDOW", window)
    assert count_ngrams() == baseline
    normalized = [re.sub("[ .1]+", " ", f" {text} ") for text in texts]
    expected = Counter(
        (text_idx, text[start : start + length])
        for text_idx, text in enumerate(normalized)
        for length in language_id.NGRAM_LENGTHS
        for start in range(len(text) - length + 1)
    )
    frequencies = [
        sorted((key[0], n) for key, n in counts.items())
        for counts in (baseline, expected)
    ]
    assert frequencies[0] == frequencies[1]


def test_simhash_applies_weights_and_clears_tied_bits():
    hashes = np.array([0b0011, 0b0101, 0b0011, 0b0101], np.uint64)
    text_indices = np.array([0, 0, 1, 1])
    assert compute_simhash(
        hashes, text_indices, 3, np.array([1.0, 1, 1, 2])
    ).tolist() == [0b0001, 0b0101, 0]


@examples
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_label_components_returns_labels_and_spanning_forest(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    labels, forest = label_components(20, left, right)
    expected = by_hand.find_connected_components(range(20), edges)
    assert all(labels[node] == min(group) for group in expected for node in group)
    assert (
        by_hand.find_connected_components(range(20), [edges[n] for n in forest])
        == expected
    )
    assert len(forest) == 20 - len(expected)


@examples
@given(st.text("ab é", max_size=14), st.text("ab é", max_size=14))
def test_edit_distance(left, right):
    edits = by_hand.edit_distance(left, right)
    assert is_within_edit_distance(left, right, edits) and not is_within_edit_distance(
        left, right, edits - 1
    )


def test_banded_edit_distance_matches_reference():
    rng = Random(2)
    for _ in range(600):
        original = edited = "".join(rng.choices("abc", k=rng.randint(0, 60)))
        for _ in range(rng.randint(0, 8)):
            pos = rng.randint(0, len(edited))
            inserted = rng.choices("abc", k=rng.randint(0, 5))
            edited = (
                edited[:pos] + "".join(inserted) + edited[pos + rng.randint(0, 5) :]
            )
        shorter, longer = sorted((original, edited), key=len)
        edits = by_hand.edit_distance(original, edited)
        strip_size = rng.randint(1, 9)
        for max_edits in (edits // 2, edits - 1, edits, edits + 1, 3 * edits):
            assert within_band(shorter, longer, max_edits, strip_size) == (
                edits <= max_edits
            )


def test_edit_distance_on_long_lines_with_distant_insertions():
    line = "".join(Random(3).choices("abcde ", k=500_000))
    longer = f"x {line[:200_000]}y {line[200_000:]} z"
    assert is_within_edit_distance(line, longer, len(line) // 5)
    assert is_within_edit_distance(line, longer, 6) and not is_within_edit_distance(
        line, longer, 5
    )


def test_greedy_string_tiling_matches_reference():
    rng = Random(1)
    for _ in range(300):
        pattern = rng.choices([1, -2], k=rng.randint(0, 24))
        text = rng.choices([1, -2, None], [10, 10, 1], k=rng.randint(0, 30))
        min_match = rng.randint(1, 5)
        expected = by_hand.greedy_string_tiling(pattern, text, min_match)
        assert greedy_tiles(pattern, text, min_match) == expected


@examples
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_fit_matches_max_min_formula(points):
    values, weights = np.array(points).T
    size = len(values)
    expected = [
        max(
            min(
                np.average(values[a:b], weights=weights[a:b])
                for b in range(n + 1, size + 1)
            )
            for a in range(n + 1)
        )
        for n in range(size)
    ]
    assert isotonic_fit(values, weights) == pytest.approx(expected)


def make_zipf_block(size: int) -> tuple[np.ndarray, rans.FrequencyTable, bytes]:
    ids = (np.random.default_rng(size).zipf(1.3, size) % 70_000).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=1))
    return ids, table, rans.encode_block(ids, table)


@pytest.mark.parametrize("size", [0, 1, 2, 511, 512, 513, 5000, 2**19, 2**19 + 1])
def test_blocks_round_trip(size):
    ids, table, block = make_zipf_block(size)
    assert np.array_equal(rans.decode_block(block, table), ids)


def test_blocks_compress_near_entropy_and_decode_from_any_checkpoint():
    ids, table, block = make_zipf_block(1_200_000)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(block) / len(ids) < 1.04 * -(probs * np.log2(probs)).sum()
    for start, stop in [(0, 3), (524_280, 524_300), (1_100_000, 2_000_000), (7, 7)]:
        assert np.array_equal(
            rans.decode_block(block, table, start, stop), ids[start:stop]
        )


def test_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    ids, table, block = make_zipf_block(5000)
    # Each of these blocks is corrupted on purpose for the test.
    flipped = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in (0, 9, 40, 2000)
    ]
    for corrupt_block in (*flipped, block[:-1], b""):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode_block(corrupt_block, table)
    with pytest.raises(rans.CorruptBlockError):
        rans.decode_block(block, make_zipf_block(513)[1])
    with pytest.raises(ValueError, match="lacks"):
        rans.encode_block(ids, make_zipf_block(2)[1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = BulkEncoder(tokenizer_json)
    rng = Random(3)
    parts = [
        *" \n\t\r'.,-_1é字😀\xa0\u2003\u3000\x85\x1c\x00\x7f",
        "  ",
        "'s",
        "'ll",
        "the",
        "A",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "x" * 5000]
    for _ in ("unknown", "remembered"):
        packed = encoder.encode([text.encode() for text in texts])
        for text, ids in zip(texts, packed, strict=True):
            expected = reference.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, encoder.id_type).tolist() == expected, repr(text)
    assert encoder.encode([b""]) == [b""]


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(*(rng.normal(0, 0.5, w.shape) for w in BiLstm.initial(4, 3, rng)))
    inputs = rng.normal(size=(9, 4))
    lengths = np.array([2, 4, 1, 2])
    labels = np.array([1, 0, -1, 1, 1, 0, 0, -1, 1])

    def compute_loss() -> float:
        logits = model.logits(inputs, lengths)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for weight, gradient in zip(
        model, model.gradients(inputs, lengths, labels), strict=True
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weight[index] -= 1e-6
    unbatched_logits = model.logits(inputs[2:6], np.array([4]))
    assert model.logits(inputs, lengths)[2:6] == pytest.approx(unbatched_logits)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;&nbsp;d&#33;<p>e<br>f", ["a bc & d!", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d</div></p>", ["a", "b", "c", "d"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button>',
            ["b"],
        ),
        ("&lt;p&gt; 1 < 2 &amp;amp;", ["<p> 1 < 2 &amp;"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<x-a>a</x-a><x-b>b <x-c>c</x-c></x-b><p><x-d>d</x-d> e", ["a", "b c", "d e"]),
    ],
    ids=["inline", "unread", "lists", "hidden", "references", "deep", "custom"],
)
def test_parse_page_splits_html_into_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_block_inherits_inline_names_only_if_they_span_all_its_text():
    page = parse_page(
        '<p> <ins class="ad"><b>a</b></ins> <p>b <span class="ad">c</span>'
    )
    assert [block.names for block in page.blocks] == [("ad",), ()]


def test_element_names_exclude_modifier_and_topic_classes():
    page = parse_page(
        '<news-story class="content-with-sidebar has-comments tag-social">a'
    )
    assert page.elements[1].names == ("content", "news", "story")


MARKUP_FRAGMENTS = "<p>|</p>|<h1>|<div>|</div>|<a href>|</a>|<li>|<td>|<tr>|<svg>|<![|<!--|-->|&|<|>|x y|<br>"


@examples
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS.split("|")), max_size=25))
def test_arbitrary_markup_yields_features_and_labels(fragments):
    if (page := parse_page("".join(fragments))).blocks:
        assert PageOutline(page).features().shape == (len(page.blocks), NUM_FEATURES)
        assert len(PageOutline(page).markup_labels()) == len(page.blocks)
