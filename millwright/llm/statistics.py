"""Text quality statistics that separate prose from noise in any language with word delimiters."""

import numpy as np
from pyspark.sql import Column

from millwright.llm.columns import matrix_to_list_array, make_text_udf
from millwright.llm.text import (
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    Characters,
    Words,
    character_kinds,
    count_terms,
)

STATISTICS = (
    "log_characters",
    "log_line_length",
    "log_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "finished_line_share",
    "short_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
)
# Words of up to this many characters are mostly stop words, such as articles and prepositions.
_SHORT_WORD_LENGTH = 3


def document_statistics(text: Column | str) -> Column:
    """Return an array column of each document's ``STATISTICS``, all 0 for null or empty text."""
    return make_text_udf(
        lambda texts: matrix_to_list_array(_compute_statistics(texts)), "array<double>"
    )(text)


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    characters = Characters.of(texts)
    stats = _compute_character_stats(characters) | _compute_word_stats(
        Words.of(characters), len(texts)
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _compute_character_stats(characters: Characters) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, characters.bounds[:-1], dtype=np.int32)

    codes = characters.codes
    flags = character_kinds().take(characters.codes)
    is_period = codes == ord(".")
    is_newline = codes == ord("\n")
    num_chars = np.diff(characters.bounds) - 1
    num_lines = count_per_text(is_newline)
    num_punctuation = count_per_text(is_period | (codes == ord(",")))
    denominator = np.maximum(num_chars, 1)
    return {
        "log_characters": np.log1p(num_chars),
        "log_line_length": np.log1p(num_chars / num_lines),
        "letter_share": count_per_text(flags & LETTER != 0) / denominator,
        "capital_share": count_per_text(flags & UPPER != 0) / denominator,
        "digit_share": count_per_text(flags & DIGIT != 0) / denominator,
        "space_share": (count_per_text(flags & SPACE != 0) - 1) / denominator,
        "punctuation_share": num_punctuation / denominator,
        "symbol_share": (count_per_text(flags == 0) - num_punctuation) / denominator,
        "finished_line_share": count_per_text(is_newline & np.roll(is_period, 1))
        / num_lines,
    }


def _compute_word_stats(words: Words, num_texts: int) -> dict[str, np.ndarray]:
    denominator = np.maximum(np.bincount(words.owners, minlength=num_texts), 1)

    def mean_per_text(
        values: np.ndarray, text_indices: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) / denominator

    lengths = words.ends - words.starts
    has_previous_word = np.diff(words.owners, prepend=-1) == 0
    _, term_text_indices, term_counts = count_terms(words.hashes, words.owners)
    _, bigram_text_indices, bigram_counts = count_terms(
        words.pair_hashes(), words.owners
    )
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, term_text_indices, term_counts - 1)
    return {
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "short_word_share": mean_per_text(lengths <= _SHORT_WORD_LENGTH),
        "stutter_share": mean_per_text(
            has_previous_word & (words.hashes == np.roll(words.hashes, 1))
        ),
        "top_word_share": max_repeats / denominator,
        "repeated_word_share": mean_per_text(term_counts - 1, term_text_indices),
        "repeated_pair_share": mean_per_text(bigram_counts - 1, bigram_text_indices),
    }
