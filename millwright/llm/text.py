"""Flat array representations of the characters and words in a text batch, for vectorized code."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Character class bit flags. MARK covers combining marks, such as accents and vowel signs.
LETTER, MARK, DIGIT, SPACE, UPPER = 1, 2, 4, 8, 16
WORD = LETTER | MARK | DIGIT

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_INDEX_BITS = 16


class Characters(NamedTuple):
    """Concatenated code points of a text batch. Each text's range includes an appended newline."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Characters":
        """Decode UTF-8 texts; invalid bytes become the replacement character."""
        decoded = [text.decode(errors="replace") + "\n" for text in texts]
        codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        return cls(codes, np.cumsum([0, *map(len, decoded)]))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each character belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Words(NamedTuple):
    """The words (runs of letters and digits) in a text batch, with case-insensitive hashes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> "Words":
        """Find and hash the words; ``starts`` and ``ends`` are offsets into ``characters``."""
        folded = folding(WORD).take(characters.codes)
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        # Use one polynomial for the whole batch, then shift each word's terms to start at power 0.
        num_chars = len(folded)
        powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, num_chars))
        shifts = powers[num_chars - 1 - starts] * np.uint64(
            pow(int(HASH_MULTIPLIER), -num_chars - 1, 2**64)
        )
        hashes = mix64(np.add.reduceat(folded * powers, starts) * shifts)
        word_counts = np.diff(np.searchsorted(starts, characters.bounds))
        return cls(
            hashes, starts, ends, np.repeat(np.arange(len(word_counts)), word_counts)
        )

    def pair_hashes(self) -> np.ndarray:
        """Return the bigram hash of each word and the previous word in the same text, if any."""
        previous = np.roll(self.hashes, 1)
        previous[find_run_starts(self.owners)] = 0
        return mix64(previous * HASH_MULTIPLIER + self.hashes)


def count_terms(hashes: np.ndarray, text_indices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a new hash, the text index and the count for each distinct term of each text."""
    keys = (
        text_indices.astype(np.uint64) << 64 - _TEXT_INDEX_BITS
        | hashes >> _TEXT_INDEX_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        mix64(keys << _TEXT_INDEX_BITS),
        (keys >> 64 - _TEXT_INDEX_BITS).astype(np.intp),
        counts,
    )


def find_run_starts(labels: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative labels."""
    return np.flatnonzero(np.diff(labels, prepend=-1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes all bits of uint64 values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class flags."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    flags = np.zeros(len(all_chars), np.uint8)
    flags[np.strings.isalpha(all_chars)] |= LETTER
    flags[np.strings.isdigit(all_chars)] |= DIGIT
    flags[np.strings.isspace(all_chars)] |= SPACE
    flags[np.strings.isupper(all_chars)] |= UPPER
    flags[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] |= MARK
    return flags


@cache
def folding(flag_mask: int) -> np.ndarray:
    """Return a table that lowercases code points with a flag in ``flag_mask`` and zeroes others."""
    flags = character_kinds()
    folded = np.arange(len(flags), dtype=np.uint32)
    uppercase_codes = np.flatnonzero(flags & UPPER)
    folded[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    folded[flags & flag_mask == 0] = 0
    return folded
