"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Tile(NamedTuple):
    """A run of tokens common to two sequences, with its start offset in each."""

    pattern_start: int
    text_start: int
    length: int


def tile_patterns(
    patterns: Iterable[Sequence[int]], text: Sequence[int | None], min_match: int
) -> Iterator[list[Tile]]:
    """Yield the ``greedy_tiles`` of each pattern against ``text``, indexing the text only once.

    Each pattern is compared only with the ``min_match``-token windows it shares with the text,
    since every tile consists of such windows. Even a text that contains every pattern is therefore
    scanned in full just once, rather than once per pattern.
    """
    starts_by_hash = _index_windows_by_hash(text, min_match)
    for pattern in patterns:
        pattern_hashes = {
            window_hash for _, window_hash in _rolling_hashes(pattern, min_match)
        }
        starts = (
            start
            for pattern_hash in pattern_hashes
            for start in starts_by_hash.get(pattern_hash, ())
        )
        matched_positions = {
            pos for start in starts for pos in range(start, start + min_match)
        }
        positions = sorted(matched_positions | {pos + 1 for pos in matched_positions})
        excerpt = [text[pos] if pos in matched_positions else None for pos in positions]
        tiles = greedy_tiles(pattern, excerpt, min_match)
        yield [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Tiles never overlap and may appear in any order. Ties on length are broken by the earliest
    position in ``pattern``, then in ``text``. None never matches.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = num_unmarked = min(len(pattern), len(text))
    while num_unmarked >= min_match:
        queue = [
            (-run.length, run)
            for run in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue and num_unmarked >= search_length:
            match = heapq.heappop(queue)[1]
            unmarked_runs = _find_unmarked_runs(pattern, text, match)
            if unmarked_runs == [match]:
                for tokens, start in (
                    (pattern, match.pattern_start),
                    (text, match.text_start),
                ):
                    tokens[start : start + match.length] = [None] * match.length
                tiles.append(match)
                num_unmarked -= match.length
                continue
            for run in unmarked_runs:
                if run.length >= search_length:
                    heapq.heappush(queue, (-run.length, run))
        if search_length == min_match:
            break
        search_length = max(min_match, search_length // 2)
    return tiles


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``search_length`` tokens that cannot be extended."""
    starts_by_hash = _index_windows_by_hash(pattern, search_length)
    for text_pos, window_hash in _rolling_hashes(text, search_length):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if (
                pattern_pos
                and text_pos
                and pattern[pattern_pos - 1] == text[text_pos - 1] is not None
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
            while (
                length < max_length
                and pattern[pattern_pos + length] == text[text_pos + length] is not None
            ):
                length += 1
            if length >= search_length:
                yield Tile(pattern_pos, text_pos, length)


def _index_windows_by_hash(tokens: Sequence, window_size: int) -> dict[int, list[int]]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(tokens, window_size):
        starts_by_hash[window_hash].append(start)
    return starts_by_hash


def _rolling_hashes(tokens: Sequence, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of ``window_size`` unmarked tokens."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - window_size] * outgoing_weight
            if run_length > window_size
            else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window_size:
            yield position - window_size + 1, window_hash


def _find_unmarked_runs(pattern: list, text: list, match: Tile) -> list[Tile]:
    def is_unmarked(offset: int) -> bool:
        return None not in (
            pattern[match.pattern_start + offset],
            text[match.text_start + offset],
        )

    runs = [
        list(run)
        for unmarked, run in groupby(range(match.length), is_unmarked)
        if unmarked
    ]
    return [
        Tile(match.pattern_start + run[0], match.text_start + run[0], len(run))
        for run in runs
    ]
