"""Naive pure-Python reference implementations of the operators."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import xxhash


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def shingle_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_linked_items(
    items: Sequence[Hashable], is_linked: Callable[..., bool]
) -> set[frozenset]:
    return find_connected_components(
        items, (pair for pair in combinations(items, 2) if is_linked(*pair))
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def greedy_string_tiling(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        is_match = [
            a == b and a is not None
            for a, b in zip(pattern[pattern_pos:], text[text_pos:])
        ]
        return [*is_match, False].index(False)

    while True:
        candidates = [
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        neg_length, pattern_pos, text_pos = min(candidates, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, -neg_length))
        pattern[pattern_pos : pattern_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [None] * -neg_length
