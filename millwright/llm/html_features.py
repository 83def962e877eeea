"""Input features for the block labeller, and weak labels derived from a page's markup."""

import re
import zlib
from functools import lru_cache

import numpy as np

from millwright.llm.html_blocks import LAYOUT_TAGS, TEXT_TAGS, Page
from millwright.llm.text import Characters, Words

# Tags, and tokens in classes, ids and roles, that mark an element as boilerplate or article.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer
    contentinfo copyright sidebar side aside complementary widget related recommended teaser share
    social byline cookie cookies consent notice alert dialog modal popup banner ad ads advert
    adverts advertisement sponsor sponsored promo form search login signup newsletter subscribe
    comment comments reply replies responses discussion thread feedback meta author tags gdpr legal
    toolbar""".split()
)
# Stems that indicate boilerplate even inside a compound name, as in "pagefooter".
_BOILERPLATE_STEM_PATTERN = re.compile(
    r"comment(?!ar)|sidebar|footer|cookie|advert|sponsor|menu|banner|newsletter|breadcrumb"
    r"|^ads?(?:box|slot|unit|space|by)"
)
_ARTICLE_NAMES = frozenset("article main content post entry story".split())

_TAG_BITS = {tag: bit for bit, tag in enumerate(sorted(TEXT_TAGS | LAYOUT_TAGS | {""}))}
_FRAME = 1 << 2 * len(_TAG_BITS)
_ARTICLE = 2 << 2 * len(_TAG_BITS)
_PATH_BITS = 192
_WORD_BUCKETS = 48
_LAYOUT_NUMBERS = 18
NUM_FEATURES = _PATH_BITS + _WORD_BUCKETS + _LAYOUT_NUMBERS
UNKNOWN = -1
# Weight of boilerplate text relative to other text when selecting the headline.
_BOILERPLATE_WEIGHT = 0.01
# An element above this fraction of a page's non-link text may hold the article, whatever its name.
_WHOLE_PAGE_THRESHOLD = 0.95


class PageOutline:
    """Per-element text statistics and tag paths for a page with at least one block."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.blocks = page.blocks
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in self.blocks
        ]
        self._prose_within = [0.0] * len(self.elements)
        for block, prose_chars in zip(self.blocks, self._prose, strict=True):
            self._prose_within[block.element] += prose_chars
        for idx in range(len(self.elements) - 1, 0, -1):
            self._prose_within[self.elements[idx].parent] += self._prose_within[idx]
        self._headline = self._find_headline()
        self._paths = [0]
        self._homes = [0]
        self._trusted = [False]
        self._trace_paths()
        self._block_paths = [
            self._paths[block.element] | _FRAME * _is_boilerplate("", block.names)
            for block in self.blocks
        ]

    def features(self) -> np.ndarray:
        """Return ``NUM_FEATURES`` bytes per block: tag path, hashed words and layout features."""
        leaf_bits = (
            _TAG_BITS[self.elements[block.element].tag] for block in self.blocks
        )
        packed_paths = b"".join(
            (path | 1 << len(_TAG_BITS) + leaf_bit).to_bytes(_PATH_BITS // 8)
            for path, leaf_bit in zip(self._block_paths, leaf_bits, strict=True)
        )
        path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8)).reshape(
            -1, _PATH_BITS
        )
        numeric_features = np.hstack([self._word_vectors(), self._layout()])
        return np.hstack(
            [path_bits * 255, (numeric_features.clip(0, 1) * 255).astype(np.uint8)]
        )

    def markup_labels(self) -> np.ndarray:
        """Label each block from the markup: 1 for article, 0 for boilerplate, else ``UNKNOWN``."""
        labels = np.full(len(self.blocks), UNKNOWN, np.int8)
        has_article = any(self._trusted[block.element] for block in self.blocks)
        for idx, block in enumerate(self.blocks):
            path = self._block_paths[idx]
            if idx == self._headline:
                labels[idx] = 1 if path & _ARTICLE else 0 if path & _FRAME else UNKNOWN
            elif (
                path & _FRAME
                or block.link_share > 0.9
                or (has_article and not path & _ARTICLE)
            ):
                labels[idx] = 0
            elif self._trusted[block.element] and block.link_share < 0.5:
                labels[idx] = 1
        return labels

    def _find_headline(self) -> int | None:
        """Return the block index of the ``h1`` followed by the most non-boilerplate text.

        The site name and the comment section's title may also be ``h1`` headings. If every ``h1``
        is boilerplate, an ``h2`` that opens an ``article`` element is also a candidate.
        """
        in_boilerplate, article_depths = [False], [0]
        for element, prose_chars in zip(
            self.elements[1:], self._prose_within[1:], strict=True
        ):
            is_wrapper = (
                prose_chars > _WHOLE_PAGE_THRESHOLD * self._prose_within[0]
                and element.tag != "section"
            )
            is_boilerplate = (
                _is_boilerplate(element.tag, element.names) and not is_wrapper
            )
            in_boilerplate.append(in_boilerplate[element.parent] or is_boilerplate)
            is_article = element.tag == "article"
            article_depths.append(
                element.depth if is_article else article_depths[element.parent]
            )
        h1_indices = []
        h2_indices = []
        has_content_h1 = False
        for idx, block in enumerate(self.blocks):
            tag = self.elements[block.element].tag
            article_depth = article_depths[block.element]
            if tag == "h1":
                h1_indices.append(idx)
                has_content_h1 |= article_depth > 0 or not in_boilerplate[block.element]
            elif tag == "h2" and block.shared_depth < article_depth:
                h2_indices.append(idx)
        candidates = h1_indices if has_content_h1 else sorted(h1_indices + h2_indices)
        if not candidates:
            return None
        weights = np.where(
            [in_boilerplate[block.element] for block in self.blocks],
            _BOILERPLATE_WEIGHT,
            1,
        )
        return candidates[np.add.reduceat(weights * self._prose, candidates).argmax()]

    def _trace_paths(self) -> None:
        headline_ancestors = set()
        ancestor_idx = (
            0 if self._headline is None else self.blocks[self._headline].element
        )
        while ancestor_idx:
            headline_ancestors.add(ancestor_idx)
            ancestor_idx = self.elements[ancestor_idx].parent
        ancestors = [self.elements[ancestor_idx] for ancestor_idx in headline_ancestors]
        headline_in_article = any(ancestor.tag == "article" for ancestor in ancestors)
        headline_in_boilerplate = any(
            _is_boilerplate(ancestor.tag, ancestor.names) for ancestor in ancestors
        )
        is_article_located = headline_in_article or (
            bool(ancestors) and not headline_in_boilerplate
        )
        for idx, element in enumerate(self.elements[1:], start=1):
            parent_idx = element.parent
            tag = element.tag
            names = element.names
            # A wrapper around most of the page may be named after boilerplate next to the article.
            prose_fraction = self._prose_within[idx] / max(self._prose_within[0], 1)
            if idx in headline_ancestors:
                is_wrapper = prose_fraction > 0.5 or tag in ("article", "main")
            else:
                is_wrapper = (
                    prose_fraction > _WHOLE_PAGE_THRESHOLD and not is_article_located
                )
            is_boilerplate = _is_boilerplate(tag, names) and not is_wrapper
            is_boilerplate |= (
                tag == "article"
                and headline_in_article
                and idx not in headline_ancestors
            )
            is_article = (
                not is_boilerplate
                and tag != "body"
                and bool(_ARTICLE_NAMES & {tag, *names})
            )
            path = self._paths[parent_idx] | _encode_element_bits(tag, names)
            path |= _FRAME * is_boilerplate | _ARTICLE * is_article
            inherits_article = self._trusted[parent_idx] and tag in TEXT_TAGS
            self._paths.append(path)
            self._homes.append(self._homes[parent_idx] if tag in TEXT_TAGS else idx)
            self._trusted.append(not path & _FRAME and (is_article or inherits_article))

    def _word_vectors(self) -> np.ndarray:
        words = Words.of(Characters.of([block.text.encode() for block in self.blocks]))
        flat_indices = words.owners * _WORD_BUCKETS + (
            words.hashes % _WORD_BUCKETS
        ).astype(np.intp)
        counts = np.bincount(flat_indices, minlength=len(self.blocks) * _WORD_BUCKETS)
        counts = counts.reshape(-1, _WORD_BUCKETS)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def _layout(self) -> np.ndarray:
        """Return each block's size and proximity to its neighbours, the headline and dense text."""
        element_indices = [block.element for block in self.blocks]
        depth = np.array([self.elements[idx].depth for idx in element_indices])
        prev_shared_depth = np.array([block.shared_depth for block in self.blocks])
        next_shared_depth = np.append(prev_shared_depth[1:], 0)
        containers = np.array([self._homes[idx] for idx in element_indices])
        container_chars = np.bincount(containers, self._prose)[containers]
        first_idx_by_path = {}
        path_ids = np.array(
            [
                first_idx_by_path.setdefault(self._paths[idx], idx)
                for idx in element_indices
            ]
        )
        positions = np.arange(len(element_indices))
        headline_idx = self._headline
        ancestor_depth = np.zeros_like(depth)
        levels_up = np.zeros_like(depth)
        direction = np.zeros_like(depth)
        if headline_idx is not None:
            ancestor_depth[:headline_idx] = np.minimum.accumulate(
                next_shared_depth[:headline_idx][::-1]
            )[::-1]
            ancestor_depth[headline_idx:] = np.minimum.accumulate(
                [depth[headline_idx], *prev_shared_depth[headline_idx + 1 :]]
            )
            levels_up = depth[headline_idx] - ancestor_depth
            direction = np.sign(positions - headline_idx)
        return np.array(
            [
                np.log1p([len(block.text) for block in self.blocks]) / 8,
                [block.link_share for block in self.blocks],
                [block.text.endswith((".", "!", "?")) for block in self.blocks],
                ["©" in block.text for block in self.blocks],
                (depth - prev_shared_depth) / 4,
                (depth - next_shared_depth) / 4,
                container_chars / max(self._prose_within[0], 1),
                container_chars == container_chars.max(),
                np.log(np.bincount(containers)[containers]) / 3,
                np.diff(path_ids, prepend=-1) == 0,
                np.bincount(path_ids, self._prose)[path_ids]
                / max(self._prose_within[0], 1),
                np.log(np.bincount(path_ids)[path_ids]) / 3,
                np.full(len(element_indices), headline_idx is None),
                direction < 0,
                direction > 0,
                levels_up / 4,
                (depth - ancestor_depth) * (direction != 0) / 4,
                containers
                == (-1 if headline_idx is None else containers[headline_idx]),
            ]
        ).T


@lru_cache(maxsize=2**12)
def _is_boilerplate(tag: str, names: tuple[str, ...]) -> bool:
    name_matches = (
        name in _BOILERPLATE_NAMES or _BOILERPLATE_STEM_PATTERN.search(name)
        for name in names
    )
    return tag in _BOILERPLATE_TAGS or any(name_matches)


@lru_cache(maxsize=2**12)
def _encode_element_bits(tag: str, names: tuple[str, ...]) -> int:
    name_offset = _ARTICLE.bit_length()
    name_bits = {
        zlib.crc32(name.encode()) % (_PATH_BITS - name_offset) for name in names
    }
    return 1 << _TAG_BITS[tag] | sum(1 << name_offset + bit for bit in name_bits)
