"""Parse a web page into a sequence of text blocks, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain

# Block-level HTML tags. Text tags hold running text, and layout tags are the containers around it.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre".split())
LAYOUT_TAGS = frozenset(
    """html body main article section nav aside header footer div center address form fieldset
    legend dialog menu details summary figure figcaption hgroup table caption thead tbody tfoot tr
    td th""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object select textarea button".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches a name suffix describing what an element has or is about, as in "content-with-sidebar".
_QUALIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_].*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id, role and custom tag."""

    tag: str
    names: tuple[str, ...]
    parent: int
    depth: int


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries. ``element`` is the index of its enclosing element.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    ``names`` holds the name tokens of inline elements, if all of the text is inside named ones.
    """

    text: str
    link_share: float
    element: int
    shared_depth: int
    names: tuple[str, ...]


@dataclass(slots=True)
class Page:
    """Elements and blocks in document order. Element 0 is the document root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse all visible text of a page into blocks, tolerating malformed markup.

    Character references are decoded and whitespace is collapsed. Block-level tags and line breaks
    end a block, as do custom elements outside running text, which are treated as a ``div``.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.page


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: int
    in_link: bool
    unread: bool
    inline_names: tuple[str, ...] = ()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("", (), 0, 0)], [])
        self._stack = [_OpenTag("", 0, False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._shared_depth = 0
        self._piece_names: set[tuple[str, ...]] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unread:
                self.end_block()
            return
        is_custom = "-" in tag and not self._in_running_text()
        elements = self.page.elements
        is_block = is_custom or tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                current_tag := elements[self._stack[-1].element].tag
            ) in tags_to_close:
                if self._stack[-1].tag in _IGNORED_TAGS:
                    break
                self.handle_endtag(current_tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        element_idx = parent.element
        names = _extract_name_tokens(tag, attributes)
        if is_block:
            depth = elements[element_idx].depth + 1
            elements.append(
                Element("div" if is_custom else tag, names, element_idx, depth)
            )
            element_idx = len(elements) - 1
        in_link = parent.in_link or "href" in attributes
        is_ignored = (
            parent.unread or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        )
        inline_names = () if is_block else parent.inline_names or names
        self._stack.append(
            _OpenTag(tag, element_idx, in_link, is_ignored, inline_names)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].element != self._stack[-2].element:
                self.end_block()
                parent_depth = self.page.elements[self._stack[-2].element].depth
                self._shared_depth = min(self._shared_depth, parent_depth)
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if (innermost := self._stack[-1]).unread:
            return
        self._pieces.append(data)
        if visible_text := data.strip():
            self._link_chars += len(visible_text) if innermost.in_link else 0
            self._piece_names.add(innermost.inline_names)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element_idx = self._stack[-1].element
            link_density = min(1, self._link_chars / len(text))
            names = (
                ()
                if () in self._piece_names
                else tuple(sorted(chain(*self._piece_names)))
            )
            self.page.blocks.append(
                Block(text, link_density, element_idx, self._shared_depth, names)
            )
            self._shared_depth = self.page.elements[element_idx].depth
        self._pieces, self._link_chars, self._piece_names = [], 0, set()

    def _in_running_text(self) -> bool:
        container = self.page.elements[self._stack[-1].element]
        return bool(self._piece_names) or container.tag in TEXT_TAGS


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Tokenize an element's names, skipping parts with embedded digits as auto-generated noise."""
    names = [
        name for key in _NAMING_ATTRIBUTES for name in attributes.get(key, "").split()
    ]
    if "-" in tag:
        names.append(tag)
    stems = [_QUALIFIER_PATTERN.sub("", name) for name in names]
    parts = [
        part.rstrip("0123456789") for stem in stems for part in re.split(r"[-_]", stem)
    ]
    tokens = [
        token
        for part in parts
        if part.isalpha()
        for token in _NAME_TOKEN_PATTERN.findall(part)
    ]
    return tuple(token.lower() for token in tokens) or tuple(filter(None, stems))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
