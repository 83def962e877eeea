"""Generate synthetic training pages that embed a known article in a random boilerplate layout.

Markup-based labelling only covers pages that need no model. To also train the labeller on pages
without semantic tags or class names, sampled articles are re-rendered among menus, adverts and
comments built from other pages' text, often with no semantic markup. Every label is then known.
"""

import html
from collections.abc import Sequence
from random import Random

from millwright.llm.html_blocks import Page, parse_page

# Semantic tag and typical class names for each page section.
_SECTION_MARKUP = {
    "header": ("header", "header site-header masthead"),
    "menu": ("nav", "nav menu main-menu breadcrumbs"),
    "notice": ("div", "cookie-notice consent alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "sidebar": ("aside", "sidebar related widget"),
    "form": ("form", "newsletter signup search"),
    "comments": ("section", "comments discussion"),
    "comment": ("article", "comment reply"),
    "footer": ("footer", "footer site-footer"),
    "main": ("main", "main content"),
    "article": ("article", "article post story entry"),
    "body": ("div", "post-body entry-content text"),
    "paragraph": ("div", "text block lead"),
    "wrapper": ("div", "page container row inner"),
}
# Templates for article blocks other than plain paragraphs.
_BLOCK_TEMPLATES = (
    *(f"<{tag}>{{0}}</{tag}>" for tag in ("h2", "h3", "blockquote", "pre")),
    "<blockquote><p>{0}</p></blockquote>",
    "<ul><li>{0}</li></ul>",
    "<ol><li>{0}</li><li>{0}</li></ol>",
    "<table><tr><td>{0}</td><td>{0}</td></tr></table>",
    "<figure><figcaption>{0}</figcaption></figure>",
)
_MAX_PARAGRAPHS = 24
# Unicode noncharacter appended to each article block and stripped after the page is parsed.
_LABEL_MARKER = "\ufdd0"


def generate_synthetic_page(
    article: Sequence[str], filler: Sequence[str], rng: Random
) -> tuple[Page, list[bool]]:
    """Return a page of ``article`` paragraphs and ``filler`` boilerplate, and its block labels."""
    count = (
        rng.randint(1, 3) if rng.random() < 0.2 else min(len(article), _MAX_PARAGRAPHS)
    )
    paragraphs = [text + _LABEL_MARKER for text in rng.choices(article, k=count)]
    headline = (
        " ".join(rng.choice(article).split(" ")[: rng.randint(2, 12)]) + _LABEL_MARKER
    )
    layout = _LayoutStyle(filler, rng)
    is_fragment = rng.random() < 0.06
    page = parse_page(
        layout.fragment(paragraphs)
        if is_fragment
        else layout.page(headline, paragraphs)
    )
    labels = [block.text.endswith(_LABEL_MARKER) for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.removesuffix(_LABEL_MARKER)
    return page, labels


class _LayoutStyle:
    """Random style for one page, including how often sections use semantic tags and class names."""

    def __init__(self, filler: Sequence[str], rng: Random):
        self._filler, self._random = filler, rng
        self._tagged = rng.choice((0, 0, 0.5, 1))
        self._named = rng.choice((0, 0, 0.5, 1))
        self._paragraph_tag = rng.choice(("p",) * 5 + ("div", "br", "boxed", "named"))
        self._in_table = self._chance(0.12)
        self._openings: dict[str, tuple[str, str]] = {}

    def page(self, headline: str, paragraphs: Sequence[str]) -> str:
        """Render a full HTML page whose article consists of only the given blocks."""
        before = self._some(self._advert, self._menu, self._notice, share=0.15)
        after = self._some(
            self._comments, self._sidebar, self._form, self._advert, share=0.3
        )
        main_column = self._maybe_box(
            "main", before + self._article(headline, paragraphs) + after
        )
        render_side = self._random.choice((self._sidebar, self._sidebar, self._menu))
        columns = [main_column, self._some(render_side, share=0.7)]
        self._random.shuffle(columns)
        if self._in_table:
            return self._as_table(columns)
        top = self._some(
            self._header, self._menu, self._notice, self._advert, share=0.55
        )
        bottom = self._some(
            self._comments, self._form, self._advert, self._notice, share=0.25
        )
        middle = self._maybe_box("wrapper", "".join(columns))
        footer = self._some(self._footer, share=0.9)
        body = self._maybe_box("wrapper", top + middle + bottom + footer)
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def fragment(self, paragraphs: Sequence[str]) -> str:
        """Render the given blocks as HTML with no boilerplate."""
        body = self._maybe_box("article", "".join(map(self._paragraph, paragraphs)))
        return f"<html><body>{body}</body></html>" if self._chance(0.5) else body

    def _as_table(self, columns: Sequence[str]) -> str:
        top = self._random.choice((self._header(), self._menu(), self._words(4), ""))
        bottom = self._random.choice(
            (self._footer(), self._remark(), self._words(25), "")
        )
        rows = ("<tr><td>" + "<td>".join(cells) for cells in ([top], columns, [bottom]))
        return f"<html><body><table>{''.join(rows)}</table></body></html>"

    def _article(self, headline: str, paragraphs: Sequence[str]) -> str:
        parts = [self._paragraph(text) for text in paragraphs]
        if self._chance(0.2):
            split_at, tag = self._random.randint(1, len(parts)), self._random.choice(
                ("section", "div")
            )
            parts = [
                f"<{tag}>{''.join(group)}</{tag}>"
                for group in (parts[:split_at], parts[split_at:])
            ]
        if self._paragraph_tag != "div" or self._named == 1:
            boilerplate = self._some(
                self._advert, self._advert, self._menu, self._sidebar, share=0.12
            )
            parts.insert(self._random.randint(1, len(parts)), boilerplate)
        tag = self._random.choice(("h1",) * 8 + ("h2", ""))
        title = f"<{tag}>{html.escape(headline)}</{tag}>" if tag else ""
        if self._chance(0.6 if self._in_table else 0.05):
            return title + "".join(parts)
        if self._chance(0.15):
            return title + self._box("article", "".join(parts))
        title = self._box("header", title) if self._chance(0.2) else title
        return self._box(
            "article", title + self._maybe_box("body", "".join(parts), 0.3)
        )

    def _paragraph(self, text: str) -> str:
        words = html.escape(text).split(" ")
        if self._chance(0.15 if len(words) > 3 else 0.03):
            start = self._random.randrange(len(words))
            words[start : start + 2] = [
                f'<a href="/">{" ".join(words[start : start + 2])}</a>'
            ]
        text, tag = " ".join(words), self._paragraph_tag
        if self._chance(0.12):
            return self._random.choice(_BLOCK_TEMPLATES).format(text)
        if tag in ("boxed", "named"):
            return self._box("paragraph", f"<p>{text}</p>" if tag == "boxed" else text)
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        site_name = self._line(3, ("div", "p", "h1", "h2"), 0.5)
        return self._box(
            "header", site_name + self._some(self._remark, self._menu, share=0.5)
        )

    def _menu(self) -> str:
        max_words = self._random.choice((1, 2, 8))
        links = [self._link(max_words) for _ in range(self._random.randint(2, 7))]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return self._box(
            "menu", f"<ul>{list_items}</ul>" if self._chance(0.6) else " | ".join(links)
        )

    def _notice(self) -> str:
        return self._box("notice", self._remark() + self._link(2) * self._chance(0.5))

    def _advert(self) -> str:
        if self._chance(0.2 * self._named):
            return f'<span class="ad">{self._words(25)}</span><br>'
        return self._box("advert", self._line(25, ("span", "span", "p"), 0.4))

    def _form(self) -> str:
        return self._box("form", self._remark() + self._line(3, ("label",)) + "<input>")

    def _sidebar(self) -> str:
        teasers = [self._line(8, ("h4", "div"), 1) + self._remark() for _ in range(3)]
        variants = [self._menu(), self._remark() + self._remark(), "".join(teasers)]
        return self._box("sidebar", self._heading() + self._random.choice(variants))

    def _comments(self) -> str:
        has_author = self._chance(0.7)
        as_list = self._chance(0.2)
        comments = []
        for _ in range(self._random.randint(1, 8)):
            comment = self._line(3, ("div", "b", "p"), 0.3) * has_author + self._line(
                200, ("p",)
            )
            comments.append(
                f"<li>{comment}</li>" if as_list else self._box("comment", comment)
            )
        thread = f"<ol>{''.join(comments)}</ol>" if as_list else "".join(comments)
        return self._box("comments", self._heading() + thread)

    def _footer(self) -> str:
        copyright_text = "&copy; " * self._chance(0.7) + self._words(12)
        return self._box(
            "footer", self._some(self._menu, self._remark, share=0.4) + copyright_text
        )

    def _heading(self) -> str:
        tags = ("h1", "h2", "h3", "h4") if self._named == 1 else ("h2", "h3", "h4")
        return self._line(3, tags) * self._chance(0.7)

    def _remark(self) -> str:
        return self._line(40, ("p", "p", "div"))

    def _line(self, max_words: int, tags: Sequence[str], link_prob: float = 0) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{self._link(max_words) if self._chance(link_prob) else self._words(max_words)}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._filler).split(" ", max_words)
        return html.escape(
            " ".join(words[: self._random.randint(max_words // 3 + 1, max_words)])
        )

    def _box(self, section: str, inner_html: str) -> str:
        if section not in self._openings:
            tag, class_names = _SECTION_MARKUP[section]
            random_class = f"c{self._random.getrandbits(20)}x" * self._chance(0.7)
            class_name = (
                self._random.choice(class_names.split())
                if self._chance(self._named)
                else random_class
            )
            self._openings[section] = (
                tag if self._chance(self._tagged) else "div"
            ), class_name
        tag, class_name = self._openings[section]
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _maybe_box(self, section: str, inner_html: str, share: float = 0.5) -> str:
        return self._box(section, inner_html) if self._chance(share) else inner_html

    def _some(self, *renderers, share: float) -> str:
        sections = [render() for render in renderers if self._chance(share)]
        self._random.shuffle(sections)
        return "".join(sections)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
