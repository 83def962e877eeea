import html
import re
from random import Random

import numpy as np
import pytest

from millwright.llm import tables
from millwright.llm.html_extraction import BlockLabeller, LabellerSettings
from millwright.sources.literals import create_small_df
from tests.llm.made_up import (
    conflicting_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic page layouts that differ from those in the sample tables.
PAGE_TEMPLATES = {
    "semantic": """<header><h1><a href=/>{w}</a></h1><nav>{links}</nav></header>
        <div class="cookie-banner"><p>{s}</p><button>{w}</button></div>
        <main><article><h1>{title}</h1>{first}<aside class="ad"><p>{s}</p></aside>{rest}
        <footer>{s}</footer></article><section id="comments"><h2>{w}</h2>
        <article><p>{l}</p></article><article><p>{l}</p><p>{l}</p></article></section></main>
        <aside><h3>{w}</h3><p>{l}</p></aside><form><p>{s}</p><input></form><footer>{s}</footer>""",
    "named": """<div id="top"><div class="logo">{w}</div><div class="navBar">{links}</div></div>
        <div class="wrap has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="post-content">{first}{rest}</div><div class="share">{links}</div></div>
        <div class="comment-list"><div class="comment"><span>{w}</span><p>{l}</p></div></div>
        <div id="sidebar"><p>{l}</p>{links}</div></div><div id="footer">{s}</div>""",
    "opaque": """<div class="x1"><div class="q7">{links}</div></div><div class="k2">{s}</div>
        <div class="m4"><div class="z9"><h1>{title}</h1>{first}{rest}</div>
        <div class="u3"><h3>{w}</h3><div class="v5"><b>{w}</b><p>{l}</p></div>
        <div class="v5"><b>{w}</b><p>{l}</p></div><div class="v5"><b>{w}</b><p>{l}</p></div></div>
        <div class="j8"><h4>{w}</h4>{links}<p>{s}</p></div></div><div class="f6">© {s}</div>""",
    "wrapped": """<form id="aspnetForm"><div class="hd">{links}</div><div class="col"><div>
        <h1>{title}</h1><div class="txt">{first}</div><div class="txt">{rest}</div></div></div>
        <div class="col2"><h3>{w}</h3><p>{s}</p>{links}</div><div class="ft"><p>{s}</div></form>""",
    "talkative": """<div>{links}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><h2>{w}</h2>
        <div><div>{w}</div><p>{l}</p><p>{l}</p></div><div><div>{w}</div><p>{l}</p><p>{l}</p></div>
        <div><div>{w}</div><p>{l}</p></div><div><div>{w}</div><p>{l}</p><p>{l}</p></div></div></div>
        <div><p>{s}</p></div>""",
    "table": """<table><tr><td colspan=2>{w}<tr><td>{links}<td><h1>{title}</h1>{first}{rest}
        <tr><td colspan=2><small>{s}</small></table>""",
    "titled comments": """<header><h1>{w}</h1></header><article><h1>{title}</h1>{first}{rest}
        </article><section class="comments"><h1>{w}</h1>{thread}</section><footer>{s}</footer>""",
    "second-level title": """<header><h1><a href=/>{w}</a></h1></header><article><header>
        <h2>{title}</h2></header>{first}{rest}</article><aside><p>{l}</p></aside>""",
    "custom elements": """<site-header>{w}</site-header><cookie-banner>{s}</cookie-banner><main>
        <h1>{title}</h1>{first}{rest}<comment-list><p>{l}</p><p>{l}</p></comment-list></main>
        <site-footer>{s}</site-footer>""",
    "inline adverts": """<nav>{links}</nav><article><h1>{title}</h1>{first}<ins class="adunit">{s}
        </ins><span class="sponsored">{s}</span>{rest}</article><footer>{s}</footer>""",
    "qualified names": """<div class="layout with-sidebar"><div class="content-with-sidebar">
        <h1>{title}</h1>{first}{rest}</div></div><div class="responses">{thread}</div>""",
    "signed": """<nav>{links}</nav><article class="post tag-social author-kim has-comments">
        <h1>{title}</h1>{first}{rest}</article><div class="comments">{thread}</div>""",
    "joined names": """<div id="mainmenu">{links}</div><div id="cookiebar">{s}</div>
        <div id="maincontent"><h1>{title}</h1>{first}<div class="adbox">{s}</div>{rest}
        <div class="usercomments"><p>{l}</p><p>{l}</p></div></div><div id="pagefooter">{s}</div>""",
    "outweighed": """<div><h1>{title}</h1>{first}{rest}</div><div id="comments">{thread}{thread}
        {thread}{thread}{thread}{thread}</div>""",
}


def generate_page(template: str, rng: Random) -> tuple[str, str]:
    lines = [
        generate_text(rng, rng.randint(3, 70)) + "." for _ in range(rng.randint(3, 12))
    ]
    renderers = {
        "w": lambda: generate_text(rng, 2),
        "s": lambda: generate_text(rng, rng.randint(6, 20)) + ".",
        "l": lambda: generate_text(rng, rng.randint(20, 80)) + ".",
        "links": lambda: "".join(
            f"<li><a href=/>{generate_text(rng, 1)}</a></li>" for _ in range(5)
        ),
        "thread": lambda: "".join(
            f"<div><p>{renderers['l']()}</p></div>" for _ in range(14)
        ),
        "title": lambda: lines[0][:40].strip(),
        "first": lambda: f"<p>{lines[1]}</p>",
        "rest": lambda: "".join(f"<p>{line}</p>" for line in lines[2:]),
    }
    body = re.sub(r"\{(\w+)\}", lambda match: renderers[match[1]](), template)
    return f"<html><body>{body}</body></html>", "\n".join(
        [renderers["title"](), *lines[1:]]
    )


def extract_article_text(page_html: str) -> str:
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    ]
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def labeller(spark, data_root) -> BlockLabeller:
    return BlockLabeller.fit(tables.read_pages(spark, data_root / "sf0.01"))


def test_extracts_exact_article_text_from_unseen_pages(spark, data_root, labeller):
    rows = labeller.extract(tables.read_pages(spark, data_root / "sf0.1")).collect()
    assert [
        row.page_id for row in rows if row.text != extract_article_text(row.html)
    ] == []
    assert all(row.n_chars == len(row.text) for row in rows)


def test_handles_edge_case_pages(spark, labeller):
    rng = Random(2)
    lines = [generate_text(rng, 12) + "." for _ in range(20_000)]
    large_html = f"<nav>menu</nav><article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<html><script>x</script>"),
        (None, "u", large_html),
    ]
    rows += [(5, "u", f"<p>{lines[0]}</p>")] * 2
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "7 AS text")
    result = labeller.extract(pages_df).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "\n".join(lines),
        lines[0],
        lines[0],
    ]
    assert conflicting_columns_unchanged(result)


def test_training_is_independent_of_partitioning_and_accepts_empty_input(
    spark, data_root
):
    pages_df = tables.read_pages(spark, data_root / "sf0.001")
    fast_settings = LabellerSettings(layouts=20, steps=3)
    network_a, network_b = (
        BlockLabeller.fit(pages_df.repartition(n), fast_settings).network
        for n in (1, 5)
    )
    assert all(map(np.array_equal, network_a, network_b))
    empty_df = create_small_df(spark, [], PAGE_SCHEMA)
    untrained_labeller = BlockLabeller.fit(empty_df)
    assert untrained_labeller.extract(empty_df).count() == 0
    assert untrained_labeller.main_texts([b"<nav>a</nav>b"]).to_pylist() == ["a\nb"]
