"""Main-text extraction from web pages with a recurrent block labeller (Leonhardt et al., 2020).

A bidirectional LSTM reads the tag paths and hashed words of all blocks on a page, so each block is
classified with full-page context. No manual labels are needed: it trains on a bounded sample of the
input pages, weakly labelled by their markup, and on synthetic pages built from their articles
(``html_layouts``). Extraction is then a single pass over the pages, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import make_text_udf, deterministic_uniform
from millwright.llm.html_blocks import parse_page
from millwright.llm.html_features import NUM_FEATURES, PageOutline
from millwright.llm.html_layouts import generate_synthetic_page
from millwright.llm.lstm import BiLstm, train
from millwright.shipping import ship_package

# Approximate size of each sample group. Pages in a group share filler text for synthetic pages.
_PAGES_PER_GROUP = 64

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings for the block labeller.

    The sample has at most ``max_pages`` pages, each cropped to ``max_blocks`` consecutive blocks.
    About ``layouts`` synthetic pages are generated from them. These limits apply only to training.
    """

    max_pages: int = 512
    max_blocks: int = 96
    layouts: int = 3072
    hidden: int = 32
    steps: int = 700
    batch_pages: int = 32
    learning_rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies blocks as article text or boilerplate (menus, ads, notices, forms, comments)."""

    network: BiLstm

    @classmethod
    def fit(
        cls, pages: DataFrame, settings: LabellerSettings = LabellerSettings()
    ) -> "BlockLabeller":
        """Train on a hash-based sample of the distinct ``html`` values.

        If the sample has no text to train on, the resulting labeller keeps every block.
        """
        rng = np.random.default_rng(settings.seed)
        network = BiLstm.initial(NUM_FEATURES, settings.hidden, rng)
        if examples := _collect_examples(pages, settings):
            batches = _sample_batches(examples, settings.batch_pages, rng)
            network = train(network, batches, settings.steps, settings.learning_rate)
        return cls(network)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the article's blocks in document order, one per line, and ``n_chars``.

        No rows are dropped and no pages are truncated. The text is empty if ``html`` is null or
        has no article.
        """
        extracted_df = pages.withColumn(
            "text", make_text_udf(self.main_texts, "string")("html")
        )
        return extracted_df.withColumn("n_chars", F.char_length("text").cast("long"))

    def main_texts(self, htmls: list[bytes]) -> pa.Array:
        """Return the article text of each page in a small batch of UTF-8 encoded HTML."""
        pages = [parse_page(html.decode(errors="replace")) for html in htmls]
        features = [PageOutline(page).features() for page in pages if page.blocks]
        predictions = iter(
            self.network.logits(*_pack_features(features)) >= 0 if features else ()
        )
        article_blocks = (
            compress(page.blocks, list(islice(predictions, len(page.blocks))))
            for page in pages
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in article_blocks]
        )


def _pack_features(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(features) / np.float32(255), np.array(
        [len(page) for page in features]
    )


def _sample_batches(
    examples: list[Example], size: int, rng: np.random.Generator
) -> Iterator[tuple]:
    while True:
        features, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=size))
        )
        yield *_pack_features(features), np.concatenate(labels)


def _collect_examples(pages: DataFrame, settings: LabellerSettings) -> list[Example]:
    """Parse and label a sample on the executors, so only bounded arrays reach the driver."""
    html_df = pages.select("html").dropna()
    num_pages = html_df.count()
    num_groups = max(1, min(num_pages, settings.max_pages) // _PAGES_PER_GROUP)
    sample_df = (
        html_df.withColumn("draw", deterministic_uniform(F.lit(settings.seed), "html"))
        .filter(F.col("draw") * num_pages < 4 * settings.max_pages)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(settings.max_pages)
        .select(
            "draw",
            F.col("html").cast("binary"),
            F.pmod(F.hash("draw"), num_groups).alias("group"),
        )
    )

    def build_group_examples(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        rng = Random(group["draw"][0].as_py())
        examples = _generate_examples(
            group["html"].to_pylist(), settings.layouts // num_groups, rng
        )
        crops = [
            _random_crop(example, settings.max_blocks, rng) for example in examples
        ]
        columns = [
            pa.array([crop[i].tobytes() for crop in crops], pa.binary())
            for i in range(2)
        ]
        return pa.table(columns, ["features", "labels"])

    ship_package(pages.sparkSession)
    examples_df = sample_df.groupBy("group").applyInArrow(
        build_group_examples, "features binary, labels binary"
    )
    return [
        (
            np.frombuffer(features, np.uint8).reshape(-1, NUM_FEATURES),
            np.frombuffer(labels, np.int8),
        )
        for features, labels in sorted(examples_df.collect())
    ]


def _generate_examples(
    htmls: list[bytes], num_synthetic_pages: int, rng: Random
) -> Iterator[Example]:
    articles = []
    for html in htmls:
        if (page := parse_page(html.decode(errors="replace"))).blocks:
            outline = PageOutline(page)
            labels = outline.markup_labels()
            yield outline.features(), labels
            if article_texts := [block.text for block in compress(page.blocks, labels)]:
                articles.append(article_texts)
    filler_texts = [text for article in articles for text in article]
    for _ in range(num_synthetic_pages if articles else 0):
        page, labels = generate_synthetic_page(rng.choice(articles), filler_texts, rng)
        yield PageOutline(page).features(), np.array(labels, np.int8)


def _random_crop(example: Example, length: int, rng: Random) -> Example:
    start = rng.randint(0, max(0, len(example[1]) - length))
    return example[0][start : start + length], example[1][start : start + length]
