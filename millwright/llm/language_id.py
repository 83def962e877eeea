"""Language identification using bit-sliced Bloom filters of character n-grams.

A single lookup returns a bitmask of all languages that contain an n-gram. Hits are counted per
language and corrected for each filter's false positive rate, and the top language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.bloom import MAX_FILTER_BYTES, BitSlicedBloom
from millwright.llm.columns import (
    Batches,
    chunk_texts,
    map_batches,
    records,
    make_text_udf,
    deterministic_uniform,
    expand_struct,
)
from millwright.llm.text import LETTER, HASH_MULTIPLIER, Characters, folding, mix64
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 5)
MAX_LANGUAGES = 1024
MIN_SCORE = 0.25

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COUNTING_CHUNK_BYTES = 2**20
# Number of n-grams hashed at a time, regardless of text length.
_WINDOW = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, most frequent first, and a Bloom filter of each one's n-grams."""

    languages: tuple[str, ...]
    filters: BitSlicedBloom
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_texts_per_language: int = 5000,
        min_share: float = 0.25,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

        Languages with more than ``max_texts_per_language`` rows are downsampled to about that many
        by text hash, and duplicates count once. Labelled texts may quote other languages, so an
        n-gram is assigned to a language only if its relative frequency there is at least
        ``min_share`` times its highest relative frequency in any language.
        """
        labelled_df = examples.select("text", "lang").filter(F.col("lang").isNotNull())
        counts_df = labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        lang_counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
        rates_df = create_small_df(
            examples.sparkSession,
            [
                (lang, i, max_texts_per_language / count)
                for i, (lang, count) in enumerate(lang_counts)
            ],
            "lang string, set_no int, rate double",
        )
        joined_df = labelled_df.join(F.broadcast(rates_df), "lang")
        sample_df = joined_df.filter(
            deterministic_uniform("text") < F.col("rate")
        ).select("text", "set_no")
        with scratch_scope():
            ngrams_df = materialize(
                _select_typical_ngrams(sample_df.distinct(), min_share)
            )
            filters = BitSlicedBloom.build(
                ngrams_df, len(lang_counts), max_filter_bytes
            )
        return cls(
            tuple(lang for lang, _ in lang_counts),
            filters,
            filters.false_positive_rates(),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

        Ties go to the more frequent language. Null texts and texts without letters get ``und``
        with score 0, as does every text if the model has no languages.
        """
        return expand_struct(documents, self._verdict(documents))

    def keep_identified(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows, unchanged, that score at least ``min_score`` in a trained language."""
        prediction = self._verdict(documents)
        is_identified = prediction["lang_pred"] != UNDETERMINED
        return documents.filter(is_identified & (prediction["score"] >= min_score))

    def _verdict(self, documents: DataFrame) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return_type = "lang_pred string, score double"
        return make_text_udf(
            lambda texts: broadcast_model.value._judge(texts), return_type
        )("text")

    def _judge(self, texts: list[bytes]) -> pa.Array:
        hits = np.zeros((len(texts), self.filters.slots.shape[1], 8))
        totals = np.zeros((len(texts), 1))
        for hashes, text_ids in _hash_ngrams(texts):
            for byte_idx, masks in enumerate(self.filters.masks(hashes).T):
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, byte_idx] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            totals[:, 0] += np.diff(
                np.searchsorted(text_ids, np.arange(len(texts) + 1))
            )
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        # Correct for n-grams outside a language, which still hit at the false positive rate.
        fp_rates = self.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        best_idx = np.hstack([scores, totals == 0]).argmax(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return records(
            lang_pred=labels.take(best_idx), score=scores.max(axis=1, initial=0.0)
        )


def _select_typical_ngrams(sample_df: DataFrame, min_share: float) -> DataFrame:
    partial_counts_df = map_batches(
        sample_df, _count_ngrams, "key long, set_no int, uses long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("key", "set_no").agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.groupBy("set_no").agg(F.sum("uses").alias("total"))
    frequency = F.col("uses") / F.col("total")
    return (
        counts_df.join(F.broadcast(totals_df), "set_no")
        .withColumn(
            "share", frequency / F.max(frequency).over(Window.partitionBy("key"))
        )
        .filter(F.col("share") >= min_share)
        .select("key", "set_no")
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        lang_ids = batch["set_no"].to_numpy()
        for lang_id in np.unique(lang_ids):
            texts = batch["text"].filter(lang_ids == lang_id)
            for chunk in chunk_texts(texts, _COUNTING_CHUNK_BYTES):
                for hashes, _ in _hash_ngrams(chunk):
                    keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
                    set_numbers = np.full(len(keys), lang_id)
                    yield pa.record_batch(
                        {"key": keys, "set_no": set_numbers, "uses": counts}
                    )


def _hash_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and text indices per length, over lowercase letters and separators."""
    all_letters, all_text_ids = _extract_letters(texts)
    max_length = max(NGRAM_LENGTHS)
    for start in range(0, len(all_text_ids), _WINDOW):
        letters = all_letters[start : start + _WINDOW + max_length - 1].astype(
            np.uint64
        )
        text_ids = all_text_ids[start : start + len(letters) - 1].astype(np.intp)
        rolling_hashes = letters + 1
        for length in range(2, max_length + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * HASH_MULTIPLIER + letters[length - 1 :]
            )
            if length in NGRAM_LENGTHS:
                end_text_ids = text_ids[length - 2 :]
                is_valid = text_ids[: len(rolling_hashes)] == end_text_ids
                is_valid[_WINDOW:] = False
                yield mix64(rolling_hashes[is_valid]), end_text_ids[is_valid]


def _extract_letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter codes, with a single 0 for each word separator, and their text indices.

    The codes start with an extra separator, which has no text index.
    """
    characters = Characters.of(texts)
    letters = folding(LETTER).take(characters.codes)
    is_letter = letters != 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    sizes = np.add.reduceat(keep_mask, characters.bounds[:-1], dtype=np.int32)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), sizes
    )
    # Each text's leading separator is the trailing separator of the previous text.
    return np.append(np.uint32(0), letters[keep_mask]), text_ids
