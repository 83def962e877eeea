"""Synthetic text and DataFrame generators for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.components import MAX_TASK_EDGES
from millwright.llm.hamming import MAX_BUCKET_ROWS
from millwright.sources.literals import create_small_df
from tests.support import LARGE_SCALE_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "en": "th er ing and ou wh ly sh".split(),
    "de": "sch ung ei ü ke tz pf ä".split(),
    "ru": "ст но ов ра ли ко ен да".split(),
}
# Low thresholds that force small tables through the code paths for skewed buckets and large graphs.
SMALL_LIMITS_CONF = {
    **LARGE_SCALE_CONF,
    MAX_BUCKET_ROWS.name: "24",
    MAX_TASK_EDGES.name: "40",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "key KEPT hash cell shard entry fields copy fingerprint table found line a.b".split()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(rng: Random, text: str, num_edits: int = 1) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank text, duplicate rows, a reused ID and a ~1 MB text."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 40)
    return [
        (9001, None, "en"),
        (9002, "", None),
        (9003, " \n\t\r\n ", "de"),
        (9004, "12345 ... ###", "en"),
        (9005, "İ 字 😀 x\x00y z", None),
        (9006, generate_text(rng, 160_000), "en"),
        (9007, duplicate_text, "en"),
        (9007, duplicate_text, "en"),
        (9007, generate_text(rng, 30), "en"),
        (None, generate_text(rng, 25), "en"),
        (None, None, None),
        (-(2**63), generate_text(rng, 20, "de"), "de"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    padded_rows = [(*row, "en")[:3] for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_unchanged(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
