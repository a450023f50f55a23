"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row key salt leader root node block weight at line lines site score ids start range copy own words kept copies "
    "content filled n_tokens tokens width place step json"
).split()

_SYLLABLES = "ka ro mi tel sun é va lo ber ni shu da".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(random_words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "  two  Words ",
    "nul\x00 tab\t ▁mark ▁▁ <s></s><unk> <0x41> <|endoftext|>  <|endoftext|> it's",
    "😀🧪 漢字かなを続けて書く \u00a0 \u2003 x\u0085 e\u0301 ß ﬁ \U0010ffff \ufffd",
    "a" * 3_000 + " " * 3_000 + "-=" * 1_500,
    "line.\n\n\nNext,\nÉcole.\r\n \nend\n",
    prose(0, 40_000),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and a distinct source site for each text."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, f"site {doc_id}") for doc_id, text in enumerate(texts)],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMNS, "dotted.name"])
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()
