"""Helpers for generating synthetic text and small test DataFrames."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c",
    "\x00",
    "é",
    "😀 😀\n😀",
    "a\u00a0b\u2028c",
    "İß ǅ",
    "x" * 600_000,
]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def table(spark, schema_ddl: str, rows) -> DataFrame:
    return make_df(spark, StructType.fromDDL(schema_ddl), rows)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and null language and source."""
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the given output columns and the operators' temporary columns."""
    names = [
        "_record",
        "_key",
        "_value",
        "_VALUE_",
        "_text",
        "_secrets",
        "node",
        "digest",
        "row",
        "a.b",
        *output_columns,
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    for row in result_df.collect():
        assert {
            row[name]
            for name in ("_record", "_key", "_value", "_VALUE_", "_text", "row", "a.b")
        } == {"mine"}
