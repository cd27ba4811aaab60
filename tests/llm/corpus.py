"""Small test corpora. All words, pages and identifiers are synthetic, and junk text is intentionally corrupted."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.building import create_df, write_parquet

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# Names that collide with the operators' temporary columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    *[
        "_result",
        "_found",
        "_text_key",
        "_row_key",
        "_salt",
        "_item",
        "_copy",
        "text_key",
        "node",
        "tile",
        "item",
    ],
    *[
        "key",
        "value",
        "count",
        "fields",
        "group",
        "line",
        "labels",
        "digest",
        "payload",
        "drawn",
        "odd.name",
    ],
]


def make_sentence(
    seed: int, words: int, syllables: str = "ba ke di mo lu sa te ri no fu"
) -> str:
    """Generate a sentence of random synthetic words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(syllable_list, k=rng.randint(2, 3)))
            for _ in range(words)
        ).capitalize()
        + "."
    )


def make_paragraphs(seed: int, num_lines: int, words: int = 20) -> str:
    return "\n".join(
        make_sentence(1000 * seed + line_no, words) for line_no in range(num_lines)
    )


def junk(text: str) -> str:
    return text.upper().replace(" ", "!! ")


LONG_TEXT = make_paragraphs(999, 1500)
DUPLICATE_ROW = (9005, make_sentence(998, 30))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, LONG_TEXT),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (9005, "Der Bär 🐻 日本語\x00  x"),
    (None, make_sentence(997, 30)),
    (None, None),
    (-(2**63), "x" * 50_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding passthrough columns that operators must preserve."""
    return with_passthrough_columns(create_df(spark, rows, "doc_id long, text string"))


def with_passthrough_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in PASSTHROUGH_COLUMNS})


def assert_passthrough_preserved(
    result_df: DataFrame, rows: Sequence, *added_columns: str
) -> None:
    assert set(result_df.columns) == {
        "doc_id",
        "text",
        *PASSTHROUGH_COLUMNS,
        *added_columns,
    }
    assert len(result_df.columns) == len(set(result_df.columns))
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table to `folder` and return its path. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        write_parquet(
            folder / f"{name}.parquet",
            rows_by_table.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(folder)
