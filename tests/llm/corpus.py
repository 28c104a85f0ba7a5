"""Helpers for building small test corpora. All words, low-quality text and addresses are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

_SYLLABLES = (
    "ba ke lo mi nu pra sto vi ren dal fen gor hu jas qui tor wel zin ost ark".split()
)
_STOP_WORDS = "the of and to in a is it on as".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: dict = DOCUMENT_SCHEMA
) -> DataFrame:
    return make_df(spark, (dict(zip(schema, row)) for row in rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in names})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rare_words(draw: Random, count: int) -> list[str]:
    return ["".join(draw.choices(_SYLLABLES, k=4)) for _ in range(count)]


def prose(draw: Random, sentences: int) -> str:
    def make_word() -> str:
        content_word = "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 3)))
        return draw.choice(_STOP_WORDS) if draw.random() < 0.35 else content_word

    def make_sentence() -> str:
        return (
            " ".join(make_word() for _ in range(draw.randint(6, 16))).capitalize() + "."
        )

    return "".join(
        make_sentence() + draw.choice("  \n") for _ in range(sentences)
    ).strip()


def junk(draw: Random, sentences: int) -> str:
    """Generate low-quality text with symbol noise, all caps, repeated words or repeated lines."""
    words = prose(draw, sentences).split()
    return draw.choice(
        [
            " ".join(word + draw.choice(["###", "$$$", "***"]) for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(word for word in words[:6] for _ in range(len(words) // 6)),
            "\n".join([" ".join(words[:8])] * (sentences + 3)),
        ]
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
