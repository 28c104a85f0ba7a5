"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline the expression into the lambda of a higher-order function
    and re-evaluate it for every element, making the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]
