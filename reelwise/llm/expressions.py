"""Column expressions over words and sorted boundaries. They run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once. Inside a lambda it would be computed again for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_words(text: Column, pattern: str) -> Column:
    """The matches of a word pattern, in order. Null has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lowercase_ascii(text: Column) -> Column:
    """A-Z as a-z, and every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ngram_hashes(words: Column, size: int) -> Column:
    """The 64-bit hash of every ``size`` consecutive words, in order. ``words`` must be cheap; see :func:`bind`."""
    firsts = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return transform(
        firsts,
        lambda first, at: xxhash64(
            first, *(words[at + step] for step in range(1, size))
        ),
    )


def long_array(values: Sequence[int]) -> Column:
    """A constant array of 64-bit integers."""
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )


def bisect_right_column(boundaries: Sequence[int], key: Column) -> Column:
    """How many of the ascending ``boundaries`` are at most ``key``, by binary search. Null gives 0."""
    listed = long_array(boundaries)
    strides = long_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")
    return aggregate(
        strides,
        lit(0),
        lambda n, stride: when(
            get(listed, n + stride - 1) <= key, n + stride
        ).otherwise(n),
    )
