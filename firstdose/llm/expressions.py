"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

# Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null to an empty string. Invalid UTF-8 becomes U+FFFD so that Java and Python decode it identically."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression wherever it appears inside a lambda, once per array element.
    """
    return transform(array(value), lambda x: func(x))[0]
