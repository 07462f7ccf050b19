"""Full-text counts and the quality model features derived from them, all as native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from firstdose.functions.calendars import evaluate_once
from firstdose.llm.expressions import WORD_PATTERN, bind, text_or_empty, split_words

REPEAT_WINDOW_WORDS = 3

# Regex character classes, keyed by count name.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.,;:]",
    "n_exclamations": r"[!?]",
}

FEATURES: dict[str, tuple[str, ...]] = {
    "words": ("n_words",),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
"""Maps each feature to a single count or a (numerator, denominator) pair of counts."""


def counts_for_features(features: Iterable[str]) -> set[str]:
    """Return the names of the counts needed to compute ``features``."""
    return {count for name in features for count in FEATURES[name]}


def feature(counts: Column, name: str) -> Column:
    """Compute a feature from a ``text_counts`` struct. The ratio 0 / 0 evaluates to 0."""
    numerator, *denominator = FEATURES[name]
    return counts[numerator] / (
        greatest(counts[denominator[0]], lit(1)) if denominator else 1
    )


def text_counts(text: Column | str, names: Iterable[str]) -> Column:
    """Return a struct of ``n_words`` and the requested counts. All counts are 0 for a null or empty text.

    - ``word_chars``: code points in words; ``n_distinct_words``: distinct words.
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once, including its first occurrence.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``, ``n_exclamations``: characters in each class.
    """

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        } | {
            name: regexp_count(full_text, lit(pattern))
            for name, pattern in _CHARACTER_PATTERNS.items()
        }
        return struct(
            *(
                counts[name].cast("bigint").alias(name)
                for name in sorted({"n_words", *names})
            )
        )

    def split_text(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(
            full_text.alias("whole"),
            split_words(full_text).alias("words"),
            lines.alias("lines"),
        )

    return bind(bind(text_or_empty(text), split_text), compute_counts)


def with_counts(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return each row as a ``document`` struct with its text's ``counts`` struct, evaluated once even if reused."""
    return docs.select(
        struct("*").alias("document"),
        evaluate_once(text_counts("text", names)).alias("counts"),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n) instead of O(n^2).

    Integers sort much faster than strings, so each n-gram is first packed into a long, with its hash in the high bits
    and its start index in the low bits. Only the few n-grams with matching hashes are then compared as strings.
    """
    offsets = range(REPEAT_WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in offsets]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_ngrams = transform(sequence(lit(0), size(words) - len(offsets)), pack_ngram)
    candidates = _filter_duplicated_items(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicated_items(
        transform(candidates, unpack_ngram), lambda candidate: candidate["text"]
    )
    positions = transform(
        duplicates["start"],
        lambda start: array(*(start + offset for offset in offsets)),
    )
    return when(
        size(words) > len(offsets), size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be the items' leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return bind(sort_array(items), keep_duplicates)
