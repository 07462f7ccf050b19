"""Replace PII with format-preserving pseudonyms.

Values are detected by regex and validated, then permuted within their format by a keyed Feistel network, so card
numbers and dates remain valid. Equal values get the same pseudonym in every document and distinct values never collide.
No lookup table is needed, so the job is a single scan using only DataFrame functions.

Anyone with the key can reverse the pseudonyms. The key appears in the query plan, so treat plans and event logs as
secrets too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from firstdose.functions.calendars import evaluate_once
from firstdose.llm.expressions import bind
from firstdose.llm.feistel import permute
from firstdose.llm.pii_formats import DEFAULT_FORMATS, Format, interleave


def pseudonymise(
    docs: DataFrame,
    key: str,
    *,
    formats: Sequence[Format] = DEFAULT_FORMATS,
    kinds_column: str | None = None,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, or reverse them if ``inverse`` is set.

    ``kinds_column`` names a column to add or overwrite with the kind of each replaced value, in order. Other columns
    are preserved, except that ``n_chars``, if present, is adjusted by any change in text length. Texts without PII,
    including null and empty ones, are unchanged, as are matches that fail validation. Where formats overlap, the
    earliest match takes precedence, then the format listed first. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Input column names cannot collide with internal ones.
    """
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    result = evaluate_once(_replace_pii(col("text"), lit(key), formats, inverse))
    updated_doc = col("document").withField("text", col("result.text"))
    if kinds_column:
        updated_doc = updated_doc.withField(kinds_column, col("result.kinds"))
    if "n_chars" in docs.columns:
        length_delta = when(
            size("result.kinds") > 0, length("result.text") - length("document.text")
        ).otherwise(0)
        updated_doc = updated_doc.withField(
            "n_chars", col("document.n_chars") + length_delta
        )
    rows = docs.select(struct("*").alias("document"), result.alias("result"))
    return rows.select(updated_doc.alias("document")).select("document.*")


def _replace_pii(
    text: Column, key: Column, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a struct of the updated ``text`` and the ``kinds`` of PII that were replaced."""
    combined_pattern = (
        f"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{fmt.pattern})' for fmt in formats)})"
    )

    def rebuild_text(replacements: Column) -> Column:
        kinds = array_compact(flatten(replacements)["kind"])
        texts = transform(replacements, lambda pieces: concat_ws("", pieces["text"]))
        new_text = when(
            size(kinds) > 0, interleave(split(text, combined_pattern), texts)
        ).otherwise(text)
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    def replace_match(match: Column) -> Column:
        splits = (
            pieces for fmt in formats if (pieces := fmt.pieces(match)) is not None
        )
        return transform(
            coalesce(*splits, array(match)),
            lambda value: _pseudonymise_match(value, key, formats, inverse),
        )

    matches = coalesce(regexp_extract_all(text, lit(combined_pattern), 0), array())
    return bind(transform(matches, replace_match), rebuild_text)


def _pseudonymise_match(
    value: Column, key: Column, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a struct of a match's ``kind`` and new ``text``. An invalid match has a null kind and keeps its text."""

    def replace_value(format_index: Column) -> Column:
        def dispatch(func: Callable[[Format], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == index, func(fmt))
                    for index, fmt in enumerate(formats)
                )
            )

        kind = get(lit([fmt.kind for fmt in formats]), format_index)
        numerals = permute(
            dispatch(lambda fmt: fmt.read(value)), key, kind, inverse=inverse
        )
        replacement = bind(
            numerals["value"],
            lambda numbers: dispatch(lambda fmt: fmt.write(value, numbers)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(replacement).alias("text"),
        )

    matching_indices = (
        when(value.rlike(rf"\A(?:{fmt.pattern})\z"), when(fmt.is_valid(value), index))
        for index, fmt in enumerate(formats)
    )
    return bind(coalesce(*matching_indices), replace_value)
