"""Licence detection by canonical digest lookup.

Each text is canonicalised to remove the differences between copies of the same licence: case, punctuation, whitespace
and line breaks, comment markers, list numbers, copyright statements, holder names and spelling variants. Its SHA-256
digest is then joined against the digests of known licences. Matching the full text detects licence files. Matching
fragments (paragraphs, lines, passages between a licence's opening and closing phrases, and each licence in an SPDX
expression) detects licences and notices embedded in other documents. Matching is exact: a licence with one word
changed is treated as a different licence, and a sentence that only mentions a licence does not match.

Uses only DataFrame functions and never shuffles document text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from firstdose.functions.calendars import evaluate_once
from firstdose.llm.expressions import bind, text_or_empty
from firstdose.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    TERMS,
    known_digests,
    known_texts,
)
from firstdose.operators.joins import find_hot_keys, salted_join
from firstdose.sources.workspace import is_broadcastable, materialize

# Maps variant spellings, matched as word prefixes, to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "non-": "non",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "sub-": "sub",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

# Stop words that cannot be part of a holder's name. They end a copyright statement even without a full stop.
PROSE_WORDS = (
    "all any are as available be by can commercial confidential distributed distribution do everyone except for "
    "forbidden if is it licence licenced licensed license may me must no noncommercial not only permission please "
    "prohibited proprietary redistribution released see shall spdx subject that these this to under unauthorised "
    "unauthorized unless us use we will with without written you"
).split()
MAX_HOLDER_WORDS = 10

# Canonical opening and closing phrases of licences that are often embedded in full in other documents.
PASSAGE_DELIMITERS = {
    "permission is hereby granted free of charge": "dealings in the software",
    "permission to use copy modify and or distribute": "performance of this software",
    "redistribution and use in source and binary forms": "possibility of such damage",
    "apache license version 2 0 january": "end of terms and conditions",
    "gnu (?:lesser |library )?general public license version [0-9 ]+(?:february|june)": "end of terms and conditions",
}

_SPDX_TAG = "spdx license identifier "

# These patterns treat line breaks as spaces and ignore any comment markers that follow them.
_SPACE_OR_COMMENT_CHAR = r"[\s#*/;%]"
_NON_WORD_CHARS = r"[^\p{L}\p{N}]*+"
_COPYRIGHT_SYMBOL = r"(?:\(c\)|©)"
_COPYRIGHT_PREFIX = rf"(?:copyright:?{_SPACE_OR_COMMENT_CHAR}*+(?:{_COPYRIGHT_SYMBOL}|\d{{4}}|[\[<{{])|{_COPYRIGHT_SYMBOL}{_SPACE_OR_COMMENT_CHAR}*+\d{{4}})"
_YEARS = rf"(?:{_NON_WORD_CHARS}(?:\d{{4}}|present|by)\b|-\d\d\b)*+"
_TITLE = rf"(?:the{_NON_WORD_CHARS})?(?:mit|isc|bsd(?:{_NON_WORD_CHARS}\d{_NON_WORD_CHARS}clause)?){_NON_WORD_CHARS}licen"
_SENTENCE_CONTINUATION = (
    rf"(?:(?<![.!?])|(?<=\s\p{{L}}\.)|(?={_SPACE_OR_COMMENT_CHAR}*+(?:and\b|[&<])))"
)
_PROSE = rf"(?:{'|'.join(PROSE_WORDS)})(?![\p{{L}}\p{{N}}@])"
_HOLDER_WORD = rf"(?:{_SENTENCE_CONTINUATION}{_NON_WORD_CHARS}(?!{_COPYRIGHT_PREFIX}|{_TITLE}|{_PROSE})[\p{{L}}\p{{N}}]\S*+)"
# A run of more than MAX_HOLDER_WORDS words is not treated as a holder name and is left in the text.
_COPYRIGHT = rf"(?=[c(©]){_COPYRIGHT_PREFIX}{_YEARS}(?:{_HOLDER_WORD}{{1,{MAX_HOLDER_WORDS}}}+(?!{_HOLDER_WORD}))?"
_LIST_NUMBER = rf"([.:;]\s{_SPACE_OR_COMMENT_CHAR}*+)\(?(?:\d{{1,2}}|[a-h])[.)](?=\s)"
_NAMED_HOLDER = r"(?=[npe])(name of|provided by|event shall) (?:\S++ ){1,12}?(?=nor the names|as is|be liable)"
# Matches any separator between words on a line, except a single space.
_WORD_SEPARATOR = r" *[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| {2,}"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licence lookup table.

    Each row has ``licence``, ``terms`` and either ``text`` or ``digest`` (the text's ``canonical_digest``).
    Append rows to match other wordings.
    """
    schema = (
        "array<struct<licence: string, terms: string, text: string, digest: string>>"
    )
    records = from_json(lit(json.dumps([*known_texts(), *known_digests()])), schema)
    return spark.range(1, numPartitions=1).select(inline(records))


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the full canonicalised text."""
    return _hash_lines(_canonicalise_lines(text))


def scan_licences(docs: DataFrame, licences_df: DataFrame | None = None) -> DataFrame:
    """Match each document against the texts and digests in ``licences_df`` (default: ``known_licences``).

    Returns one row per document with:

    - ``doc_id`` and the ``digest`` of the full text;
    - ``licence``: the licence matching the full text, or null;
    - ``licences``: the sorted licences matching the full text or any of its fragments;
    - ``terms``: the strictest matched terms, or null if nothing matches. Terms not in ``TERMS`` rank as strictest.

    "All rights reserved" is reported only if no licence is granted. Null and empty texts never match. Rows are
    deduplicated by id and canonical text. If two licences share a canonical text, the stricter one is reported.
    Extra columns are ignored regardless of name, and empty input produces an empty result.
    """
    digests = materialize(
        _matches_by_digest(
            known_licences(docs.sparkSession) if licences_df is None else licences_df
        )
    )
    texts = docs.select(
        "doc_id", evaluate_once(_canonicalise_lines("text")).alias("lines")
    )
    texts = texts.withColumn("whole", evaluate_once(_join_lines("lines")))
    fragment_digests = transform(
        _extract_fragments(col("lines"), col("whole")), _hash_lines
    )
    texts = texts.select(
        "doc_id", sha2("whole", 256).alias("digest"), fragment_digests.alias("parts")
    )
    fragments = texts.select(
        "doc_id",
        "digest",
        explode(array_prepend("parts", col("digest"))).alias("part_digest"),
    )
    if is_broadcastable(digests):
        joined_df = fragments.join(broadcast(digests), "part_digest", "left")
    else:
        joined_df = salted_join(
            fragments,
            digests,
            "part_digest",
            find_hot_keys(fragments, "part_digest"),
            col("doc_id"),
            "left",
        )
    is_full_text = col("part_digest") == col("digest")
    matches_by_doc = joined_df.where(is_full_text | isnotnull("match")).groupBy(
        "doc_id", "digest"
    )
    granted_match = when(col("match.licence") != ALL_RIGHTS_RESERVED, col("match"))
    granted_licences = when(
        count(granted_match) > 0, collect_set(granted_match["licence"])
    )
    return matches_by_doc.agg(
        F.max(when(is_full_text, col("match.licence"))).alias("licence"),
        sort_array(coalesce(granted_licences, collect_set("match.licence"))).alias(
            "licences"
        ),
        coalesce(F.max(granted_match), F.max("match"))["terms"].alias("terms"),
    )


def _matches_by_digest(licences_df: DataFrame) -> DataFrame:
    """Return the strictest ``match`` per ``part_digest`` from a table with ``text``, ``digest`` or both."""
    licences_df = licences_df.withColumns(
        {
            name: lit(None).cast("string")
            for name in {"text", "digest"} - set(licences_df.columns)
        }
    )
    strictness = coalesce(
        nullifzero(array_position(lit(list(TERMS)), col("terms"))), lit(len(TERMS) + 1)
    )
    match = struct(strictness.alias("strictness"), "licence", "terms").alias("match")
    canonical_df = licences_df.select(
        evaluate_once(_canonicalise_lines("text")).alias("lines"), "digest", match
    )
    digest = when(_has_text("lines"), _hash_lines("lines")).otherwise(lower("digest"))
    matches = canonical_df.select(digest.alias("part_digest"), "match").where(
        "part_digest IS NOT NULL"
    )
    return matches.groupBy("part_digest").agg(F.max("match").alias("match"))


def _canonicalise_lines(text: Column | str) -> Column:
    """Canonicalise text to lowercase words separated by single spaces, preserving line breaks."""

    def normalise_spelling(lowercase_text: Column) -> Column:
        normalised = lowercase_text
        for variant, standard in EQUIVALENT_SPELLINGS.items():
            normalised = regexp_replace(normalised, f"(?<![a-z]){variant}", standard)
        has_variant = lowercase_text.rlike(
            f"(?<![a-z])(?:{'|'.join(EQUIVALENT_SPELLINGS)})"
        )
        return when(has_variant, normalised).otherwise(lowercase_text)

    without_copyright = regexp_replace(lower(text_or_empty(text)), _COPYRIGHT, "\n")
    without_numbering = regexp_replace(without_copyright, _LIST_NUMBER, "$1")
    single_spaced = regexp_replace(
        replace(bind(without_numbering, normalise_spelling), lit("&"), lit(" and ")),
        _WORD_SEPARATOR,
        " ",
    )
    without_holder = regexp_replace(
        single_spaced, _NAMED_HOLDER.replace(" ", r"\s++"), "$1 "
    )
    return array_join(
        transform(split(without_holder, "\n"), lambda line: trim(line)), "\n"
    )


def _extract_fragments(lines: Column, full_text: Column) -> Column:
    """Extract the distinct paragraphs, lines, licence passages and SPDX tags from a canonical text.

    ``lines`` and ``full_text`` hold the same text with and without line breaks, respectively.
    """

    def extract_passages(opening: str, closing: str) -> Column:
        matches = regexp_extract_all(
            full_text, lit(f"{opening}(?:(?!{opening}|{closing}).)*+{closing}"), 0
        )
        return when(full_text.contains(closing), matches).otherwise(array())

    def split_spdx_expression(line: Column) -> Column:
        names = split(
            substr(line, lit(len(_SPDX_TAG) + 1)), " (?:or(?! later)|and|with) "
        )
        return transform(names, lambda name: concat(lit(_SPDX_TAG), name))

    tags = flatten(
        transform(
            F.filter(split(lines, "\n"), lambda line: line.startswith(_SPDX_TAG)),
            split_spdx_expression,
        )
    )
    passages = (
        extract_passages(opening, closing)
        for opening, closing in PASSAGE_DELIMITERS.items()
    )
    return array_distinct(
        concat(split(lines, "\n\n"), split(lines, "\n"), tags, *passages)
    )


def _has_text(lines: str) -> Column:
    return col(lines).rlike("[^\n]")


def _join_lines(lines: Column | str) -> Column:
    return concat_ws(" ", array_remove(split(lines, "\n"), ""))


def _hash_lines(lines: Column | str) -> Column:
    return sha2(_join_lines(lines), 256)
