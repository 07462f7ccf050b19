"""Tests for date parsing, name normalization, reason categories, labels and scores."""

from __future__ import annotations

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from firstdose import FollowupWindow, Labels, Protocol, codebook_of, with_labels
from firstdose.functions.dates import parse_day
from firstdose.functions.names import (
    WHITE_SPACE,
    clean_name,
    folder_name,
    cohort_view_name,
)
from firstdose.functions.reasons import category_name, reason_category
from firstdose.functions.scores import RESPONSES, with_responses
from firstdose.layout import MEASURES
from firstdose.sources.workspace import create_small_dataframe


def applied(spark, column_fn, values, data_type="string") -> dict:
    df = create_small_dataframe(
        spark, ([value] for value in values), f"value {data_type}"
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_supported_date_formats_parse_to_same_date(spark):
    date_strings = [
        "2020-03-09",
        "2020/03/09",
        "2020-3-9",
        "  2020/3/09 ",
        "2020-03-09T23:30:00-08:00",
        "2020-03-9th",
    ]
    assert set(applied(spark, parse_day, date_strings).values()) == {date(2020, 3, 9)}


def test_invalid_dates_parse_to_null(spark):
    date_strings = [
        None,
        "",
        " ",
        "2020",
        "2020-03",
        "20200309",
        "03/09/2020",
        "2020-03/09",
        "2021-02-29",
        "2020-13-01",
    ]
    date_strings += [
        "2020-00-10",
        "0000-01-01",
        "2020-03-091",
        "12020-03-09",
        "\t2020-03-09",
        "٢٠٢٠-03-09",
        "today",
        "x\n2020-03-09",
    ]
    assert set(applied(spark, parse_day, date_strings).values()) == {None}


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_clean_name_preserves_accents_and_internal_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}ÉA  b{WHITE_SPACE}": "éa  b",
        WHITE_SPACE: "",
        "voilà": "voilà",
        None: None,
    }
    assert applied(spark, clean_name, expected) == expected


def test_folder_names_are_short_and_distinct():
    drugs = [
        "",
        " ",
        "a",
        "A",
        "a/b",
        "hurvéxomab",
        "pill \U0001f48a",
        "x" * 400,
        "x" * 401,
    ]
    folders = {folder_name(drug).lower() for drug in drugs}
    assert len(folders) == len(drugs)
    assert all(folder.isascii() and len(folder) < 80 for folder in folders)


def test_cohort_view_name_replaces_special_characters_with_underscores():
    assert cohort_view_name("é (copy 2)") == "___copy_2__base_visit"


def test_reason_codes_map_to_three_categories(spark):
    expected = dict.fromkeys([10, 13, 14, 15, 16], "effectiveness") | dict.fromkeys(
        [1, 2, 3, 7, 18, 19, 20], "safety"
    )
    expected |= dict.fromkeys([4, 5, 6, 8, 9, 11, 12, 17, 0, 99], "other") | {
        None: None
    }
    assert (
        applied(
            spark, lambda code: category_name(reason_category(code)), expected, "int"
        )
        == expected
    )


def test_parquet_round_trip_preserves_labels(spark, tmp_path):
    codebook = {"a": Labels("Cause", {-1: 'it\'s "odd"', 10: "é"}), "b.c": Labels("")}
    df = with_labels(
        create_small_dataframe(spark, [(1, 2, 3)], "a int, `b.c` int, d int"),
        codebook | {"absent": Labels("x")},
    )
    df.write.parquet(str(tmp_path / "table"))
    assert codebook_of(spark.read.parquet(str(tmp_path / "table"))) == codebook


@pytest.mark.parametrize(
    ("current", "expected"),
    [
        ((8, 8, 8, 8, 8, 10, 10), (1, 0, 0, 1, 0, 0)),
        ((9, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0)),
        ((3, 3, 3, 3, None, 10, 5), (1, 1, 0, 1, 1, 1)),
        ((None, 0, 0, 0, 0, 0, 0), (None,) * 6),
    ],
)
def test_response_flags_with_baseline_of_ten(spark, current, expected):
    schema = ", ".join(
        f"{prefix}{name} int" for prefix in ("", "base_") for name in MEASURES
    )
    visit_df = create_small_dataframe(
        spark, [(*current, *[10] * len(MEASURES))], schema
    )
    assert tuple(with_responses(visit_df).select(*RESPONSES).first()) == expected


def test_invalid_followup_windows_raise_value_error():
    with pytest.raises(ValueError, match="before its first day"):
        FollowupWindow(6, 200, 100, 150)
    with pytest.raises(ValueError, match="distinct labels"):
        Protocol(windows=[FollowupWindow(6, 1, 2, 1), FollowupWindow(6, 3, 4, 3)])
