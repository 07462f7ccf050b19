"""Tests for key-based table comparison and fuzzy matching of drug names."""

from __future__ import annotations

from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import expr

from firstdose import Comparison, Labels, SchemaError, with_labels
from firstdose.operators import compare
from firstdose.operators.compare import changed_rows
from firstdose.quality.spelling import fuzzy_match_drug_names
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.support import to_sorted_tuples


@pytest.fixture(params=[False, True], ids=["whole", "by digests"])
def comparison(spark, request):
    new_df = create_small_dataframe(
        spark,
        [
            (1, 5, 1, 0),
            (2, None, 1, 0),
            (3, 5, 1, 0),
            (4, 5, 1, 0),
            (4, 5, 1, 0),
            (None, 5, 1, 0),
        ],
        "`the.key` int, kind int, number int, added int",
    )
    production_df = create_small_dataframe(
        spark,
        [
            (1, 5, "1", 0),
            (2, 7, "1", 0),
            (4, 6, "1", 0),
            (5, 5, "1", 0),
            (5, 5, "1", 0),
            (None, 5, "1", 0),
        ],
        "`the.key` int, kind bigint, number string, dropped int",
    )
    return Comparison(
        with_labels(new_df, {"kind": Labels(values={5: "five"})}),
        production_df,
        ["the.key"],
        request.param,
    )


def test_summary_distinguishes_missing_columns_and_type_label_and_value_mismatches(
    comparison,
):
    key_counts = (1, 1, 1, 2)
    assert to_sorted_tuples(comparison.summary()) == [
        ("added", "only_new", None, False, *key_counts),
        ("dropped", "only_production", None, False, *key_counts),
        ("kind", "compared", 1, True, *key_counts),
        ("number", "type_mismatch", None, False, *key_counts),
    ]


def test_each_difference_is_reported_once(comparison):
    assert to_sorted_tuples(comparison.differences()) == [
        (2, "value", "kind", None, "7"),
        (3, "only_new", None, None, None),
        (4, "ambiguous", None, None, None),
        (5, "only_production", None, None, None),
    ]


def test_compares_tables_with_only_key_columns(spark):
    keys_only = Comparison(spark.range(2), spark.range(1), ["id"])
    assert to_sorted_tuples(keys_only.summary()) == []
    assert to_sorted_tuples(keys_only.differences()) == [
        (1, "only_new", None, None, None)
    ]


def test_missing_key_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="production table lacks the key columns id"):
        Comparison(spark.range(1), spark.range(1).toDF("number"), ["id"])


def test_change_log_uses_null_safe_equality(spark):
    before_df = create_small_dataframe(
        spark, [(None, None, 1), (1, 1, None), (2, None, None)], "key int, b int, a int"
    )
    after_df = create_small_dataframe(
        spark, [(None, None, 1), (1, 2, 2), (3, None, None)], "key int, b int, a int"
    )
    assert to_sorted_tuples(changed_rows(before_df, after_df, ["key"])) == [
        (1, "update", "a,b", 2, 2),
        (2, "delete", None, None, None),
        (3, "insert", None, None, None),
    ]


@cache
def edits(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    return min(
        edits(left[1:], right) + 1,
        edits(left, right[1:]) + 1,
        edits(left[1:], right[1:]) + (left[0] != right[0]),
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_match_finds_all_names_within_edit_distance(spark, max_edits):
    alphabet = "aé\U0001f48a"
    names = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product(alphabet, repeat=length)
    ]
    reference_names = ["a", "éé", *names[45::600]]
    matches_df = fuzzy_match_drug_names(
        create_small_dataframe(spark, ([name] for name in names), "drug string"),
        create_small_dataframe(
            spark,
            ((name, 250) for name in reference_names),
            "drug_name string, drug_category int",
        ),
        max_edits,
    )
    best_matches = {
        name: min((edits(name, candidate), candidate) for candidate in reference_names)
        for name in names
    }
    assert to_sorted_tuples(matches_df) == sorted(
        (name, best_match, 250)
        for name, (distance, best_match) in best_matches.items()
        if distance <= max_edits
    )


def test_non_string_columns_are_cast_to_common_type(spark):
    new_df = spark.range(3).selectExpr(
        "id", "DATE'2020-01-01' AS seen", "id > 0 AS flag", "array(id) AS odd"
    )
    timestamp_expr = "TIMESTAMP_NTZ'2020-01-01' + make_dt_interval(0, int(id)) AS seen"
    production_df = spark.range(3).selectExpr(
        "id", timestamp_expr, "int(id) AS flag", "id AS odd"
    )
    summary_df = (
        Comparison(new_df, production_df, ["id"])
        .summary()
        .select("column_name", "status", "n_different")
    )
    assert to_sorted_tuples(summary_df) == [
        ("flag", "compared", 1),
        ("odd", "compared", 3),
        ("seen", "compared", 2),
    ]


def get_shuffle_write_bytes(plan) -> int:
    """Return the total shuffle bytes written by a physical plan. Adaptive query execution must be disabled."""
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_write_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_mostly_equal_mode_gives_same_report_with_less_shuffle(spark, monkeypatch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(compare, "materialize", lambda df: df)
    value_exprs = (f"nullif(hash(id, {i}) % 1000, 0) AS value_{i}" for i in range(25))
    base_df = spark.range(200_000).selectExpr(
        "id AS n", "id DIV 12 AS patient", "id % 12 AS visit", *value_exprs
    )
    duplicates_df = base_df.where("n % 20000 = 3")
    new_df = materialize(base_df.union(duplicates_df).where("n != 50").drop("n"))
    changed_df = base_df.withColumn(
        "value_7", expr("if(n % 1000 = 0, NULL, double(value_7))")
    )
    production_df = materialize(
        changed_df.union(duplicates_df)
        .union(base_df.where("n = 99"))
        .where("n != 70")
        .drop("n")
    )
    reports, shuffle_bytes = [], []
    for mostly_equal in (False, True):
        comparison = Comparison(
            new_df, production_df, ["patient", "visit"], mostly_equal
        )
        summary_df = comparison.summary()
        reports.append(
            summary_df.collect() + to_sorted_tuples(comparison.differences())
        )
        shuffle_bytes.append(
            get_shuffle_write_bytes(summary_df._jdf.queryExecution().executedPlan())
        )
    assert reports[0] == reports[1] and reports[0][0][-4:] == (1, 1, 11, 199_987)
    assert shuffle_bytes[1] < shuffle_bytes[0] / 10


def test_hash_tree_reduces_shuffle_for_skewed_patient_with_few_changes(
    spark, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(compare, "materialize", lambda df: df)
    value_exprs = (f"hash(id, {i}) AS value_{i}" for i in range(12))
    base_df = spark.range(60_000).selectExpr(
        "if(id < 30000, -1, id DIV 12) AS patient", "id AS visit", *value_exprs
    )
    duplicates_df = base_df.where("visit IN (3, 40003)")
    new_df = materialize(base_df.union(duplicates_df).where("visit != 50"))
    changed_df = base_df.withColumn(
        "value_7", expr("if(visit % 1000 = 0, NULL, value_7)")
    )
    production_df = materialize(
        changed_df.union(duplicates_df)
        .union(base_df.where("visit = 99"))
        .where("visit != 70")
    )

    def run_comparison(skew_threshold: int) -> tuple[Comparison, list, int]:
        monkeypatch.setattr(compare, "_CROWDED_ROWS", skew_threshold)
        comparison = Comparison(
            new_df, production_df, ["patient", "visit"], mostly_equal=True
        )
        diff_df = comparison.differences()
        return (
            comparison,
            sorted(diff_df.collect()),
            get_shuffle_write_bytes(diff_df._jdf.queryExecution().executedPlan()),
        )

    tree_comparison, tree_diffs, tree_bytes = run_comparison(compare._CROWDED_ROWS)
    _, top_level_diffs, top_level_bytes = run_comparison(10**9)
    full_comparison = Comparison(new_df, production_df, ["patient", "visit"])
    assert (
        tree_diffs == top_level_diffs == sorted(full_comparison.differences().collect())
    )
    assert to_sorted_tuples(tree_comparison.summary()) == to_sorted_tuples(
        full_comparison.summary()
    )
    assert tree_bytes < top_level_bytes / 3


def test_hash_tree_traversal_terminates_on_duplicate_keys_and_equal_or_empty_tables(
    spark,
):
    same_key_df = spark.range(5_000).selectExpr(
        "1 AS patient", "2 AS visit", "id AS value"
    )
    for new_df, production_df, expected in (
        (
            same_key_df,
            same_key_df.where("value > 0"),
            [(1, 2, "ambiguous", None, None, None)],
        ),
        (same_key_df, same_key_df, [(1, 2, "ambiguous", None, None, None)]),
        (same_key_df.limit(0), same_key_df.limit(0), []),
    ):
        assert (
            to_sorted_tuples(
                Comparison(
                    new_df, production_df, ["patient", "visit"], mostly_equal=True
                ).differences()
            )
            == expected
        )


def test_digest_comparison_detects_null_position_and_matches_keys_across_types(spark):
    new_df = create_small_dataframe(
        spark, [(7, None, 1, [1, None])], "key int, a int, b int, c array<int>"
    )
    for key, key_type in ((7.0, "double"), ("07", "string")):
        production_df = create_small_dataframe(
            spark,
            [(key, 1, None, [None, 1])],
            f"key {key_type}, a int, b int, c array<int>",
        )
        summary_df = Comparison(
            new_df, production_df, ["key"], mostly_equal=True
        ).summary()
        assert (
            to_sorted_tuples(summary_df.select("n_different", "n_matched"))
            == [(1, 1)] * 3
        )
