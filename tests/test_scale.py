"""Query plan and scalability tests: predicate pushdown, no cross joins, and skew handling for hot keys."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    last,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from firstdose import (
    REGISTRY_A,
    REGISTRY_B,
    Cohort,
    Labels,
    Step,
    StoredTable,
    Tables,
    add_first_stop,
    add_first_switch,
    add_followup_visits,
    add_prior_therapy,
    codebook_of,
    study,
    with_labels,
)
from firstdose.jobs.bucketing import BucketedSnapshot
from firstdose.models import next_drug
from firstdose.operators import joins, scans
from firstdose.operators.courses import therapy_lines
from firstdose.operators.ranking import with_group_rank
from firstdose.operators.repeats import with_duplicate_flag
from firstdose.plans.narrowing import restrict_to_initiators
from firstdose.plans.sql import STUDY_DRUG_TABLE_B
from firstdose.quality import queries as quality
from firstdose.quality.anchoring import find_duplicate_keys
from firstdose.reports import queries as reports
from firstdose.reports.estimates import estimate_cohort_overlap
from firstdose.reports.sql import ACTIVE_DRUGS, THERAPY_LINES
from firstdose.reports.usage import get_active_drugs
from firstdose.sources import workspace
from tests.made_up import make_dataframe
from tests.support import assert_matches_sql, assert_tables_equal, parse_date

N_ROWS = 300_000
N_TASKS = 16
N_DAYS = 3_300
N_SPELLINGS = 2_000


@pytest.fixture
def cluster(spark):
    """Return a session that plans as if tables were large: no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    return session


@pytest.fixture
def skewed_visits(cluster):
    """Return visits where a third of the rows belong to patient 0."""
    return (
        cluster.range(N_ROWS)
        .toDF("row_no")
        .selectExpr(
            "row_no",
            "if(row_no % 3 = 0, 0, row_no % 1000) AS id",
            "date_add(DATE'2020-01-01', int(row_no % 997)) AS visitdate",
            "int(row_no) AS indexn",
            "1 AS index_total",
        )
    )


@pytest.fixture
def exposures(cluster):
    record = {
        "generic_key": "X",
        "init_generic": 1,
        "generic_start_date": parse_date("2020-01-31"),
        "generic_stop_date": parse_date("2021-01-01"),
    }
    return make_dataframe(
        cluster,
        "exposures_a",
        [record | {"id": patient_id} for patient_id in range(1000)],
    )


@pytest.fixture
def many_spellings(cluster):
    """Return a one-patient cohort with daily visits (two every tenth day) and a new 300-day drug exposure each day."""
    start_date = parse_date("2010-01-01")
    visit_keys = [(n, 1) for n in range(N_DAYS)] + [
        (n, 2) for n in range(0, N_DAYS, 10)
    ]
    visits = [
        {"id": 0, "visitdate": start_date + timedelta(n), "indexn": index}
        for n, index in visit_keys
    ]
    records = [
        {
            "id": 0,
            "generic_key": f"drug {n:04}",
            "init_generic": 1,
            "drug_category": 250,
        }
        | {
            "generic_start_date": start_date + timedelta(n),
            "generic_stop_date": start_date + timedelta(n + 300),
        }
        for n in range(N_SPELLINGS)
    ]
    return Cohort(
        make_dataframe(cluster, "visits_a", visits),
        make_dataframe(cluster, "exposures_a", records),
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def assert_no_partition_skew(df) -> int:
    """Assert that all N_TASKS output partitions are non-empty and under twice the mean size; return the row count.

    Hashing all columns prevents Spark from optimizing away a join.
    """
    hashed_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    sizes = [
        size
        for _, size, _ in hashed_df.groupBy("task")
        .agg(count("*"), F.max("content"))
        .collect()
    ]
    assert len(sizes) == N_TASKS
    assert max(sizes) < 2 * sum(sizes) / N_TASKS
    return sum(sizes)


def test_cohort_avoids_skew_for_patient_with_many_drugs(many_spellings):
    n_duplicate_keys = sum(
        len(range(-(-start // 10) * 10, N_DAYS, 10)) for start in range(N_SPELLINGS)
    )
    n_distinct_keys = sum(N_DAYS - start for start in range(N_SPELLINGS))
    assert assert_no_partition_skew(many_spellings.initiators()) == N_SPELLINGS
    assert (
        assert_no_partition_skew(many_spellings.table())
        == n_distinct_keys + n_duplicate_keys
    )
    assert (
        assert_no_partition_skew(find_duplicate_keys(many_spellings))
        == n_duplicate_keys
    )
    single_drug_cohort = replace(many_spellings, drugs="drug 1234")
    assert_tables_equal(
        many_spellings.table().where("druggrp = 'drug 1234'"),
        single_drug_cohort.table(),
    )


def test_prior_and_switch_lookups_avoid_skew_for_single_patient_and_date(
    cluster, skewed_visits
):
    n_spellings = 1_000_000
    start = parse_date("2020-01-31")
    others = [("before", start - timedelta(9)), ("after", start + timedelta(40))]
    records = [
        {"id": 0, "generic_key": name, "generic_start_date": day, "drug_category": 250}
        for name, day in others
    ]
    spellings_df = cluster.range(n_spellings).selectExpr(
        "0L AS id", "id + 3 AS row_no", "string(id) AS generic_key"
    )
    course = {
        "init_generic": 1,
        "generic_start_date": start,
        "generic_stop_date": start + timedelta(30),
    }
    spellings_df = spellings_df.withColumns(
        {name: lit(value) for name, value in course.items()}
    )
    exposures_df = make_dataframe(cluster, "exposures_a", records).unionByName(
        spellings_df, allowMissingColumns=True
    )
    initiations_df = Cohort(skewed_visits, exposures_df).initiations(
        Step.PRIOR | Step.SWITCH
    )
    matching_df = initiations_df.where(
        "base_prev_generic = 'before' AND switch.generic_key = 'after'"
    )
    assert assert_no_partition_skew(matching_df) == n_spellings


def test_scan_propagates_running_sum_and_last_event_across_segments(
    cluster, monkeypatch
):
    monkeypatch.setattr(scans, "MAX_UNCUT_ROWS", 100)
    df = (
        cluster.range(3_000)
        .toDF("row_no")
        .selectExpr(
            "row_no",
            "CASE row_no % 4 WHEN 0 THEN 'huge' WHEN 1 THEN 'vast' WHEN 2 THEN string(row_no % 200) END AS id",
            "nullif(row_no % 3, 0) AS day",
            "if(row_no % 499 = 0, row_no, NULL) AS event",
        )
    )
    event = when(isnotnull("event"), struct("day", "row_no", "event"))
    scan = scans.Scan.of(df, ["day", "row_no"]).with_earlier(
        total=(F.sum, col("row_no")), last=(F.max, event)
    )
    assert scan.segments.select("id", "_segment").distinct().count() >= N_TASKS
    window = (
        Window.partitionBy("id")
        .orderBy("day", "row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "total": F.sum("row_no").over(window),
        "last": last("event", ignorenulls=True).over(window),
    }
    assert_tables_equal(
        scan.rows().withColumn("last", col("last.event")), df.withColumns(expected)
    )


def test_therapy_line_numbering_avoids_skew_for_single_patient_and_date(cluster):
    n_spellings = 1_000_000
    spellings_df = cluster.range(n_spellings).selectExpr(
        "0L AS id", "lpad(id + 1, 7, '0') AS generic_key"
    )
    exposures_df = spellings_df.withColumns(
        {"generic_start_date": lit(parse_date("2020-01-31")), "drug_category": lit(250)}
    )
    matching_df = therapy_lines(exposures_df, [250]).where(
        "int(drug) = line_no AND int(previous_drug) = line_no - 1"
    )
    assert assert_no_partition_skew(matching_df) == n_spellings - 1


def test_segmented_scan_preserves_reports_and_predictions(
    cluster, awkward, monkeypatch
):
    lines_df = workspace.materialize(reports.line_of_therapy(cluster, awkward))
    model = workspace.materialize(
        next_drug.count_transitions(lines_df.where("id % 7 = 0"))
    )
    unsegmented_predictions = next_drug.with_predictions(lines_df, model).toArrow()
    monkeypatch.setattr(scans, "MAX_UNCUT_ROWS", 3)
    assert_matches_sql(
        reports.line_of_therapy(cluster, awkward), THERAPY_LINES, awkward
    )
    assert_matches_sql(reports.drugs_at_visit(cluster, awkward), ACTIVE_DRUGS, awkward)
    assert_tables_equal(
        next_drug.with_predictions(lines_df, model), unsegmented_predictions
    )


def test_bucketed_snapshot_shuffles_only_hot_key(
    cluster, skewed_visits, exposures, tmp_path, capsys
):
    labelled_df = with_labels(exposures, {"reason_1": Labels("Why", {1: "a"})})
    cohort = Cohort(skewed_visits.where("row_no < 60000"), labelled_df)
    snapshot = BucketedSnapshot(cluster, str(tmp_path / "registry A's cut"))
    snapshot.store(cohort)
    for table in cluster.catalog.listTables(pattern="snapshot_*"):
        cluster.sql(f"DROP TABLE {table.name}")
    regular_cohort, hot_key_cohort = snapshot.cohorts()
    assert "Exchange" not in get_query_plan(regular_cohort.table(), capsys)
    assert hot_key_cohort.visits.select("id").distinct().collect() == [(0,)]
    assert_tables_equal(snapshot.table(), cohort.table())
    assert codebook_of(snapshot.table()) == codebook_of(cohort.table())


def test_active_drugs_avoid_skew_for_single_patient(many_spellings):
    active_df = get_active_drugs(many_spellings.visits, many_spellings.exposures, [250])
    assert assert_no_partition_skew(active_df) == N_DAYS
    expected = [
        len(range(max(n - 299, 0), min(n + 1, N_SPELLINGS))) for n in range(N_DAYS)
    ]
    assert [
        row.n_drugs
        for row in active_df.orderBy("visitdate").select("n_drugs").collect()
    ] == expected


def test_predictions_avoid_skew_for_single_patient(cluster, many_spellings):
    lines_df = workspace.materialize(therapy_lines(many_spellings.exposures, [250]))
    counts = (
        ("other", f"drug {n:04}", N_SPELLINGS - n, N_SPELLINGS - n)
        for n in range(N_SPELLINGS)
    )
    schema = (
        "previous_drug string, drug string, n_after_previous bigint, n_after_any bigint"
    )
    predictions_df = next_drug.with_predictions(
        lines_df, workspace.create_small_dataframe(cluster, counts, schema)
    )
    assert assert_no_partition_skew(predictions_df) == N_SPELLINGS - 1
    drug_names = [f"drug {n:04}" for n in range(N_SPELLINGS)] + [None, None]
    assert all(
        list(row[-3:]) == drug_names[row.line_no - 1 : row.line_no + 2]
        for row in predictions_df.collect()
    )


def test_cohort_overlap_uses_all_shuffle_partitions(cluster, many_spellings):
    exposures_df = many_spellings.exposures.where("row_no <= 300")
    assert (
        assert_no_partition_skew(estimate_cohort_overlap(exposures_df, [250]))
        == 300 * 299 // 2
    )
    cluster.conf.set("spark.sql.shuffle.partitions", 100)
    pairs = (
        estimate_cohort_overlap(exposures_df, [250])
        .select(spark_partition_id(), "approx_both")
        .collect()
    )
    assert set(pairs) == {(partition_id, 1.0) for partition_id in range(100)}


@pytest.mark.parametrize(
    "step", [Step.BASELINE, Step.PRIOR, Step.STOP, Step.SWITCH, Step.FOLLOWUP]
)
def test_step_scans_visits_at_most_twice(cluster, sample, capsys, step):
    df = REGISTRY_A.cohort(Tables(cluster, sample), study.STUDY_DRUG).table(step)
    assert 1 <= get_query_plan(df, capsys).count("visits_a.parquet") <= 2


def test_cohort_table_avoids_skew_for_hot_key(skewed_visits, exposures):
    assert_no_partition_skew(Cohort(skewed_visits, exposures).table())


def test_standalone_steps_avoid_skew_for_single_visit_date(skewed_visits, exposures):
    constants = {
        "visitdate": parse_date("2020-06-01"),
        "init_date": parse_date("2020-01-31"),
        "druggrp": "X",
    }
    df = skewed_visits.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    stopped_df = df.withColumn("first_stop_date", col("visitdate"))
    assert_no_partition_skew(add_prior_therapy(df, exposures))
    assert_no_partition_skew(add_first_stop(df, exposures))
    assert_no_partition_skew(add_first_switch(stopped_df, exposures))
    assert_no_partition_skew(add_followup_visits(stopped_df))


def test_duplicate_flag_avoids_skew_for_hot_key(skewed_visits):
    flagged_df = with_duplicate_flag(skewed_visits, ["id"])
    assert_no_partition_skew(flagged_df)
    assert flagged_df.where("NOT is_repeat").count() == 1000


def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = cluster.range(3_000).selectExpr("id AS row_no", "nullif(id % 7, 6) AS key")
    lookup_df = cluster.range(10).selectExpr("id AS fact", "nullif(id % 5, 4) AS key")
    hot_keys = joins.find_hot_keys(df, "key", rows_per_slice=50)
    assert hot_keys.count() == 2
    assert_tables_equal(
        joins.salted_join(df, lookup_df, "key", hot_keys, col("row_no")),
        df.join(lookup_df, "key"),
    )


@pytest.mark.parametrize(("word_bits", "at_most"), [(20, 1_010), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, at_most
):
    monkeypatch.setattr(joins, "SIEVE_WORD_BITS", word_bits)
    filtered_df = joins.bloom_filter_rows(
        spark.range(-10_000, 10_000), spark.range(-500, 500)
    )
    assert filtered_df.where("id BETWEEN -500 AND 499").count() == 1_000
    assert filtered_df.count() <= at_most


def test_cohort_accepts_mixed_int_and_bigint_patient_ids(spark, awkward):
    cohort = REGISTRY_A.cohort(Tables(spark, awkward), study.STUDY_DRUG)
    int_id_exposures_df = cohort.exposures.withColumn("id", col("id").cast("int"))
    assert_tables_equal(
        replace(cohort, exposures=int_id_exposures_df).table(), cohort.table()
    )


def test_patient_filter_uses_shuffle_join_above_broadcast_limit(
    cluster, skewed_visits, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    filtered_df = joins.filter_to_patients(skewed_visits, cluster.range(900))
    assert_no_partition_skew(filtered_df)
    assert filtered_df.count() == skewed_visits.where("id < 900").count()


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_restrict_to_initiators_preserves_output_rows_and_labels(
    spark, awkward, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_limit)
    cohort = REGISTRY_B.cohort(
        Tables(spark, awkward), study.STUDY_DRUG_B, edition="current"
    )
    restricted_cohort = restrict_to_initiators(cohort)
    assert restricted_cohort.visits.count() < cohort.visits.count()
    assert_matches_sql(restricted_cohort.table(), STUDY_DRUG_TABLE_B, awkward)
    assert codebook_of(restricted_cohort.table()) == codebook_of(cohort.table())


def test_read_after_upsert_uses_aqe_skew_join(cluster, skewed_visits, tmp_path, capsys):
    for name, value in {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }.items():
        cluster.conf.set(f"spark.sql.adaptive.{name}", value)
    cluster.conf.set("spark.sql.adaptive.enabled", True)
    cluster.conf.set("spark.sql.files.minPartitionNum", 4)
    table = StoredTable(cluster, str(tmp_path))
    table.replace(skewed_visits.repartition(4))
    table.upsert(skewed_visits.where("row_no = 1"), ["id"])
    df = table.read()
    assert df.toArrow().num_rows == skewed_visits.where("id != 1").count() + 1
    assert "skew=true" in get_query_plan(df, capsys)


def test_read_avoids_skew_after_repeated_upserts_of_hot_key(
    cluster, skewed_visits, tmp_path
):
    table = StoredTable(cluster, str(tmp_path))
    visits_df = skewed_visits.where("row_no < 30000")
    for version, predicate in enumerate(("true", "id < 500", "id = 1")):
        table.upsert(
            visits_df.where(predicate).withColumn("version", lit(version)), ["id"]
        )
    assert assert_no_partition_skew(table.read()) == 30_000
    assert (
        table.read()
        .where("version = CASE WHEN id = 1 THEN 2 WHEN id < 500 THEN 1 ELSE 0 END")
        .count()
        == 30_000
    )
    table.upsert(
        visits_df.where("row_no < 10").withColumn("version", lit(3)), ["row_no"]
    )
    assert table.read().selectExpr("count(*)", "count_if(version = 3)").first() == (
        30_000,
        10,
    )


def test_ranks_large_groups_across_partitions(skewed_visits):
    ranked_df = with_group_rank(
        skewed_visits.withColumn("third", nullif(col("row_no") % 3, lit(0))),
        ["third"],
        ["row_no"],
    )
    assert (
        ranked_df.where(f"place = row_no DIV 3 AND group_size = {N_ROWS // 3}").count()
        == N_ROWS
    )


def test_plan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(
        REGISTRY_A.cohort(Tables(spark, sample), study.STUDY_DRUG).table(), capsys
    )
    assert "EqualTo(generic_key,zelvoratinib)" in plan
    assert "In(drug_category, [250,390])" in plan
    assert "note" not in plan
    assert "Python" not in plan


def test_filter_does_not_duplicate_calendar_lookup_expressions(spark, sample, capsys):
    initiators_df = REGISTRY_A.cohort(Tables(spark, sample)).initiators(Step.FOLLOWUP)
    filtered_df = initiators_df.where("followups[0].visitdate > base_visit")
    assert get_query_plan(filtered_df, capsys).count(
        "lambdafunction"
    ) == get_query_plan(initiators_df, capsys).count("lambdafunction")


@pytest.mark.parametrize(
    "query",
    [
        quality.reason_crosstab,
        quality.unlisted_drug_names,
        reports.approx_cohort_overlap,
        reports.drugs_at_visit,
        reports.monthly_patients_on_drug,
        reports.stop_cause_incidence,
        reports.top_treatment_sequences,
    ],
    ids=lambda query: query.__name__,
)
def test_grid_range_and_pairwise_queries_avoid_cross_joins(
    cluster, sample, capsys, query
):
    plan = get_query_plan(query(cluster, sample), capsys)
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan
