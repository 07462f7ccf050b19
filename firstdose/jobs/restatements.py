"""Identify figures in previously issued reports that late-arriving rows have changed.

A report covers one drug as of one cut. The report log is joined to the history of all cuts, and dynamic partition
pruning limits the scan to the reported cuts, regardless of the length of the history.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct, when

from firstdose.jobs.history import TRACKED_COLUMNS, CutStates, history_folder
from firstdose.jobs.snapshots import Cut
from firstdose.operators.joins import lookup
from firstdose.sources.store import publish
from firstdose.sources.workspace import is_broadcastable, materialize


def compute_restatements(
    states: CutStates, reports_df: DataFrame, current_cut: date
) -> DataFrame:
    """Compare the initiators for each report's ``cut_date`` and ``druggrp`` with those at ``current_cut``.

    - ``n_reported``: initiators at the reported cut; ``n_withdrawn``: those who are no longer initiators;
    - ``n_missed``: patients who started before the reported cut but were identified as initiators only later;
    - ``n_baseline_revised``: the initiation or baseline visit changed; ``n_prior_revised``: the prior drug changed;
    - ``n_stop_revised`` and ``n_switch_revised``: a reported stop or switch has changed or been removed;
    - ``n_stop_missed``: no stop was reported, but the data now shows one before the reported cut.

    Returns one row per drug and cut, omitting those with no reported or missed initiators. Reports with a null cut or
    drug, or a cut on or after ``current_cut``, are ignored. Raises ``FileNotFoundError`` if the history lacks a cut.
    """
    log_df = materialize(
        reports_df.select(col("cut_date").alias("reported_cut"), "druggrp")
        .dropna()
        .distinct()
    )
    # Dynamic partition pruning needs a filter on the other side of the join, so filter after materializing.
    log_df = log_df.where(col("reported_cut") < current_cut)
    _require_complete_history(states, log_df, current_cut)
    join_reports = partial(
        lookup,
        facts=log_df,
        key="druggrp",
        spread_by=col("id"),
        small=is_broadcastable(log_df),
    )
    states_df = (
        join_reports(states.read())
        .where("cut_date = reported_cut")
        .union(join_reports(states.read([current_cut])))
    )

    is_current = col("cut_date") == current_cut
    state = struct(*TRACKED_COLUMNS)
    initiators_df = states_df.groupBy("reported_cut", "druggrp", "id").agg(
        F.max(when(~is_current, state)).alias("reported"),
        F.max(when(is_current, state)).alias("current"),
    )
    in_scope_df = initiators_df.where(
        isnotnull("reported") | (col("current.init_date") < col("reported_cut"))
    )
    counts = (
        count_if(condition).alias(name)
        for name, condition in _restatement_conditions().items()
    )
    return in_scope_df.groupBy(col("reported_cut").alias("cut_date"), "druggrp").agg(
        *counts
    )


def run_restatements(reports_df: DataFrame, cut: Cut) -> DataFrame:
    """Compute restatements as of a cut from the ``run_history`` states, write them to its folder, and return them."""
    states = CutStates(
        reports_df.sparkSession, f"{history_folder(cut.root, cut.registry)}/states"
    )
    return publish(
        compute_restatements(states, reports_df, cut.cut_date),
        f"{cut.folder}/restatements",
    )


def _require_complete_history(
    states: CutStates, log_df: DataFrame, current_cut: date
) -> None:
    completed_cuts = states.cuts()
    missing = (
        log_df.where(~col("reported_cut").isin(completed_cuts)).first()
        if current_cut in completed_cuts
        else [current_cut]
    )
    if missing:
        raise FileNotFoundError(
            f"the history at {states.stored.path} lacks the cut {missing[0]}"
        )


def _restatement_conditions() -> dict[str, Column]:
    reported = col("reported")
    current = col("current")
    in_both_cuts = reported.isNotNull() & current.isNotNull()
    had_stop = reported["first_stop_date"].isNotNull()
    had_switch = reported["switch_start_date"].isNotNull()

    def is_revised(*names: str) -> Column:
        old, new = (
            struct(*(state[name].alias(name) for name in names))
            for state in (reported, current)
        )
        return in_both_cuts & ~old.eqNullSafe(new)

    return {
        "n_reported": reported.isNotNull(),
        "n_withdrawn": current.isNull(),
        "n_missed": reported.isNull(),
        "n_baseline_revised": is_revised("init_date", "base_visit"),
        "n_prior_revised": is_revised("base_prev_generic"),
        "n_stop_revised": had_stop & is_revised("first_stop_date", "stop_reason_1"),
        "n_switch_revised": had_switch & is_revised("switchname", "switch_start_date"),
        "n_stop_missed": in_both_cuts
        & ~had_stop
        & (current["first_stop_date"] < col("reported_cut")),
    }
