"""The five steps in one plan, for one drug or for all drugs at once.

Every rule is evaluated on one row per initiator: exposures are aggregated to initiations, stops and starts, and
visits to one calendar per patient. Reports read those rows directly. Only the visit-level table joins back
to the visits. The as-of lookups and the calendar join are salted for patients with very many drugs, and
the visit join for patients with a large fan-out (drugs times visits).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Flag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    struct,
    transform,
    zip_with,
)

from firstdose.functions.calendars import evaluate_once
from firstdose.functions.labels import Labels, with_labels
from firstdose.functions.names import (
    Drugs,
    to_drug_list,
    is_one_of,
    cohort_view_name,
    quoted,
)
from firstdose.layout import VISIT_KEY, Layout
from firstdose.operators.baseline import (
    BASELINE_COLUMNS,
    first_initiation,
    is_initiation,
    with_base_visit,
)
from firstdose.operators.followup import (
    choose_followups,
    chosen_row,
    followup_group,
    window_array,
)
from firstdose.operators.joins import (
    find_hot_keys_by_load,
    salted_join,
    bloom_filter_rows,
)
from firstdose.operators.measures import with_baseline_values
from firstdose.operators.prior import PRIOR_COLUMNS, prior_labels, with_prior_therapy
from firstdose.operators.stops import (
    STOP_ROLES,
    first_stop,
    stop_columns,
    stop_labels,
    with_stop_visit,
)
from firstdose.operators.switches import switch_columns, with_switch, with_switch_visit
from firstdose.operators.visits import (
    DRUGS_PER_SALT_BUCKET,
    detailed_calendars,
    distinct_visits,
    patients_with_many_drugs,
    visit_calendars,
)
from firstdose.protocol import DEFAULT_CUTOFF_DAYS, FollowupWindow, Protocol

ROW_KEY = ("id", "druggrp", "visitdate", "indexn", "index_total")


class Step(Flag):
    """The steps to apply after the baseline. Switch and follow-up depend on the stop, so they include it."""

    BASELINE = 0
    PRIOR = auto()
    STOP = auto()
    _SWITCH = auto()
    _FOLLOWUP = auto()
    SWITCH = STOP | _SWITCH
    FOLLOWUP = STOP | _FOLLOWUP
    ALL = PRIOR | SWITCH | FOLLOWUP


@dataclass(frozen=True)
class Cohort:
    """Drug initiators in a registry's visits and exposures. Each patient-drug pair is evaluated independently.

    If ``drugs`` is set, a Bloom filter drops most non-initiators' visits at read time. Set ``narrowed`` if the
    inputs already contain only initiators. ``skewed=False`` assumes there are no hot keys and disables salting.
    """

    visits: DataFrame
    exposures: DataFrame
    drugs: Drugs = None
    protocol: Protocol = Protocol()
    layout: Layout = Layout()
    narrowed: bool = False
    skewed: bool = True

    def visit_records(
        self, extra_columns: Sequence[str] = (), *, ordered: bool = True
    ) -> DataFrame:
        """Return visit records with columns aliased to role names, plus ``extra_columns``. May include non-initiators.

        With ``ordered=False``, the ``row_no`` tie-breaker is included only if the input already has it.
        """
        order_columns = (
            ["row_no"] if ordered or self.layout.row_no in self.visits.columns else []
        )
        return self._sieved(
            self.layout.select(
                self.visits, *VISIT_KEY, *order_columns, carry=extra_columns
            )
        )

    def drug_records(self, *roles: str) -> DataFrame:
        """Return exposures to the cohort's drugs: ``id``, ``druggrp``, initiation flag, start date and ``roles``."""
        records = self.layout.select(
            self.exposures,
            "id",
            "generic_key",
            "init_generic",
            "generic_start_date",
            *roles,
        )
        valid_records = records.withColumnRenamed("generic_key", "druggrp").where(
            "id IS NOT NULL AND druggrp IS NOT NULL"
        )
        return valid_records.where(is_one_of(col("druggrp"), self.drugs))

    def calendars(self) -> DataFrame:
        """Return each initiator's ``calendar`` of visit days. May include non-initiators."""
        return visit_calendars(
            self._sieved(self.layout.select(self.visits, "id", "visitdate"))
        )

    def with_calendars(
        self,
        patient_drugs: DataFrame,
        how: str = "inner",
        *,
        same_day_rows: bool = False,
    ) -> DataFrame:
        """Join rows keyed by patient and ``druggrp`` to the patient's ``calendars`` or ``detailed_calendars``."""
        calendars = (
            detailed_calendars(distinct_visits(self.visit_records()))
            if same_day_rows
            else self.calendars()
        )
        hot_keys = self._patients_with_many_drugs()
        if hot_keys is None:
            return patient_drugs.join(
                calendars if self.skewed else calendars.hint("merge"), "id", how
            )
        return salted_join(
            patient_drugs, calendars, "id", hot_keys, col("druggrp"), how
        )

    def initiations(self, steps: Step = Step.BASELINE) -> DataFrame:
        """Return one row per patient and initiated drug from the exposures alone, with or without a baseline.

        Besides ``id``, ``druggrp`` and ``init_date``, the steps add the prior therapy columns and the
        ``stop`` and ``switch`` structs, whether or not those events have a reporting visit.
        """
        if Step.STOP in steps:
            records = self.drug_records(*STOP_ROLES).where(
                is_initiation() | isnotnull("generic_stop_date")
            )
            aggregates = [
                first_initiation().alias("init_date"),
                first_stop().alias("stop"),
            ]
        else:
            records = self.drug_records().where(is_initiation())
            aggregates = [first_initiation().alias("init_date")]
        result = (
            records.groupBy("id", "druggrp")
            .agg(*aggregates)
            .where("init_date IS NOT NULL")
        )
        if Step.SWITCH in steps or Step.PRIOR in steps:
            lookup_args = (
                self.exposures,
                self.protocol.categories,
                self.layout,
                self._patients_with_many_drugs(),
            )
            result = (
                with_switch(result, "stop.generic_stop_date", *lookup_args)
                if Step.SWITCH in steps
                else result
            )
            result = (
                with_prior_therapy(result, *lookup_args)
                if Step.PRIOR in steps
                else result
            )
        return result

    def initiators(
        self, steps: Step = Step.ALL, *, same_day_rows: bool = False
    ) -> DataFrame:
        """Return one row per initiation that has a baseline, enriched with visit-derived columns.

        Extends ``initiations`` with ``base_visit``, ``last_visit`` and the ``calendar`` of visit days in that
        inclusive range. The steps add ``stop_visit``, ``switch_visit``, the values reported from those visits
        onward, and ``followups`` (see ``with_followups``).

        ``same_day_rows`` also distinguishes visits on the same day, at the cost of two more aggregations. It adds
        ``day_rows`` (see ``detailed_calendars``) and ``followup_rows``, the ``row_no`` selected for each window.
        """
        initiations = self.with_calendars(
            self.initiations(steps), same_day_rows=same_day_rows
        )
        return self.revealed(initiations, steps, same_day_rows=same_day_rows)

    def revealed(
        self, initiations: DataFrame, steps: Step, *, same_day_rows: bool = False
    ) -> DataFrame:
        """Compute ``initiators`` from ``initiations`` that are already joined to their ``calendar``."""
        initiators = self._anchored(initiations)
        if Step.STOP in steps:
            initiators = with_stop_visit(initiators)
        if Step.SWITCH in steps:
            initiators = with_switch_visit(initiators)
        if Step.FOLLOWUP in steps:
            initiators = with_followups(initiators, self.protocol.windows)
            if same_day_rows:
                followup_rows = transform(
                    "followups",
                    lambda visit: chosen_row(
                        visit, col("day_rows")[visit["visitdate"]]
                    ),
                )
                initiators = initiators.withColumn("followup_rows", followup_rows)
        return initiators

    def table(
        self,
        steps: Step = Step.ALL,
        *,
        measures: Sequence[str] = (),
        row_numbers: bool = False,
    ) -> DataFrame:
        """The initiator table: one row per initiator and distinct visit from the baseline on, with labels.

        ``measures`` names columns of the visits to add, at each visit and, prefixed ``base_``, at baseline.
        ``row_numbers`` adds each visit's ``row_no``, which steps that are applied separately need for ties.
        """
        needs_row_no = Step.FOLLOWUP in steps or measures or row_numbers
        if (
            needs_row_no
            and (numbered_visits := self.layout.numbered(self.visits))
            is not self.visits
        ):
            return replace(self, visits=numbered_visits).table(
                steps, measures=measures, row_numbers=row_numbers
            )
        initiators = self.initiators(steps, same_day_rows=Step.FOLLOWUP in steps)
        if measures:
            initiators = with_baseline_values(
                initiators, self.visit_records(measures), measures
            )
        projection: dict[str, Column | str] = {name: name for name in BASELINE_COLUMNS}
        labels: dict[str, Labels] = {}
        if Step.PRIOR in steps:
            projection |= {name: name for name in PRIOR_COLUMNS}
            labels |= prior_labels(self.exposures, self.layout)
        if Step.STOP in steps:
            projection |= stop_columns("visitdate")
            labels |= stop_labels(self.exposures, self.layout)
        if Step.SWITCH in steps:
            projection |= switch_columns("visitdate")
        if Step.FOLLOWUP in steps:
            projection["fu_days"] = datediff("visitdate", "init_date")
            projection["fu_grp"] = followup_group(
                col("followup_rows"), col("row_no"), self.protocol.windows
            )
        projection |= {
            prefix + name: quoted(prefix + name)
            for prefix in ("", "base_")
            for name in measures
        }
        if row_numbers:
            projection["row_no"] = "row_no"
        return with_labels(
            self.visits_of(initiators, measures)
            .select(*projection.values())
            .toDF(*projection),
            labels,
        )

    def visits_of(
        self, initiators: DataFrame, extra_columns: Sequence[str]
    ) -> DataFrame:
        """Join each initiator to the patient's distinct visits from ``base_visit`` onward, with ``extra_columns``."""
        visits = distinct_visits(
            self.visit_records(extra_columns, ordered=bool(extra_columns)),
            extra_columns,
        )
        salt_source = (
            col("row_no") if "row_no" in visits.columns else struct(*VISIT_KEY)
        )
        return self.paired(visits, initiators, salt_source).where(
            "visitdate >= base_visit"
        )

    def paired(
        self, visits: DataFrame, initiators: DataFrame, spread_by: Column
    ) -> DataFrame:
        """Join visit-level or day-level rows to ``initiators`` on patient ID, salting hot keys by ``spread_by``."""
        if not self.skewed:
            return visits.join(initiators.hint("merge"), "id")
        deduplicated = distinct_visits(self.visit_records(ordered=False))
        # Count a column that the other consumers also need, so they all reuse one scan and shuffle of the visits.
        loads = deduplicated.groupBy("id").agg(
            count("row_no" if "row_no" in deduplicated.columns else "*").alias("load")
        )
        drug_hot_keys = self._patients_with_many_drugs()
        if drug_hot_keys is not None:
            loads = loads.join(broadcast(drug_hot_keys), "id", "left")
            loads = loads.selectExpr("id", "load * coalesce(_slices, 1) AS load")
        return salted_join(
            visits,
            initiators,
            "id",
            find_hot_keys_by_load(loads, "id", col("load")),
            spread_by,
        )

    def _patients_with_many_drugs(self) -> DataFrame | None:
        """Return the hot keys by drug count, or None if the cohort is not skewed or has too few drugs to have any."""
        if not self.skewed or (
            self.drugs is not None
            and len(to_drug_list(self.drugs)) <= DRUGS_PER_SALT_BUCKET
        ):
            return None
        return patients_with_many_drugs(self.drug_records(), "druggrp")

    def _sieved(self, visits: DataFrame) -> DataFrame:
        if self.drugs is None or self.narrowed:
            return visits
        return bloom_filter_rows(visits, self.drug_records().where(is_initiation()))

    def _anchored(self, initiations: DataFrame) -> DataFrame:
        with_baseline = with_base_visit(initiations, self.protocol.cutoff_days).where(
            "base_visit IS NOT NULL"
        )
        dates_from_baseline = F.filter("calendar", lambda day: day >= col("base_visit"))
        return with_baseline.withColumns(
            {"calendar": dates_from_baseline, "last_visit": array_max("calendar")}
        )


def with_followups(
    initiators: DataFrame,
    windows: Sequence[FollowupWindow],
    output_col: str = "followups",
) -> DataFrame:
    """Add an array with one struct per window: the window's fields, the selected ``visitdate`` and ``after_stop``.

    The last two are null if the window contains no visit.
    """
    init_date = col("init_date")
    fu_days = transform("calendar", lambda day: datediff(day, init_date))
    with_offsets = initiators.withColumns(
        {"_fu_days": fu_days, "_stop_day": datediff("first_stop_date", init_date)}
    )

    def build_followup(window: Column, selection: Column) -> Column:
        with_date = window.withField(
            "visitdate", date_add(init_date, selection["fu_days"])
        )
        return with_date.withField("after_stop", selection["after_stop"])

    selections = choose_followups(col("_fu_days"), col("_stop_day"), windows)
    followups = zip_with(window_array(windows), selections, build_followup)
    return with_offsets.withColumn(output_col, evaluate_once(followups)).drop(
        "_fu_days", "_stop_day"
    )


def baseline_visits(
    visits: DataFrame,
    exposures: DataFrame,
    drug: str,
    *,
    cutoff_days: int = DEFAULT_CUTOFF_DAYS,
    layout: Layout = Layout(),
    publish: bool = False,
) -> DataFrame:
    """Run step 1 alone: return the distinct visits of a drug's initiators from their baseline visit onward.

    The result uses role names as column names, and keeps each visit's existing or derived ``row_no`` for later
    steps. ``publish`` also registers the cohort as the temporary view ``<drug>_base_visit``.
    """
    visits = layout.numbered(visits)
    cohort = Cohort(visits, exposures, drug, Protocol(cutoff_days=cutoff_days), layout)
    result = cohort.table(Step.BASELINE, row_numbers=layout.row_no in visits.columns)
    if publish:
        result.drop("row_no").createOrReplaceTempView(cohort_view_name(drug))
    return result
