"""Raking weights that make the initiators with a follow-up visit representative of their drug's full cohort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_add, least, lit, when

from firstdose.functions.calendars import has_date_between
from firstdose.operators.joins import null_safe_join
from firstdose.plans.cohort import Cohort, Step
from firstdose.plans.measures import with_covariates
from firstdose.protocol import FollowupWindow
from firstdose.sources.workspace import broadcast_if_small, materialize

_MARGINS = ("sex", "age_band", "prior_band")


def completer_weights(
    cohort: Cohort, window: FollowupWindow, n_iterations: int = 20
) -> DataFrame:
    """Return a weight for each initiator with a visit in ``window``, raked to the cohort's sex, age and prior drugs.

    All patients in the same cell of the three margins get the same weight. Raking therefore iterates over a few
    dozen cell counts per drug, and patient rows are read only to compute those counts and join the weights back.
    """

    def rake(cells: pd.DataFrame) -> pd.DataFrame:
        margin_codes = [
            pd.factorize(cells[margin], use_na_sentinel=False)[0] for margin in _MARGINS
        ]
        n_cohort = cells["n_cohort"].to_numpy()
        n_seen = cells["n_seen"].to_numpy()
        weight = np.ones(len(cells))
        for codes in margin_codes * n_iterations:
            target = np.bincount(codes, n_cohort)
            current = np.bincount(codes, weight * n_seen)
            weight *= np.divide(
                target, current, out=np.ones(len(target)), where=current > 0
            )[codes]
        return cells.assign(weight=weight).drop(columns=["n_cohort", "n_seen"])

    start, end = (
        date_add("init_date", day) for day in (window.first_day, window.last_day)
    )
    initiators = cohort.initiators(Step.BASELINE).select(
        "id",
        "druggrp",
        "init_date",
        "base_visit",
        has_date_between(col("calendar"), start, end).alias("seen"),
    )
    age = col("age")
    cell_key = ["druggrp", *_MARGINS]
    bands = {
        "age_band": when(age < 50, "under 50")
        .when(age < 65, "50 to 64")
        .when(age >= 65, "65 and over"),
        "prior_band": least("n_prior_drugs", lit(2)),
    }
    members = materialize(
        with_covariates(initiators, cohort)
        .withColumns(bands)
        .select("id", "seen", *cell_key)
    )
    counts = members.groupBy(*cell_key).agg(
        count("*").alias("n_cohort"), count_if("seen").alias("n_seen")
    )
    weights = counts.groupBy("druggrp").applyInPandas(
        rake, members.select(*cell_key).schema.toDDL() + ", weight double"
    )
    weighted = null_safe_join(
        members.where("seen"), broadcast_if_small(materialize(weights)), cell_key
    )
    return weighted.select("id", "druggrp", "weight")
