"""Build treatment-initiation cohorts from registry visits and drug records with Spark."""

from firstdose.functions.labels import Labels, codebook_of, with_labels
from firstdose.layout import Layout, SchemaError
from firstdose.operators.compare import Comparison
from firstdose.operators.followup import add_followup_visits
from firstdose.operators.guards import CardinalityError, UniqueKey
from firstdose.operators.prior import add_prior_therapy
from firstdose.operators.stops import add_first_stop
from firstdose.operators.switches import add_first_switch
from firstdose.plans.cohort import Cohort, Step, baseline_visits
from firstdose.plans.registries import REGISTRY_A, REGISTRY_B
from firstdose.protocol import (
    DEFAULT_WINDOWS,
    MONTHLY_WINDOWS,
    FollowupWindow,
    Protocol,
)
from firstdose.sources.ordinals import with_row_numbers
from firstdose.sources.stata import StataError, read_stata, write_stata
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import Tables

__all__ = [
    "DEFAULT_WINDOWS",
    "MONTHLY_WINDOWS",
    "REGISTRY_A",
    "REGISTRY_B",
    "CardinalityError",
    "Cohort",
    "Comparison",
    "FollowupWindow",
    "Labels",
    "Layout",
    "Protocol",
    "SchemaError",
    "StataError",
    "Step",
    "StoredTable",
    "Tables",
    "UniqueKey",
    "add_first_stop",
    "add_first_switch",
    "add_followup_visits",
    "add_prior_therapy",
    "baseline_visits",
    "codebook_of",
    "read_stata",
    "with_labels",
    "with_row_numbers",
    "write_stata",
]
