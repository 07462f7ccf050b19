"""Default study configuration: the drugs and dates used by the built-in queries.

Only the ``queries`` modules depend on these values; every job takes its settings as arguments.
"""

from __future__ import annotations

from datetime import date

from firstdose.protocol import (
    BIOLOGIC,
    JAK_INHIBITOR,
    PDE4_INHIBITOR,
    TYK2_INHIBITOR,
    FollowupWindow,
    Protocol,
)

STUDY_DRUG = "zelvoratinib"
STUDY_DRUG_B = "ondrevel"
COMPARATOR = "altrevomab"
COMPARATOR_FAMILY = ("altrevomab", "altrevomab-qxzt", "altrevomab-wvkp")
PUBLISHED_DRUGS = (
    "zelvoratinib",
    "altrevomab-qxzt",
    "cendrocept (copy 2)",
    "hurvéxomab",
    "no such drug",
)

CUT_DATE = date(2025, 1, 1)
CUT_DATE_B = date(2025, 1, 5)
PREVIOUS_CUT_DATE = date(2024, 12, 1)
FIRST_BACKFILL_CUT = date(2024, 10, 1)
FIRST_HISTORY_CUT = date(2022, 2, 1)
REPORTED_CUTS = (date(2023, 1, 1), date(2024, 1, 1), date(2024, 10, 1))
RUN_DATES = (date(2024, 11, 20), date(2024, 12, 3), date(2025, 1, 17))

# The first and last month of the uptake report.
FIRST_REPORT_MONTH = date(2016, 1, 1)
LAST_REPORT_MONTH = date(2024, 12, 1)

# Entry-date boundaries used to split a table into batches when replaying it as a stream.
DELIVERY_DATES = (date(2021, 1, 1), date(2024, 10, 1))

# Follow-up windows for sensitivity analyses; adjacent windows overlap.
WIDE_WINDOWS = (
    FollowupWindow(6, 60, 330, 183),
    FollowupWindow(12, 210, 510, 365),
    FollowupWindow(18, 390, 690, 548),
    FollowupWindow(24, 570, 880, 730),
)

# A custom study protocol and the first data cut it applies to.
STRICT_PROTOCOL = Protocol(
    cutoff_days=90,
    categories=(BIOLOGIC, PDE4_INHIBITOR, JAK_INHIBITOR, TYK2_INHIBITOR),
    windows=(
        FollowupWindow(6, 120, 240, 180),
        FollowupWindow(12, 300, 420, 360),
        FollowupWindow(18, 480, 600, 540),
        FollowupWindow(24, 660, 780, 720),
    ),
)
FIRST_STRICT_CUT = date(2024, 11, 1)
