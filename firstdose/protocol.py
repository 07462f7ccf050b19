"""Study parameters used by the cohort steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

# Drug class codes shared by the registries.
CONVENTIONAL = 100
BIOLOGIC = 250
PDE4_INHIBITOR = 380
JAK_INHIBITOR = 390
TYK2_INHIBITOR = 395
OTHER_DRUG = 999

DEFAULT_CUTOFF_DAYS = 183
DEFAULT_CATEGORIES = (BIOLOGIC, JAK_INHIBITOR)


@dataclass(frozen=True)
class FollowupWindow:
    """A labelled follow-up window with inclusive bounds and a target day, in days since initiation."""

    fu_grp: int
    first_day: int
    last_day: int
    target_day: int

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"window {self.fu_grp} ends on day {self.last_day}, before its first day {self.first_day}"
            )


DEFAULT_WINDOWS = (
    FollowupWindow(6, 91, 274, 183),
    FollowupWindow(12, 275, 457, 365),
    FollowupWindow(18, 458, 638, 548),
    FollowupWindow(24, 639, 819, 730),
)

# The monthly jobs assign day 274 to the 12-month window instead of the 6-month window.
MONTHLY_WINDOWS = (
    FollowupWindow(6, 91, 273, 183),
    FollowupWindow(12, 274, 457, 365),
    FollowupWindow(18, 458, 638, 548),
    FollowupWindow(24, 639, 819, 730),
)


def check_windows(windows: Sequence[FollowupWindow]) -> None:
    """Raise ``ValueError`` if ``windows`` is empty or contains duplicate labels."""
    labels = [window.fu_grp for window in windows]
    if not labels or len(set(labels)) < len(labels):
        raise ValueError(
            f"follow-up windows need distinct labels and at least one of them, got {labels}"
        )


def windows_overlap(windows: Sequence[FollowupWindow]) -> bool:
    """Return whether any two windows overlap, in which case both may select the same visit."""
    sorted_windows = sorted(windows, key=lambda window: window.first_day)
    return any(
        later.first_day <= earlier.last_day
        for earlier, later in pairwise(sorted_windows)
    )


@dataclass(frozen=True)
class Protocol:
    """Study parameters specified before a cohort is built.

    Attributes:
        cutoff_days: the baseline visit lookback period, in days before initiation.
        categories: the drug classes that count as prior therapy or as a switch.
        windows: the follow-up windows.
    """

    cutoff_days: int = DEFAULT_CUTOFF_DAYS
    categories: Sequence[int] = DEFAULT_CATEGORIES
    windows: Sequence[FollowupWindow] = DEFAULT_WINDOWS

    def __post_init__(self) -> None:
        check_windows(self.windows)

    def as_record(self) -> dict:
        """Serialize the protocol to a JSON-compatible dict, to be stored alongside its output."""
        windows = [list(astuple(window)) for window in self.windows]
        return {
            "cutoff_days": self.cutoff_days,
            "categories": sorted(set(self.categories)),
            "windows": windows,
        }

    @classmethod
    def from_record(cls, record: dict) -> Protocol:
        """Deserialize a protocol from a dict produced by ``as_record``."""
        windows = tuple(FollowupWindow(*window) for window in record["windows"])
        return cls(record["cutoff_days"], tuple(record["categories"]), windows)
