"""Business parameters shared by the jobs.

Everything here is a default that callers can override; operators take these
values as arguments rather than reading them from module globals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Absence measures that get a model of their own, and the derived total.
FORECAST_MEASURES = ("no_shows", "early_leaves", "suspensions")
TOTAL_MEASURE = "employee_absences"
SERIES_MEASURES = FORECAST_MEASURES + (TOTAL_MEASURE,)

# Raw count columns of the roster extract, in output order.
COUNT_COLUMNS = ("no_shows", "vacations", "early_leaves", "trainings", "suspensions")

# Leave columns present in the roster extract that the loaders drop.
DROPPED_LEAVE_COLUMNS = (
    "unpaid_leave",
    "paid_leave",
    "benefit_return",
    "leave_total",
    "social_leave",
    "company_hold",
)

SERIES_KEYS = ("area", "shift", "role")


@dataclass(frozen=True)
class Segment:
    """The staffing segment whose standby pool is being sized."""

    state: str = "QX"
    city: str = "NOVA ÁRVORE"
    role: str = "GUARD"
    shift: str = "DAY"


@dataclass(frozen=True)
class Calendar:
    """Training span, forecast cutoff and holdout span."""

    train_start: dt.date = dt.date(2020, 1, 1)
    cutoff: dt.date = dt.date(2021, 12, 31)
    holdout_end: dt.date = dt.date(2022, 3, 31)
    horizon: int = 7

    @property
    def holdout_start(self) -> dt.date:
        return self.cutoff + dt.timedelta(days=1)


DEFAULT_SEGMENT = Segment()
DEFAULT_CALENDAR = Calendar()
