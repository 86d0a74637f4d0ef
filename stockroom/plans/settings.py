"""Build parameters of the warehouse. Jobs never read the clock."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class BuildSettings:
    """Dates and thresholds the models are computed with.

    as_of           the business date the build describes (ledger end, activity cut).
    calendar_start  first day of the calendar; fact dates outside it are NULL.
    calendar_end    last day fact dates may take; defaults to ``as_of``.
    value_since     customer value counts Complete items created on or after it.
    active_days     a customer is active if they ordered in the last N days.
    margin          an order is profitable if net revenue exceeds margin x cost.
    low_stock       opening stock below this is low.
    lookback_days   incremental refreshes recompute this many days before the last one.
    """

    as_of: dt.date = dt.date(2026, 6, 30)
    calendar_start: dt.date = dt.date(2018, 1, 1)
    calendar_end: dt.date | None = None
    value_since: dt.date = dt.date(2026, 1, 1)
    active_days: int = 90
    margin: Decimal = Decimal("1.2")
    low_stock: int = 5
    lookback_days: int = 3

    @property
    def fact_calendar_end(self) -> dt.date:
        return self.calendar_end or self.as_of

    @property
    def active_since(self) -> dt.datetime:
        day = self.as_of - dt.timedelta(days=self.active_days)
        return dt.datetime(day.year, day.month, day.day)

    def with_as_of(self, as_of: dt.date) -> "BuildSettings":
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = BuildSettings()
