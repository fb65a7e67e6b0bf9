"""Evaluation periods: a feature window, the label day after it, and run settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Hour 0 of the behaviour log; hour indexes count whole hours from here.
LOG_ORIGIN = dt.datetime(2014, 11, 18, 0, 0)


@dataclass(frozen=True)
class Period:
    """A half-open feature window ``[begin, end)`` aligned to whole hours.

    The label day starts at ``end``.  ``top_k`` is how many candidates are
    recommended and ``neg_per_pos`` the negatives kept per positive when the
    training sample is drawn.
    """

    name: str
    begin: dt.datetime
    end: dt.datetime
    label_day: dt.date | None
    excluded_day: dt.date | None
    top_k: int = 500
    neg_per_pos: int = 15

    def __post_init__(self):
        for value in (self.begin, self.end):
            if value.minute or value.second or value.microsecond:
                raise ValueError(f"period bounds must be whole hours: {value}")
        if self.end <= self.begin:
            raise ValueError("period end must be after its begin")

    @property
    def hours(self) -> int:
        """Window length in hours; ages run from 1 to this value."""
        return int((self.end - self.begin).total_seconds() // 3600)

    @property
    def excluded_days(self) -> tuple[dt.date, ...]:
        return (self.excluded_day,) if self.excluded_day else ()


def periods_from_table(periods: DataFrame) -> dict[str, Period]:
    """Read the small, fixed periods table into ``Period`` settings.

    The table holds one row per period (three in practice), so it is a
    parameter table and is read on the driver.
    """
    rows = periods.select(
        "period", "begin_ts", "end_ts", "label_day", "excluded_day", "top_k",
        "neg_per_pos").collect()
    return {
        r["period"]: Period(r["period"], r["begin_ts"], r["end_ts"], r["label_day"],
                            r["excluded_day"], int(r["top_k"]), int(r["neg_per_pos"]))
        for r in rows
    }
