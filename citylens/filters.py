"""The dashboard filter set and the predicates it yields per table.

A filter set has up to four values: borough, period, class and status.  A
missing, empty or ``All`` value means no filter.  Each value applies only to
the table that has the column: borough to all three record tables (matched
case-insensitively on housing, whose boroughs are stored in upper case),
period to parking, class to housing and status to construction.  The same
predicate is applied ahead of every numerator and denominator of a panel.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.domains import ALL


def _value(v: str | None) -> str | None:
    if v is None or v == "" or v == ALL:
        return None
    return v


@dataclass(frozen=True)
class Filters:
    borough: str | None = None
    period: str | None = None
    cls: str | None = None
    status: str | None = None

    @classmethod
    def of(cls, value: Filters | Mapping[str, str | None] | None) -> Filters:
        """Build from a ``Filters``, a mapping with keys borough, period,
        class (or cls) and status, or ``None``.  Unknown keys are ignored."""
        if isinstance(value, Filters):
            return value
        if not value:
            return cls()
        return cls(
            borough=_value(value.get("borough")),
            period=_value(value.get("period")),
            cls=_value(value.get("class", value.get("cls"))),
            status=_value(value.get("status")),
        )

    def __post_init__(self) -> None:
        for name in ("borough", "period", "cls", "status"):
            object.__setattr__(self, name, _value(getattr(self, name)))

    # Predicates ---------------------------------------------------------
    def parking_predicate(self) -> Column | None:
        return _and(
            F.col("borough") == self.borough if self.borough else None,
            F.col("time_period") == self.period if self.period else None,
        )

    def housing_predicate(self) -> Column | None:
        return _and(
            F.upper(F.col("boro")) == self.borough.upper() if self.borough else None,
            F.col("class") == self.cls if self.cls else None,
        )

    def dob_predicate(self) -> Column | None:
        return _and(
            F.col("borough") == self.borough if self.borough else None,
            F.col("violation_status") == self.status if self.status else None,
        )

    # Filtered inputs ----------------------------------------------------
    def parking(self, df: DataFrame) -> DataFrame:
        return _where(df, self.parking_predicate())

    def housing(self, df: DataFrame) -> DataFrame:
        return _where(df, self.housing_predicate())

    def dob(self, df: DataFrame) -> DataFrame:
        return _where(df, self.dob_predicate())


NO_FILTERS = Filters()


def _and(*parts: Column | None) -> Column | None:
    out = None
    for p in parts:
        if p is not None:
            out = p if out is None else (out & p)
    return out


def _where(df: DataFrame, predicate: Column | None) -> DataFrame:
    return df if predicate is None else df.where(predicate)
