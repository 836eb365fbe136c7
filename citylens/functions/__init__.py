"""Column expressions shared by the jobs: exact rounding, key normalisation, labels."""

from citylens.functions.columns import (
    all_digits,
    exact_mean,
    half_even_ratio,
    half_up_ratio,
    label,
    mean_half_up,
    normalise,
    percent_half_even,
    percent_half_up,
    title_case,
    to_cents,
    utc_date,
    utc_hour,
)

__all__ = [
    "all_digits",
    "exact_mean",
    "half_even_ratio",
    "half_up_ratio",
    "label",
    "mean_half_up",
    "normalise",
    "percent_half_even",
    "percent_half_up",
    "title_case",
    "to_cents",
    "utc_date",
    "utc_hour",
]
