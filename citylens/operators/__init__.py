"""Table-agnostic DataFrame operators that the report panels are built from."""

from citylens.operators.core import (
    axis_frame,
    dense_rows,
    histogram_stats,
    pearson,
    with_share,
)

__all__ = ["axis_frame", "dense_rows", "histogram_stats", "pearson", "with_share"]
