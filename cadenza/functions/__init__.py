"""Column expressions shared by the operators; all are built-in Spark expressions."""

from cadenza.functions.columns import (
    format_line,
    name_length,
    nan_to_null,
    pearson,
)

__all__ = ["format_line", "name_length", "nan_to_null", "pearson"]
