"""Column expressions shared by the operators."""

from marginscope.functions.expressions import (
    keep_or_title_case,
    pct,
    ratio,
    round2,
    title_case,
    whole_months,
)

__all__ = ["keep_or_title_case", "pct", "ratio", "round2", "title_case", "whole_months"]
