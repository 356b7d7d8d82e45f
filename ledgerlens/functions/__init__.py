"""Column expressions shared by the operators; all built-in Spark functions."""

from ledgerlens.functions.expressions import (
    exact_share,
    hashed_uniform,
    hashed_uniform_bits,
    instant,
    nan_to_null,
    round_half_even,
    safe_ratio,
    whole_days_between,
    zero_if_null,
)

__all__ = [
    "exact_share",
    "hashed_uniform",
    "hashed_uniform_bits",
    "instant",
    "nan_to_null",
    "round_half_even",
    "safe_ratio",
    "whole_days_between",
    "zero_if_null",
]
