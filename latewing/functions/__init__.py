"""Column expressions shared by the operators."""

from latewing.functions.columns import (
    clock_time_valid,
    hash_draw,
    is_negative,
    is_positive,
    level_text,
    ratio,
    time_block,
    whole_number,
)

__all__ = [
    "clock_time_valid",
    "hash_draw",
    "is_negative",
    "is_positive",
    "level_text",
    "ratio",
    "time_block",
    "whole_number",
]
