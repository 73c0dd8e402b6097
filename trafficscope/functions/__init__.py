"""Scalar column functions shared by the operators."""

from trafficscope.functions.draws import draw_key, unit_step
from trafficscope.functions.numeric import (
    DECIMAL_TEXT, is_decimal_text, is_finite, is_whole, strip_line_end, strip_white,
)
from trafficscope.functions.vector import all_finite, euclidean_distance, squared_distance

__all__ = [
    "DECIMAL_TEXT", "all_finite", "draw_key", "euclidean_distance", "is_decimal_text",
    "is_finite", "is_whole", "squared_distance", "strip_line_end", "strip_white", "unit_step",
]
