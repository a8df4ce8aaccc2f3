"""Column-to-Column helpers: text parsing, exact rounding and display formatting."""

from tallyline.functions.formatting import fixed_text, thousands_text
from tallyline.functions.parsing import hms_to_seconds, percent_to_double, to_int
from tallyline.functions.rounding import mean_half_up, ratio_half_up, round_to

__all__ = [
    "to_int",
    "hms_to_seconds",
    "percent_to_double",
    "round_to",
    "ratio_half_up",
    "mean_half_up",
    "thousands_text",
    "fixed_text",
]
