"""Display text for report cards and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def thousands_text(x: Column) -> Column:
    """Whole number with ',' thousands separators; NULL shows an em dash."""
    return F.coalesce(F.format_number(x.cast("long"), 0), F.lit(EM_DASH))


def fixed_text(x: Column, digits: int, suffix: str = "") -> Column:
    """Already rounded value with exactly ``digits`` decimals and no grouping; NULL shows an em dash.

    The value is cast to a decimal of that scale, so no second rounding takes place.
    """
    text = x.try_cast(f"decimal(38,{digits})").cast("string")
    return F.coalesce(F.concat(text, F.lit(suffix)), F.lit(EM_DASH))
