"""A second reading of cells that strict typing leaves NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.parsing import WS, hms_to_seconds, percent_to_double, to_int
from tallyline.operators.detail import COUNT_COLUMNS, DETAIL_KPI_COLUMNS, DURATION_COLUMNS, PERCENT_COLUMNS, add_kpis, typed_cells
from tallyline.sources.tables import ORIGIN_COLUMNS

# A count whose thousands are set off by commas throughout.
THOUSANDS = rf"\A{WS}*[+-]?[0-9]{{1,3}}(?:,[0-9]{{3}})++(?:\.[0-9]*)?{WS}*\z"
MOST_CALLS = 2**31 - 1


def plain_digits(text: Column) -> Column:
    """Full-width digits as ASCII ones."""
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def second_count(cell: str) -> Column:
    """``1,234`` is read as 1234, but ``12,34`` isn't."""
    text = plain_digits(F.col(cell))
    return to_int(F.when(text.rlike(THOUSANDS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text))


def second_duration(cell: str) -> Column:
    """Two parts are minutes and seconds."""
    text = plain_digits(F.col(cell))
    return hms_to_seconds(F.when(F.size(F.split(text, ":")) == 2, F.concat(F.lit("0:"), text)).otherwise(text))


def second_percent(cell: str) -> Column:
    """A single comma is the decimal point."""
    text = plain_digits(F.col(cell))
    return percent_to_double(F.when(F.size(F.split(text, ",")) == 2, F.replace(text, F.lit(","), F.lit("."))).otherwise(text))


def repaired_detail(raw: DataFrame) -> DataFrame:
    """The typed detail with as many NULL figures filled as the record allows, and the names of the cells filled.

    Cells that can't be read are read again with odd number formats allowed for. Then, if only one of
    incoming, answered and abandoned calls is missing, the other two supply it, unless that
    gives a negative or too large number. Rates, times and the wait band follow from the
    repaired figures; figures that could be read in the first place never change.
    """
    readers = [(COUNT_COLUMNS, second_count), (DURATION_COLUMNS, second_duration), (PERCENT_COLUMNS, second_percent)]
    figures = {cell: figure for names, _ in readers for cell, figure in names.items()}
    strict = typed_cells(raw, (*ORIGIN_COLUMNS, *figures))
    again = {figure: F.coalesce(F.col(figure), read(cell)) for names, read in readers for cell, figure in names.items()}
    # Of the cells only the names of those that were unreadable are needed from here on. Listing them in this step also has Spark
    # generate many short methods for it, not one for all steps that is too long for the JVM to compile.
    unread = F.array_compact(F.array(*(F.when(F.col(figures[cell]).isNull(), F.lit(cell)) for cell in sorted(figures))))
    read = strict.select(*ORIGIN_COLUMNS, *(figure.alias(name) for name, figure in again.items()), unread.alias("unread"))

    incoming, answered, abandoned = (F.col(c).cast("long") for c in ("incoming", "answered", "abandoned"))
    others = {"incoming": answered + abandoned, "answered": incoming - abandoned, "abandoned": incoming - answered}
    filled = read.withColumns(
        {name: F.coalesce(name, F.when(rest.between(0, MOST_CALLS), rest).cast("int")) for name, rest in others.items()}
    )
    repaired = [F.when(F.array_contains("unread", cell) & F.col(figures[cell]).isNotNull(), F.lit(cell)) for cell in sorted(figures)]
    named = filled.withColumn("repaired_columns", F.array_compact(F.array(*repaired)))
    return add_kpis(named).select(*ORIGIN_COLUMNS, *DETAIL_KPI_COLUMNS, "repaired_columns")
