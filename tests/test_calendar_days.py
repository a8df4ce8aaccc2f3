"""Calendar days, repaired figures and the patience curve on small records made up for these tests."""

from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest

from rows import RAW_SCHEMA, raw_rows
from tallyline.operators import calendar_days, findings
from tallyline.operators.detail import build_detail
from tallyline.operators.repair import repaired_detail


def periods(spark, **files):
    return spark.createDataFrame([(f"{name}.csv", day) for name, day in files.items()], "export_file string, day_one date")


def test_the_export_received_last_counts(spark):
    row = lambda day, lost, **more: raw_rows(spark, [(day, 100, 90, lost, 1, 2, 400, None)], **more)
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    old = row(1, 5, export_file="a.csv", received_at=early).union(row(2, 20, export_file="a.csv", received_at=early))
    new = row(1, 30, export_file="b.csv", received_at=late).union(row(1, 30, export_file="b.csv", received_at=late))
    unclear = row(5, 30, export_file="b.csv", received_at=late).union(row(5, 31, export_file="b.csv", received_at=late))
    lost = row(9, 50, export_file="unlisted.csv").union(row(9, 50, export_file="undated.csv")).union(row(-800000, 50, export_file="b.csv"))
    raw = old.union(new).union(unclear).union(lost)
    known = periods(spark, a=date(2024, 12, 30), b=date(2024, 12, 31), undated=None)
    series = calendar_days.queue_day_series(raw, known)
    got = [(r.day, r.export_file, r.exports, r.lines, r.abandoned, r.abandon_rate_pct) for r in series.orderBy("day").collect()]
    # The second day of a is the first of b.
    assert got == [
        (date(2024, 12, 30), "a.csv", 1, 1, 5, 5.0),
        (date(2024, 12, 31), "b.csv", 2, 1, 30, 30.0),
        (date(2025, 1, 4), "b.csv", 1, 2, None, None),
    ]
    again = calendar_days.queue_day_series(raw.union(raw), known)
    assert sorted(again.collect()) == sorted(series.collect())
    assert calendar_days.queue_day_series(raw.limit(0), known).count() == 0


def test_episodes_end_at_gaps_and_better_days(spark):
    rates = {1: 10, 2: 50, 3: 9, 4: 10, 6: 11, 7: None, 8: 12}
    raw = raw_rows(spark, [(d, 100, 1, lost, 1, 2, 300 + d % 2, None) for d, lost in rates.items()], export_file="a.csv")
    days = calendar_days.queue_day_series(raw, periods(spark, a=date(2024, 2, 27)))
    got = [tuple(r)[2:] for r in calendar_days.collapse_episodes(days).orderBy("first_day").collect()]
    assert got == [
        (date(2024, 2, 27), date(2024, 2, 28), 2, 200, 60, 50.0, 1),
        (date(2024, 3, 1), date(2024, 3, 1), 1, 100, 10, 10.0, 0),
        (date(2024, 3, 3), date(2024, 3, 3), 1, 100, 11, 11.0, 0),
        (date(2024, 3, 5), date(2024, 3, 5), 1, 100, 12, 12.0, 0),
    ]


def repaired(spark, **cells):
    """The repaired record whose cells are as given, others being readable."""
    row = dict.fromkeys((f.split()[0] for f in RAW_SCHEMA.split(", ")), "1")
    row |= {"received_at": datetime(2025, 1, 1), "answer_speed_avg": "0:00:01", "talk_duration_avg": "0:00:01", "waiting_time_avg": "0:00:01"}
    return repaired_detail(spark.createDataFrame([tuple((row | cells).values())], RAW_SCHEMA)).first()


@pytest.mark.parametrize(
    ("cell", "text", "figure", "value"),
    [
        ("index_no", "1,234", "interval_no", 1234),
        ("index_no", " -1,234,567.9 ", "interval_no", -1234567),
        ("index_no", "12,34", "interval_no", None),
        ("index_no", "1234,567", "interval_no", None),
        ("index_no", "１２", "interval_no", 12),
        ("index_no", "1" + ",234" * 20000, "interval_no", None),
        ("waiting_time_avg", "02:45", "waiting_time_sec", 165),
        ("waiting_time_avg", "0２:45", "waiting_time_sec", 165),
        ("waiting_time_avg", "45", "waiting_time_sec", None),
        ("answer_rate", "94,01%", "answer_rate_pct", 94.01),
        ("answer_rate", "1,094,01%", "answer_rate_pct", None),
        ("answer_rate", None, "answer_rate_pct", None),
    ],
)
def test_second_reading(spark, cell, text, figure, value):
    r = repaired(spark, **{cell: text})
    assert r[figure] == value and r.repaired_columns == ([] if value is None else [cell])


def test_two_counts_supply_the_third(spark):
    r = repaired(spark, incoming_calls="n/a", answered_calls="1,000", abandoned_calls="24")
    assert (r.incoming, r.answered, r.repaired_columns) == (1024, 1000, ["answered_calls", "incoming_calls"]) and r.abandon_rate_pct == 2.34
    assert repaired(spark, answered_calls=None, abandoned_calls="5").answered is None
    assert repaired(spark, answered_calls="2147483647", incoming_calls="").incoming is None
    two = repaired(spark, answered_calls=None, incoming_calls=None)
    assert (two.answered, two.incoming, two.repaired_columns) == (None, None, [])


def closest_rising(waits):
    """Each wait's value by its definition: the greatest, over all starts, of the least mean up to any end."""
    mean = lambda part: Fraction(sum(lost for _, _, lost in part), sum(calls for _, calls, _ in part))
    n = range(len(waits))
    return {waits[i][0]: max(min(mean(waits[j : k + 1]) for k in n[i:]) for j in n[: i + 1]) for i in n}


def test_patience_curve_over_several_blocks(spark):
    pick = np.random.default_rng(3)
    waits = sorted({int(w) for w in (*pick.integers(-50, 9000, 60), 2**23, 2**30, -(2**20))})
    rows = [(i, int(pick.integers(1, 90)), None, int(pick.integers(0, 40)) + i, None, None, w, None) for i, w in enumerate([*waits, *waits[::3]])]
    totals = {w: [0, 0, 0] for w in waits}
    for _, calls, _, lost, _, _, w, _ in rows:
        totals[w] = [a + b for a, b in zip(totals[w], (1, calls, lost), strict=True)]
    unused = [(0, 0, None, 3, None, None, 7, None), (0, 9, None, None, None, None, 7, None), (0, 9, None, 9, None, None, None, None)]
    got = findings.patience_curve(build_detail(raw_rows(spark, rows + unused))).orderBy("from_sec").collect()
    want = closest_rising([(w, calls, lost) for w, (_, calls, lost) in totals.items()])
    steps = [[w for w in waits if want[w] == value] for value in sorted(set(want.values()))]
    assert len(steps) > 5
    assert [tuple(r)[:5] for r in got] == [(s[0], s[-1], *(sum(totals[w][i] for w in s) for i in range(3))) for s in steps]
    assert [r.abandon_rate for r in got] == pytest.approx([float(100 * want[s[0]]) for s in steps])
    assert findings.patience_curve(build_detail(raw_rows(spark, unused))).count() == 0
