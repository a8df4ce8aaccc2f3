"""What drives abandonment, where it jumps and what comes next, against plain calculations over the same records."""

from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from rows import raw_rows
from tallyline.operators import findings, series
from tallyline.operators.detail import build_detail
from tallyline.plans import queries
from tallyline.sources.tables import read_intervals

# (index, incoming, answered, abandoned, answer_s, talk_s, wait_s, level)
ROW = "index incoming answered abandoned asa talk wait level".split()


def made_up(spark, n=60, seed=1, **fixed):
    """Records made up for these tests; ``fixed`` gives functions of the record for some fields."""
    pick, rows = np.random.default_rng(seed), []
    for i in range(n):
        row = dict(zip(ROW, (i, *map(int, pick.integers(1, 200, 6)), None), strict=True))
        row["level"] = f"{pick.integers(1, 100)}.5%"
        row |= {name: f(row) for name, f in fixed.items()}
        rows.append(tuple(row[name] for name in ROW))
    return build_detail(raw_rows(spark, rows))


def fitted(detail):
    rows = detail.select("abandoned", *findings.DRIVERS).dropna().toPandas().to_numpy(float)
    scaled = (rows - rows.mean(0)) / rows.std(0)
    return len(rows), [np.corrcoef(rows[:, 0], x)[0, 1] for x in rows[:, 1:].T], np.linalg.lstsq(scaled[:, 1:], scaled[:, 0], rcond=None)[0]


@pytest.mark.parametrize("table", ["made up", "sf0.01"])
def test_drivers_equal_a_fit_in_memory(spark, table):
    detail = made_up(spark, abandoned=lambda r: 2 * r["wait"] + r["incoming"]) if table == "made up" else build_detail(read_intervals(spark, data_dir(table)))
    n, correlations, weights = fitted(detail)
    got = {r.driver: r for r in findings.abandon_drivers(detail).collect()}
    assert list(got) == list(findings.DRIVERS)
    for driver, correlation, weight in zip(findings.DRIVERS, correlations, weights, strict=True):
        r = got[driver]
        assert r.intervals == n and r.correlation == pytest.approx(correlation, abs=1e-8) and r.weight == pytest.approx(weight, abs=1e-6)
        assert r.strength_rank == 1 + sum(abs(w) > abs(weight) for w in weights)


def test_drivers_that_tell_nothing_apart(spark):
    together = findings.abandon_drivers(made_up(spark, talk=lambda r: 3 * r["wait"] + 7)).collect()
    assert all(r.weight is None and r.strength_rank is None and r.correlation is not None for r in together)
    constant = findings.abandon_drivers(made_up(spark, asa=lambda r: 5)).collect()
    assert [r.driver for r in constant if r.correlation is None] == ["asa_sec"] and all(r.weight is None for r in constant)
    for none in (made_up(spark, n=1), made_up(spark).limit(0)):
        rows = findings.abandon_drivers(none).collect()
        assert len(rows) == 5 and all((r.correlation, r.weight, r.strength_rank) == (None, None, None) for r in rows)


def test_collapse_over_several_blocks_of_waits(spark):
    jump = made_up(spark, n=300, wait=lambda r: r["index"] * 97, incoming=lambda r: 1000, abandoned=lambda r: r["abandoned"] + 400 * (r["index"] > 181))
    r = findings.collapse_point(jump).first()
    assert (r.collapse_sec, r.rows_up_to, r.rows_beyond) == (181 * 97, 182, 118)
    rates = [x.abandon_rate_pct for x in jump.orderBy("waiting_time_sec").collect()]
    assert r.rate_up_to == pytest.approx(np.mean(rates[:182])) and r.rate_beyond == pytest.approx(np.mean(rates[182:]))
    # Two cuts that are equally good.
    even = made_up(spark, n=3, wait=lambda r: r["index"], incoming=lambda r: 100, abandoned=lambda r: 10 * r["index"])
    assert findings.collapse_point(even).first().collapse_sec == 0
    assert [tuple(r) for r in findings.collapse_point(made_up(spark, wait=lambda r: 9)).collect()] == [(None,) * 5]


def test_forecasts_beat_the_last_day_and_look_at_no_tested_day(spark):
    base = data_dir("sf0.01")
    files = defaultdict(dict)
    for r in queries._detail(spark, base).select("export_file", "interval_no", "incoming").dropna().collect():
        files[r.export_file][r.interval_no] = max(r.incoming, files[r.export_file].get(r.interval_no, r.incoming))
    got = defaultdict(list)
    for r in queries.incoming_forecast(spark, base).collect():
        got[r.export_file].append((r.interval_no, r.actual, r.forecast))
    assert set(got) == {f for f, days in files.items() if len(days) >= 8}
    error = naive = 0
    for file, rows in got.items():
        days, volumes = sorted(files[file]), files[file]
        rows.sort()
        assert [r[:2] for r in rows] == [(d, volumes[d]) for d in days[-7:]] + [(days[-1] + i, None) for i in range(1, 8)]
        before = [volumes[d] for d in days[:-7]]
        assert {r[2] for r in rows[:7]} == {max(0.0, float(np.median(before[-91:])))}
        assert {r[2] for r in rows[7:]} == {max(0.0, float(np.median([volumes[d] for d in days][-91:])))}
        error += sum(abs(r[2] - r[1]) for r in rows[:7])
        naive += sum(abs(before[-1] - r[1]) for r in rows[:7])
    assert error <= 0.9 * naive


def test_weeks_with_gaps(spark):
    days = {1: (10, 1), 2: (10, 3), 8: (20, 1), 9: (0, 0), 30: (None, 2)}
    detail = build_detail(raw_rows(spark, [(d, i, None, a, None, None, None, None) for d, (i, a) in days.items()]))
    got = [tuple(r)[1:] for r in series.rolling_week_rates(detail).orderBy("interval_no").collect()]
    assert got == [(1, 1, 10, 1, 10.0, None), (2, 2, 20, 4, 20.0, None), (8, 2, 30, 4, 13.33, 3.33), (9, 2, 20, 1, 5.0, -15.0), (30, 1, None, 2, None, None)]
