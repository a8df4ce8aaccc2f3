"""Queries whose answer is approximate or random, checked against exact brute force."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from tallyline.operators import reports
from tallyline.operators.detail import build_detail
from tallyline.sources.tables import read_intervals


def test_sample_size_pairs_and_mean(spark):
    detail = build_detail(read_intervals(spark, data_dir("sf0.01")))
    eligible = detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandoned").isNotNull())
    n = eligible.count()
    sample = reports.wait_abandon_sample(detail)
    k = sample.count()
    f = 0.01
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    over = (
        sample.groupBy("wait_sec", "abandoned").count()
        .join(eligible.groupBy(F.col("waiting_time_sec").alias("wait_sec"), "abandoned").count().withColumnRenamed("count", "n"),
              ["wait_sec", "abandoned"], "left")
        .where(F.col("n").isNull() | (F.col("count") > F.col("n")))
    )
    assert over.count() == 0
    stats = eligible.agg(F.avg("waiting_time_sec"), F.stddev_pop("waiting_time_sec")).first()
    mean = sample.agg(F.avg("wait_sec")).first()[0]
    assert abs(mean - stats[0]) <= 5 * stats[1] / math.sqrt(k)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, reports.wait_abandon_sample(detail).collect()))


def test_quantiles_within_rank_tolerance(spark):
    detail = build_detail(read_intervals(spark, data_dir("sf0.01")))
    q = {r.center: r for r in reports.wait_quantiles(detail).collect()}
    waits = detail.where(F.col("waiting_time_sec").isNotNull()).groupBy("center").agg(F.collect_list("waiting_time_sec").alias("w"))
    for row in waits.collect():
        w = row.w
        got = q[row.center]
        assert got.n == len(w)
        for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            assert v in w and sum(x < v for x in w) / len(w) < p <= sum(x <= v for x in w) / len(w), (row.center, p)
        assert got.p50 <= got.p90 <= got.p99
