"""Upsert by base file and incremental loads: any order, reruns, and the batch answer."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from rows import raw_rows
from tallyline.plans import upserts


def _deliveries(spark):
    # Made-up deliveries: f1 sent twice (the resend is later), f2 once, f3 resent with a tie.
    a = raw_rows(spark, [(1, 10, 9, 1, 5, 60, 20, "50%"), (1, 10, 9, 1, 5, 60, 20, "50%")], export_file="x/f1.csv", received_at=datetime(2025, 1, 1))
    b = raw_rows(spark, [(1, 12, 9, 3, 5, 60, 20, "50%")], export_file="x/f1_resent.csv", received_at=datetime(2025, 2, 1))
    c = raw_rows(spark, [(2, 20, 18, 2, 5, 60, 90, "60%")], export_file="x/f2.csv", received_at=datetime(2025, 1, 5))
    d = raw_rows(spark, [(3, 30, 27, 3, 5, 60, 400, "70%")], export_file="x/f3.csv", received_at=datetime(2025, 3, 1))
    e = raw_rows(spark, [(3, 31, 27, 4, 5, 60, 400, "70%")], export_file="x/f3_resent.csv", received_at=datetime(2025, 3, 1))
    return [a, b, c, d, e]


def _content(df):
    return sorted((r.export_file, r.incoming) for r in df.select("export_file", "incoming").collect())


def test_merge_keeps_repeated_lines_of_the_winner(spark, tmp_dir):
    parts = _deliveries(spark)
    upserts.merge_deliveries(spark, parts[0], f"{tmp_dir}/t")
    upserts.merge_deliveries(spark, parts[0], f"{tmp_dir}/t")
    assert _content(upserts.latest_rows(spark, f"{tmp_dir}/t")) == [("x/f1.csv", 10), ("x/f1.csv", 10)]


def test_incremental_load_skips_loaded_files_and_reruns(spark, tmp_dir):
    parts = _deliveries(spark)
    target = f"{tmp_dir}/inc"
    for batch in (parts[0].unionByName(parts[2]), parts[1].unionByName(parts[2]), parts[1].unionByName(parts[2])):
        upserts.load_new_files(spark, batch, target)
    got = _content(upserts.loaded_rows(spark, target))
    assert got == [("x/f1.csv", 10), ("x/f1.csv", 10), ("x/f1_resent.csv", 12), ("x/f2.csv", 20)]
    files = sorted(r.export_file for r in upserts.loaded_files(spark, target).collect())
    assert files == ["x/f1.csv", "x/f1_resent.csv", "x/f2.csv"]


@pytest.mark.parametrize("stops_at", ["files", "published"])
def test_a_load_that_stops_halfway_stays_invisible(spark, tmp_dir, monkeypatch, stops_at):
    parts = _deliveries(spark)
    jobs = {"merge": (upserts.merge_deliveries, upserts.latest_rows), "load": (upserts.load_new_files, upserts.loaded_rows)}
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if f"/{stops_at}" in path:
            raise InterruptedError
        write(self, path, *args, **kwargs)

    for name, (job, read) in jobs.items():
        target = f"{tmp_dir}/{name}"
        job(spark, parts[2], target)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DataFrameWriter, "parquet", stopping)
            job(spark, parts[3], target)
        assert _content(read(spark, target)) == [("x/f2.csv", 20)]
        job(spark, parts[3], target)
        assert _content(read(spark, target)) == [("x/f2.csv", 20), ("x/f3.csv", 30)]


def test_a_file_received_over_the_turn_of_a_year_is_one_batch(spark):
    old = raw_rows(spark, [(1, 10, 9, 1, 5, 60, 20, "50%")], export_file="x/f1.csv", received_at=datetime(2024, 12, 31))
    new = raw_rows(spark, [(2, 11, 9, 2, 5, 60, 20, "50%")], export_file="x/f1.csv", received_at=datetime(2025, 1, 1))
    other = raw_rows(spark, [(1, 12, 9, 3, 5, 60, 20, "50%")], export_file="x/f2.csv", received_at=datetime(2024, 5, 1))
    assert [b.count() for b in upserts.receipt_batches(old.unionByName(new).unionByName(other))] == [1, 2]


def test_empty_table(spark, tmp_dir):
    (batch,) = upserts.receipt_batches(_deliveries(spark)[0].limit(0))
    upserts.merge_deliveries(spark, batch, f"{tmp_dir}/merged")
    upserts.load_new_files(spark, batch, f"{tmp_dir}/loaded")
    assert upserts.latest_rows(spark, f"{tmp_dir}/merged").count() == upserts.loaded_rows(spark, f"{tmp_dir}/loaded").count() == 0
