"""The trade archive: merges by sequence number, and the job that fills and replays it."""

from __future__ import annotations

from candlecast.functions.timecols import DAY_MS
from candlecast.plans import ingest
from candlecast.sources.archive import archive_trades, read_archive

SCHEMA = "product_id string, price double, volume double, timestamp_ms long, seq long"


def archived(spark, path):
    return sorted((r.seq, r.price, str(r.date)) for r in read_archive(spark, path).collect())


def test_late_trades_join_their_date(spark, tmp_path):
    path = f"{tmp_path}/archive"
    # Made-up trades of two days; then a late one for the first day and a correction of trade 2.
    first = spark.createDataFrame([("A", 1.0, 1.0, 5, 1), ("A", 2.0, 1.0, 6, 2), ("A", 3.0, 1.0, DAY_MS, 3)], SCHEMA)
    late = spark.createDataFrame([("A", 4.0, 1.0, 7, 4), ("A", 2.5, 1.0, 6, 2)], SCHEMA)
    archive_trades(first, path)
    for _ in range(2):
        archive_trades(late, path)
        assert archived(spark, path) == [(1, 1.0, "1970-01-01"), (2, 2.5, "1970-01-01"), (3, 3.0, "1970-01-02"),
                                         (4, 4.0, "1970-01-01")]
    archive_trades(first.where("seq < 0"), path)
    assert len(archived(spark, path)) == 4


def test_archive_job_keeps_every_trade_once(spark, small_dir, tmp_path):
    want = ingest.read_trades(spark, small_dir)
    for _ in range(2):
        got = ingest.archive_trades(spark, small_dir, out_dir=f"{tmp_path}/trades")
        assert got.count() == want.count() > 0
        assert got.select(*want.columns).exceptAll(want).count() == 0
