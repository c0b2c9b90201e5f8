"""The keyed candle table: newest write wins, replays change nothing, compaction rewrites touched dates only."""

from __future__ import annotations

import glob
import os
import tempfile

from candlecast.operators.candle_table import CandleTable

DAY = 86_400_000
BASE = 1_704_067_200_000  # 2024-01-01 00:00 UTC
SCHEMA = ("product_id STRING, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
          "volume DOUBLE, vwap DOUBLE, write_seq BIGINT")


def _rows(spark, rows):
    # Made-up candle writes: (product, day, minute, close, write_seq).
    data = [(p, BASE + d * DAY + m * 60_000, c, c, c, c, 1.0, float("nan") if c < 0 else c, s)
            for p, d, m, c, s in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_compaction_rewrites_only_touched_dates(spark):
    root = tempfile.mkdtemp(prefix="table-")
    table = CandleTable(spark, root)
    first = _rows(spark, [("A", 0, 1, 10.0, 1), ("A", 1, 1, 11.0, 2), ("B", 1, 2, 12.0, 3)])
    table.upsert(first, batch_id=1, window_sec=60, seq_col="write_seq")
    table.upsert(first, batch_id=1, window_sec=60, seq_col="write_seq")
    table.compact()
    second = _rows(spark, [("A", 1, 1, 21.0, 5), ("A", 1, 1, 20.0, 4), ("B", 1, 3, -1.0, 6)])
    table.upsert(second, batch_id=2, window_sec=60, seq_col="write_seq")
    before = {(r.product_id, r.timestamp): (r.close, r.vwap) for r in table.read(60).collect()}
    table.compact()
    after = {(r.product_id, r.timestamp): (r.close, r.vwap) for r in table.read(60).collect()}
    want = {("A", BASE + 60_000): (10.0, 10.0), ("A", BASE + DAY + 60_000): (21.0, 21.0),
            ("B", BASE + DAY + 120_000): (12.0, 12.0), ("B", BASE + DAY + 180_000): (-1.0, None)}
    assert before == after == want
    gens = sorted(os.path.relpath(p, root) for p in glob.glob(f"{root}/compacted/*/*/gen=*"))
    assert gens == ["compacted/window_sec=60/date=2024-01-01/gen=1", "compacted/window_sec=60/date=2024-01-02/gen=1",
                    "compacted/window_sec=60/date=2024-01-02/gen=2"]
    table.compact()
    assert sorted(table.read(60).collect()) == sorted(CandleTable(spark, root).read(60).collect())


def test_jobs_that_share_a_table_keep_their_rows(spark):
    # Made-up candles of four jobs; "A" at minute 1 is written by each, the last one wins.
    root = tempfile.mkdtemp(prefix="shared-")
    table = CandleTable(spark, root)
    logged = _rows(spark, [("A", 0, 1, 1.0, 900), ("B", 0, 1, 2.0, 901)])
    loads = [_rows(spark, [("A", 0, 1, 10.0 + i, 0), (f"C{i}", 0, 1, 3.0, 0)]).drop("write_seq") for i in range(3)]
    table.upsert(logged, window_sec=60, seq_col="write_seq", writer="log")
    table.upsert(loads[0], window_sec=60, writer="csv")
    table.compact()
    table.upsert(loads[1], window_sec=60, writer="csv")
    table.upsert(loads[2], batch_id=0, window_sec=60, writer="pages")
    table.upsert(loads[1], batch_id=1, window_sec=60, writer="csv")
    want = {("A", 12.0), ("B", 2.0), ("C0", 3.0), ("C1", 3.0), ("C2", 3.0)}
    assert {(r.product_id, r.close) for r in table.read(60).collect()} == want
    table.compact()
    table.upsert(loads[0], batch_id=0, window_sec=60, writer="csv")
    assert {(r.product_id, r.close) for r in table.read(60).collect()} == want


def test_placing_a_batch_skips_what_was_placed_before(spark):
    # Made-up candles: batches of a stream, a numbered write of another job between them, and a replayed batch.
    table = CandleTable(spark, tempfile.mkdtemp(prefix="places-"))
    for i in range(5):
        rows = _rows(spark, [("A", 0, 1, float(i), 0), ("B", 0, i, 1.0, 0)]).drop("write_seq")
        table.upsert(rows, batch_id=i, window_sec=60, writer="stream", unique_keys=True)
        if i == 2:
            table.upsert(_rows(spark, [("A", 0, 1, 50.0, 70)]), window_sec=60, seq_col="write_seq", writer="log")
    later = table._writes_above(table._last_place, None)
    assert later.collect() == []
    scan = later._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 0
    table.upsert(_rows(spark, [("A", 0, 1, 3.0, 0)]).drop("write_seq"), batch_id=3, window_sec=60, writer="stream")
    assert [r.close for r in table.read(60).filter("product_id = 'A'").collect()] == [4.0]


def test_a_second_repair_finds_no_missing_candles(spark, small_dir, tmp_path):
    from candlecast.plans import ingest

    root = str(tmp_path / "table")
    assert ingest.missing_candles(spark, small_dir, table_root=root).count() > 0
    assert ingest.missing_candles(spark, small_dir, table_root=root).count() == 0
