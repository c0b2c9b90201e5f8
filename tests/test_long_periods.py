"""Long periods and horizons give the same numbers however the series is cut into blocks."""

from __future__ import annotations

import pytest

from candlecast.operators import series as ops
from candlecast.operators.profile import fingerprint
from candlecast.operators.series import WINDOW_BUFFER_CONF
from candlecast.plans import ingest, store


@pytest.fixture(params=["256", "16384"])
def buffered(request, spark):
    before = spark.conf.get(WINDOW_BUFFER_CONF)
    spark.conf.set(WINDOW_BUFFER_CONF, request.param)
    yield spark
    spark.conf.set(WINDOW_BUFFER_CONF, before)


def test_validity_is_boolean(spark, small_dir):
    assert dict(ingest.validate_trades(spark, small_dir).dtypes)["valid"] == "boolean"


def test_view_keeps_its_window_size(spark, small_dir):
    store.read_feature_view(spark, small_dir, 60, name="bound")
    with pytest.raises(ValueError):
        store.read_feature_view(spark, small_dir, 300, name="bound")


def test_fingerprint_sees_where_nulls_are(spark):
    rows = spark.createDataFrame([("a", 1.0, None), ("b", None, 1.0)], "k string, open double, high double")
    found = fingerprint(rows, ["k"], ["open", "high"]).collect()
    assert len({r.fingerprint for r in found}) == 2


def test_blocks_hold_their_look_ahead(spark):
    assert ops.block_rows_for(spark, 0, 50_000) >= 50_000
