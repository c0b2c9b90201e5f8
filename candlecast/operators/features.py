"""The 18 model features as one reusable transform (``pyspark.ml`` Transformer and a function)."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.operators.feature_grid import BLOCK_ROWS, feature_series
from candlecast.operators.smoothing import needed_halo
from candlecast.operators.indicators import FEATURE_ORDER

DEFAULT_PERIODS = {
    "rsi": 14, "mom": 10, "macd": (12, 26, 9), "adx": 14, "roc": 10, "stoch": (5, 3, 3),
    "ultosc": (7, 14, 28), "stddev": (5, 1.0), "atr": 14, "mfi": 14,
}
# With default periods every feature is defined from this row on (MACD's signal is last).
FIRST_COMPLETE_ROW = 33


def required_halo(periods: dict | None = None, n_candles_into_future: int = 5) -> int:
    """Halo rows a blocked series needs for these periods (window look-back and smoother restarts)."""
    p = dict(DEFAULT_PERIODS, **(periods or {}))
    smoothers = [p["rsi"], p["atr"], p["adx"], (max(p["macd"][:2]) + 1) / 2, (p["macd"][2] + 1) / 2]
    windows = [p["mom"], p["roc"], sum(p["stoch"]), max(p["ultosc"]) + 1, p["mfi"] + 1,
               p["stddev"][0], n_candles_into_future]
    return max(needed_halo([max(2.0, x) for x in smoothers]), max(windows) + 1)


def with_features(candles: DataFrame, n_candles_into_future: int = 5, periods: dict | None = None, step_ms: int = 60_000,
                  keys: list[str] | None = None, horizons: list[int] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The filled series of ``candles`` with the 18 features and ``target``, the change over the label horizon.

    ``horizons`` adds ``trailing_<h>`` and ``forward_<h>`` for each of them; see
    :func:`candlecast.operators.feature_grid.feature_series` for the other columns.
    """
    h = n_candles_into_future
    wanted = sorted({h, *(horizons or [])})
    rows = feature_series(candles, dict(DEFAULT_PERIODS, **(periods or {})), wanted, required_halo(periods, max(wanted)),
                          step_ms, keys, block_rows)
    hidden = [f"{side}_{x}" for x in wanted if x not in (horizons or []) for side in ("trailing", "forward")]
    return rows.withColumns({"last_observed_target": F.col(f"trailing_{h}"), "target": F.col(f"forward_{h}")}).drop(*hidden)


def complete_feature_rows(df: DataFrame) -> DataFrame:
    """Rows where every feature is defined (warm-up rows are dropped with their labels)."""
    return df.dropna(subset=FEATURE_ORDER)


class FeatureEngineering(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stateless transformer from candles to their filled series with the 18 features, saved with its periods."""

    nCandlesIntoFuture = Param(Params._dummy(), "nCandlesIntoFuture", "label horizon in candles",
                               typeConverter=TypeConverters.toInt)
    periodsJson = Param(Params._dummy(), "periodsJson", "indicator periods as JSON",
                        typeConverter=TypeConverters.toString)

    windowSec = Param(Params._dummy(), "windowSec", "seconds per candle", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, nCandlesIntoFuture: int = 5, periodsJson: str = "{}", windowSec: int = 60):
        super().__init__()
        self._setDefault(nCandlesIntoFuture=5, periodsJson="{}", windowSec=60)
        self._set(**self._input_kwargs)

    def periods(self) -> dict:
        import json
        return {k: tuple(v) if isinstance(v, list) else v
                for k, v in json.loads(self.getOrDefault(self.periodsJson)).items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` holds the candles of one window size; the result is their filled series with the features."""
        return with_features(dataset, self.getOrDefault(self.nCandlesIntoFuture), self.periods(),
                             self.getOrDefault(self.windowSec) * 1000)


def feature_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Project features in the recorded model order, keeping keys and the label when present."""
    names = names or FEATURE_ORDER
    keep = [c for c in ("product_id", "timestamp", "target") if c in df.columns]
    return df.select(*keep, *[F.col(n) for n in names])
