"""DataFrame-to-DataFrame operators: candles, the candle table, series, indicators, profiles."""
