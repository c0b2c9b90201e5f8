-- Every current one-minute candle (off-grid times kept).
{current_candles_any}
