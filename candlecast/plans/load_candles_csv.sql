{csv_candles}
