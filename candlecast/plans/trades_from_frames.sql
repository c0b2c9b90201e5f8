{frame_trades}
