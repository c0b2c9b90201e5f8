{page_trades}
