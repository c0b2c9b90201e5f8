-- Live and history trades in one set, duplicates kept.
SELECT 'live' AS source, * FROM ({frame_trades})
UNION ALL
SELECT 'history' AS source, * FROM ({page_trades})
