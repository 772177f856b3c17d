SELECT DISTINCT ON (ticker, date) ticker, date, open, high, low, close, adj_close, volume, fetched_at
FROM daily_bars ORDER BY ticker, date, fetched_at DESC
