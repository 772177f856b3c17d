SELECT * FROM (
    SELECT ticker, date, fetched_at, close,
           list_filter([
               CASE WHEN close IS NULL OR isnan(close) THEN 'missing_close' END,
               CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close <= 0 THEN 'nonpositive_close' END,
               CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend_date' END,
               CASE WHEN regexp_matches(ticker, '^\s|\s$') THEN 'ticker_untrimmed' END,
               CASE WHEN length(ticker) > 10 THEN 'ticker_too_long' END,
               CASE WHEN high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high) AND NOT isnan(low) AND high < low
                    THEN 'high_below_low' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM daily_bars
) WHERE len(reasons) > 0
