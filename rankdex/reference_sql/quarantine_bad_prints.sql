SELECT * FROM (
    SELECT DISTINCT print_id, ticker, ts,
           list_filter([
               CASE WHEN cond = 'CXL' THEN 'cancelled' END,
               CASE WHEN cond = 'EXT' THEN 'extended_hours' END,
               CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price' END,
               CASE WHEN epoch_us(received_at) - epoch_us(ts) > 172800000000 THEN 'too_late' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM trade_prints
) WHERE len(reasons) > 0
