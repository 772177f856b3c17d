SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS rank, ticker FROM (
    SELECT ticker FROM stored_composition GROUP BY ticker
    HAVING count(*) = (SELECT count(DISTINCT date) FROM stored_composition)
    ORDER BY ticker LIMIT 5)
