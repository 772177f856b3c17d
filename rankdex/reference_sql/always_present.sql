SELECT ticker, count(*) AS appearances FROM stored_composition GROUP BY ticker
HAVING count(*) = (SELECT count(DISTINCT date) FROM stored_composition)
