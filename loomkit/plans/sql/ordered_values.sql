-- Every reading of each series as one list in reading_id order, NULLs kept.
SELECT series, list(v ORDER BY reading_id) AS vals FROM readings GROUP BY series
