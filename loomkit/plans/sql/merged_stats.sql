-- Global count, sum and mean of the non-NULL readings.
SELECT count(v)::BIGINT AS cnt, coalesce(sum(v::BIGINT), 0)::BIGINT AS total,
       CASE WHEN count(v) > 0 THEN sum(v::BIGINT)::DOUBLE / count(v) END AS mean
FROM readings
