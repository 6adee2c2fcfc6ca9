-- Count, sum and mean of the non-NULL readings of each batch.
SELECT batch_no, count(v)::BIGINT AS cnt, sum(v::BIGINT)::BIGINT AS total, (sum(v::BIGINT) / count(v))::DOUBLE AS mean
FROM readings WHERE v IS NOT NULL GROUP BY batch_no
