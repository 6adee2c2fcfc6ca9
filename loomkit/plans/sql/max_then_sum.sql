-- Zero 10 plus, per batch, the greater of 10 and the batch maximum.
SELECT (10 + sum(m))::BIGINT AS result
FROM (SELECT batch_no, greatest(10, coalesce(max(v), 10))::BIGINT AS m FROM readings GROUP BY batch_no)
