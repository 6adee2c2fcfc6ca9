-- 10.0 plus the sum of the non-NULL float measures.
SELECT (10.0 + coalesce(sum(x::DOUBLE), 0))::DOUBLE AS observed FROM readings
