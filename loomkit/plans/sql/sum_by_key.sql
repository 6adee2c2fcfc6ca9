-- 64-bit sum of each series' readings and its row count.
SELECT series, sum(v::BIGINT)::BIGINT AS total, count(*)::BIGINT AS n FROM readings GROUP BY series
