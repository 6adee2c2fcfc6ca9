-- Each series' non-NULL readings folded by subtraction in reading_id order.
SELECT series, (2 * arg_min(v::BIGINT, reading_id) FILTER (WHERE v IS NOT NULL) - sum(v::BIGINT))::BIGINT AS result
FROM readings GROUP BY series
