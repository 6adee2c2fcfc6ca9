-- (series, reading) pairs with a non-NULL reading.
SELECT series, v FROM readings WHERE v IS NOT NULL
