-- The first reading of each load batch.
SELECT batch_no, reading_id, v FROM (
    SELECT batch_no, reading_id, v, row_number() OVER (PARTITION BY batch_no ORDER BY reading_id) AS rn FROM readings
) WHERE rn = 1
