-- Every later reading of a batch paired with the batch's first reading.
SELECT batch_no, reading_id, first_v, v FROM (
    SELECT batch_no, reading_id, v,
           first(v ORDER BY reading_id) OVER (PARTITION BY batch_no) AS first_v,
           row_number() OVER (PARTITION BY batch_no ORDER BY reading_id) AS rn
    FROM readings
) WHERE rn > 1
