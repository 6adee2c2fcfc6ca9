-- The first 'batch_no,reading_id,v' line of each batch.
SELECT batch_no::VARCHAR || ',' || reading_id::VARCHAR || ',' || coalesce(v::VARCHAR, 'null') AS line FROM (
    SELECT batch_no, reading_id, v, row_number() OVER (PARTITION BY batch_no ORDER BY reading_id) AS rn FROM readings
) WHERE rn = 1
