-- Readings in reading_id order cut into 3 contiguous slices.
SELECT reading_id,
       floor((row_number() OVER (ORDER BY reading_id) * 3 - 1) / count(*) OVER ())::INTEGER AS bucket
FROM readings
