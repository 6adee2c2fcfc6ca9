-- Every reading, unchanged.
SELECT reading_id, batch_no, series, v, x, taken_at FROM readings
