-- Leaves out processed_at, which is the time of loading.
SELECT * FROM $raw_to_silver
