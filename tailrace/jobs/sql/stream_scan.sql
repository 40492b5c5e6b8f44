-- Every record, once, as stored.
SELECT * FROM reading_log
