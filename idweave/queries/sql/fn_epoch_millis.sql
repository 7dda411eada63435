-- File times as timestamps and back to epoch milliseconds.
SELECT path, make_timestamp(modificationTime * 1000) AS file_time,
       epoch_ms(make_timestamp(modificationTime * 1000)) AS epoch_ms
FROM landing_files
