-- Files older than a file named before them in the same folder.
SELECT folder, path, modificationTime, (prev_max - modificationTime)::BIGINT AS behind_ms
FROM (SELECT *, max(modificationTime) OVER (PARTITION BY folder ORDER BY path
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM landing_files)
WHERE modificationTime < prev_max
