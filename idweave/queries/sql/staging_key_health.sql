-- NULL and repeated merge keys and exact copies of both staging tables.
WITH ck AS (SELECT EDIPI, count(*) AS n FROM caregiver_staging WHERE EDIPI IS NOT NULL GROUP BY 1),
     rk AS (SELECT edipi, count(*) AS n FROM rating_staging WHERE edipi IS NOT NULL GROUP BY 1)
SELECT 'caregiver_staging' AS table_name,
       (SELECT count(*) FROM caregiver_staging)::BIGINT AS total_rows,
       (SELECT count(*) FROM caregiver_staging WHERE EDIPI IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM ck WHERE n >= 2)::BIGINT AS repeated_keys,
       (SELECT coalesce(sum(n), 0) FROM ck WHERE n >= 2)::BIGINT AS rows_in_repeated_keys,
       ((SELECT count(*) FROM caregiver_staging) - (SELECT count(*) FROM (SELECT DISTINCT * FROM caregiver_staging)))::BIGINT AS exact_copy_rows
UNION ALL
SELECT 'rating_staging',
       (SELECT count(*) FROM rating_staging)::BIGINT,
       (SELECT count(*) FROM rating_staging WHERE edipi IS NULL)::BIGINT,
       (SELECT count(*) FROM rk WHERE n >= 2)::BIGINT,
       (SELECT coalesce(sum(n), 0) FROM rk WHERE n >= 2)::BIGINT,
       ((SELECT count(*) FROM rating_staging) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_staging)))::BIGINT
