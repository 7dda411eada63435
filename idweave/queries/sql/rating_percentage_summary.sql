-- Rating table per combined percentage.
SELECT SC_Combined_Disability_Percentage AS percentage, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE edipi IS NULL)::BIGINT AS rows_without_edipi,
       count(DISTINCT ICN)::BIGINT AS people
FROM rating_staging GROUP BY 1
