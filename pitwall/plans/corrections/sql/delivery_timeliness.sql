WITH judged AS (
    SELECT *, file_date - issued_at::DATE AS delay, EXISTS (
        SELECT 1 FROM result_updates AS earlier
        WHERE earlier.resultid = u.resultid AND earlier.file_date < u.file_date
          AND (coalesce(earlier.issued_at, '-infinity'), earlier.update_id)
              > (coalesce(u.issued_at, '-infinity'), u.update_id)
    ) AS outdated
    FROM result_updates AS u
)
SELECT file_date, count(*) AS updates, count(DISTINCT resultid) AS results,
       results - count(DISTINCT resultid) FILTER (NOT outdated) AS outdated_results,
       count(*) - count(issued_at) AS undated_updates,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM judged
GROUP BY file_date
