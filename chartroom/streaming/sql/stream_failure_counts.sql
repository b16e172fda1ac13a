WITH
-- include failures
SELECT failed_at::DATE AS day, action, code, count(*) AS n_failures,
       min(failed_at) AS first_at, max(failed_at) AS last_at
FROM failures
GROUP BY ALL
