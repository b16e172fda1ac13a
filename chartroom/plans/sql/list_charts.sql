WITH
-- include catalog
, shown AS (
    SELECT * FROM catalog
    QUALIFY row_number() OVER (PARTITION BY latest_digest ORDER BY chart_name, repo_name, repo_namespace) = 1
)
SELECT repo_namespace, repo_name, chart_name, chart_id,
       row_number() OVER listing AS position,
       (row_number() OVER listing + 99) // 100 AS page,
       (count(*) OVER () + 99) // 100 AS total_pages,
       latest_version, description
FROM shown
WINDOW listing AS (ORDER BY chart_name, repo_name, repo_namespace)
