WITH
-- include catalog
, requests AS (
    SELECT DISTINCT request_id, page, page_size, repo_namespace, coalesce(repo_name, '') AS repo_name,
           coalesce(show_duplicates, false) AS with_mirrors
    FROM catalog_requests
    WHERE action = 'list'
),
members AS (
    SELECT s.*, chart_id, [c.chart_name, c.repo_name, c.repo_namespace] AS sort_key
    FROM (SELECT DISTINCT repo_namespace, repo_name, with_mirrors FROM requests) s
    JOIN catalog c ON s.repo_name = '' OR (s.repo_namespace = c.repo_namespace AND s.repo_name = c.repo_name)
    QUALIFY with_mirrors OR row_number() OVER (
        PARTITION BY s.repo_namespace, s.repo_name, with_mirrors, latest_digest ORDER BY sort_key
    ) = 1
),
listings AS (
    SELECT repo_namespace, repo_name, with_mirrors, list(chart_id ORDER BY sort_key) AS ids
    FROM members
    GROUP BY ALL
),
paged AS (
    SELECT request_id, coalesce(len(ids), 0) AS total_charts,
           CASE WHEN page_size >= 1 THEN page_size ELSE total_charts + 1 END AS size,
           greatest((total_charts + size - 1) // size, 1) AS total_pages,
           least(greatest(coalesce(page, 1), 1), total_pages) AS page_served,
           coalesce(ids, [])[(page_served - 1) * size + 1 : page_served * size] AS served
    FROM requests r
    LEFT JOIN listings l
      ON l.repo_namespace IS NOT DISTINCT FROM r.repo_namespace
     AND l.repo_name = r.repo_name AND l.with_mirrors = r.with_mirrors
)
SELECT request_id, total_charts, total_pages, page_served, len(served) AS n_charts,
       served[1] AS first_chart_id, served[-1] AS last_chart_id
FROM paged
