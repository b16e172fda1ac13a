WITH stored AS (
    SELECT repo_namespace, repo_name, 'repos' AS source FROM repos
    UNION ALL SELECT repo_namespace, repo_name, 'charts' FROM charts
    UNION ALL SELECT repo_namespace, repo_name, 'files' FROM chart_files
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM catalog_requests r
        WHERE action = 'delete_repo' AND r.repo_namespace = s.repo_namespace AND r.repo_name = s.repo_name
    ) AS deleted
    FROM stored s
)
SELECT repo_namespace, repo_name, deleted,
       count(*) FILTER (source = 'charts' AND deleted) AS charts_removed,
       count(*) FILTER (source = 'charts' AND NOT deleted) AS charts_left,
       count(*) FILTER (source = 'files' AND deleted) AS files_removed,
       count(*) FILTER (source = 'files' AND NOT deleted) AS files_left
FROM judged
GROUP BY ALL
