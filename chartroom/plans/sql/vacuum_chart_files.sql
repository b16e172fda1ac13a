WITH listed AS (
    SELECT DISTINCT repo_namespace, repo_name, chart_name, unnest([entry.version FOR entry IN versions]) AS version,
           true AS is_listed
    FROM charts
),
users AS (
    SELECT chart_name, chart_version AS version, count(DISTINCT (namespace, release_name)) AS n_users
    FROM releases
    GROUP BY ALL
)
SELECT repo_namespace, repo_name, chart_name, version,
       CASE WHEN is_listed THEN 'listed' WHEN n_users > 0 THEN 'in_use' ELSE 'removed' END AS outcome,
       coalesce(n_users, 0) AS n_releases,
       strlen(readme) + strlen(values_yaml) + strlen(schema_json) AS size_bytes
FROM chart_files
LEFT JOIN listed USING (repo_namespace, repo_name, chart_name, version)
LEFT JOIN users USING (chart_name, version)
