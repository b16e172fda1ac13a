WITH
-- include objects
, jobs AS (
    SELECT name AS job_name,
           item ->> '$.metadata.labels."repo-namespace"' AS namespace_label,
           item ->> '$.metadata.labels."repo-name"' AS name_label,
           [json_extract_string(owner, '$.name') FOR owner IN json_extract(item, '$.metadata.ownerReferences[*]')
            IF json_extract_string(owner, '$.controller') = 'true'
               AND json_extract_string(owner, '$.kind') = 'AppRepository'] AS owners,
           true AS scheduled
    FROM objects
    WHERE kind = 'CronJob' AND namespace = 'edge-system'
),
expected AS (
    SELECT 'apprepo-' || repo_namespace || '-sync-' || repo_name AS job_name, repo_namespace, repo_name FROM repos
)
SELECT job_name, repo_namespace, repo_name,
       CASE WHEN scheduled IS NULL THEN 'create'
            WHEN namespace_label = repo_namespace AND name_label = repo_name THEN 'update'
            WHEN repo_namespace = 'edge-system' AND list_contains(owners, repo_name) THEN 'update'
            ELSE 'conflict' END AS action
FROM expected LEFT JOIN jobs USING (job_name)
UNION ALL
SELECT job_name, coalesce(namespace_label, ''), coalesce(name_label, ''), 'cleanup'
FROM jobs ANTI JOIN expected USING (job_name)
WHERE starts_with(job_name, 'apprepo-') AND contains(job_name, '-sync-')
