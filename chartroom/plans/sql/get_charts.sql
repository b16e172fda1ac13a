WITH
-- include catalog
, matched AS (
    SELECT request_id, chart_id, description,
           [entry FOR entry IN versions IF coalesce(r.version, '') IN ('', entry.version)][1] AS found
    FROM (SELECT DISTINCT * FROM catalog_requests WHERE action = 'chart') r
    LEFT JOIN catalog USING (repo_namespace, repo_name, chart_name)
)
SELECT request_id,
       CASE WHEN chart_id IS NULL THEN 'chart_not_found'
            WHEN found IS NULL THEN 'version_not_found'
            ELSE 'found' END AS outcome,
       CASE WHEN found IS NOT NULL THEN chart_id END AS chart_id,
       CASE WHEN found IS NOT NULL THEN description END AS description,
       found.version, found.app_version, found.digest, found.created AT TIME ZONE 'UTC' AS created
FROM matched
