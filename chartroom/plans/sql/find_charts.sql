WITH
-- include catalog
, lookups AS (
    SELECT DISTINCT coalesce(chart_name, '') AS chart_name, coalesce(version, '') AS version,
           coalesce(app_version, '') AS app_version
    FROM catalog_requests
    WHERE action = 'find'
),
holders AS (
    SELECT chart_name, entry.version, coalesce(entry.app_version, '') AS app_version, repo_namespace, repo_name,
           latest_version, coalesce(versions[1].app_version, '') AS latest_app_version, latest_digest
    FROM (SELECT *, unnest(versions) AS entry FROM catalog)
)
SELECT * EXCLUDE (latest_digest)
FROM holders SEMI JOIN lookups USING (chart_name, version, app_version)
QUALIFY row_number() OVER (
    PARTITION BY chart_name, version, app_version, latest_digest ORDER BY repo_name, repo_namespace
) = 1
