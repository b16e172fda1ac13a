-- catalog: every chart with its id and latest version.
catalog AS (
    SELECT *, repo_name || '/' || chart_name AS chart_id, versions[1].version AS latest_version,
           coalesce(versions[1].digest, '') AS latest_digest
    FROM charts
)
