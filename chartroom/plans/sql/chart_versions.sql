WITH
-- include catalog
SELECT repo_namespace, repo_name, chart_name, place::INTEGER AS position,
       chart_id || '-' || entry.version AS version_id,
       format('/v1/charts/{}/versions/{}', chart_id, entry.version) AS self_link,
       entry.version, entry.app_version, entry.created AT TIME ZONE 'UTC' AS created, entry.digest, entry.urls,
       description,
       CASE WHEN raw_icon IS NULL THEN '' ELSE format('/v1/assets/{}/logo', chart_id) END AS icon
FROM (SELECT *, unnest(versions) AS entry, generate_subscripts(versions, 1) AS place FROM catalog)
