WITH
-- include catalog
SELECT repo_namespace, repo_name, chart_name, chart_id, description, home, keywords, latest_version,
       versions[1].app_version AS latest_app_version,
       versions[1].digest AS latest_digest,
       versions[1].created AT TIME ZONE 'UTC' AS latest_created,
       CASE WHEN raw_icon IS NULL THEN '' ELSE format('/v1/assets/{}/logo', chart_id) END AS icon,
       format('/v1/charts/{}', chart_id) AS self_link,
       format('/v1/assets/{}/versions/{}/README.md', chart_id, latest_version) AS readme_link,
       format('/v1/assets/{}/versions/{}/values.yaml', chart_id, latest_version) AS values_link
FROM catalog
