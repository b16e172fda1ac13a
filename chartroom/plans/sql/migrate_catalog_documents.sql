-- The round trip through documents must give back exactly what the tables hold.
WITH
-- include catalog
SELECT c.repo_namespace, c.repo_name, c.chart_name, chart_id, description, keywords,
       [person.name FOR person IN maintainers] AS maintainer_names,
       sha256(raw_icon) AS icon_sha256,
       [entry.version FOR entry IN c.versions] AS versions,
       c.versions[1].created AT TIME ZONE 'UTC' AS latest_created,
       f.readme AS latest_readme
FROM catalog c
LEFT JOIN chart_files f
  ON f.repo_namespace = c.repo_namespace AND f.repo_name = c.repo_name
 AND f.chart_name = c.chart_name AND f.version = c.latest_version
