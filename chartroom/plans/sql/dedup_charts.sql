WITH
-- include catalog
SELECT latest_digest, repo_namespace, repo_name, chart_name, latest_version,
       count(*) OVER (PARTITION BY latest_digest) AS copies
FROM catalog
QUALIFY row_number() OVER (PARTITION BY latest_digest ORDER BY chart_name, repo_name, repo_namespace) = 1
