WITH requests AS (
    SELECT DISTINCT op_id, namespace, release_name, nullif(target_revision, 0) AS target
    FROM release_ops
    WHERE succeeded IS NULL AND action = 'get'
),
stored AS (SELECT *, max(revision) OVER (PARTITION BY namespace, release_name) AS highest FROM releases)
SELECT op_id, coalesce(s.namespace, r.namespace) AS namespace, revision IS NOT NULL AS found,
       revision, status, chart_name, chart_version,
       CASE WHEN found THEN ltrim(coalesce(manifest, ''), chr(10)) END AS manifest
FROM requests r
LEFT JOIN stored s
  ON s.release_name = r.release_name AND r.namespace IN ('', s.namespace) AND revision = coalesce(target, highest)
