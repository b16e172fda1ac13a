WITH answers AS (
    SELECT request_id, action, icon_content_type,
           CASE action WHEN 'icon' THEN raw_icon
                       WHEN 'readme' THEN encode(nullif(readme, ''))
                       WHEN 'values' THEN encode(values_yaml)
                       WHEN 'schema' THEN encode(schema_json) END AS content
    FROM (SELECT DISTINCT * FROM catalog_requests WHERE action IN ('readme', 'values', 'schema', 'icon'))
    LEFT JOIN charts USING (repo_namespace, repo_name, chart_name)
    LEFT JOIN chart_files USING (repo_namespace, repo_name, chart_name, version)
)
SELECT request_id, action, content IS NOT NULL AS found, octet_length(content) AS size_bytes,
       sha256(content) AS sha256,
       CASE WHEN action = 'icon' AND found THEN icon_content_type END AS content_type
FROM answers
