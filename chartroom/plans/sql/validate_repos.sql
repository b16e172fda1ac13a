WITH latest AS (
    SELECT * FROM index_fetches
    QUALIFY row_number() OVER (PARTITION BY repo_namespace, repo_name ORDER BY fetch_id DESC) = 1
),
judged AS (
    SELECT repo_namespace, repo_name, http_status, coalesce(content, ''::BLOB) AS bytes,
           regexp_replace(url, '^\s+|\s+$', '', 'g') AS clean_url,
           CASE WHEN NOT coalesce(regexp_matches(clean_url, '^https?://[^/]'), false) THEN 'bad_url'
                WHEN fetch_id IS NULL THEN 'not_fetched'
                WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status <> 200 THEN 'http_error'
                ELSE 'ok' END AS verdict
    FROM repos LEFT JOIN latest USING (repo_namespace, repo_name)
)
SELECT repo_namespace, repo_name,
       CASE WHEN verdict <> 'bad_url' THEN regexp_replace(clean_url, '/$', '') || '/index.yaml' END AS index_url,
       verdict, http_status,
       CASE WHEN verdict = 'ok' THEN sha256(bytes) END AS checksum,
       CASE WHEN verdict = 'ok' THEN octet_length(bytes) END AS size_bytes
FROM judged
