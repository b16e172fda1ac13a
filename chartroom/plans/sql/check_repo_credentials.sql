WITH
-- include objects
, wanted AS (
    SELECT repo_namespace, repo_name, 'auth_header' AS credential, auth_header_ref AS reference FROM repos
    UNION ALL
    SELECT repo_namespace, repo_name, 'custom_ca', custom_ca_ref FROM repos
),
named AS (
    SELECT repo_namespace, repo_name, credential, reference.name AS secret_name, reference.key AS secret_key,
           if(repo_namespace = 'edge-system', reference.name, repo_namespace || '-apprepo-' || repo_name)
               AS sync_secret_name
    FROM wanted
    WHERE reference IS NOT NULL
),
secrets AS (
    SELECT namespace, name, json_keys(item, '$.data') AS keys FROM objects WHERE kind = 'Secret'
)
SELECT repo_namespace, repo_name, credential, secret_name, secret_key,
       CASE WHEN own.name IS NULL THEN 'no_secret'
            WHEN list_contains(own.keys, secret_key) THEN 'ok' ELSE 'no_key' END AS outcome,
       sync_secret_name,
       CASE WHEN synced.name IS NULL THEN 'no_secret'
            WHEN list_contains(synced.keys, secret_key) THEN 'ok' ELSE 'no_key' END AS sync_outcome
FROM named
LEFT JOIN secrets own ON own.namespace = repo_namespace AND own.name = secret_name
LEFT JOIN secrets synced ON synced.namespace = 'edge-system' AND synced.name = sync_secret_name
