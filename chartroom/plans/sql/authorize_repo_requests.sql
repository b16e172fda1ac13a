WITH requests AS (
    SELECT DISTINCT request_id, subject, action, repo_namespace, repo_name,
           has_auth_header OR has_custom_ca AS has_secret,
           coalesce(repo_namespace, '') = '' OR coalesce(repo_name, '') = '' AS nameless
    FROM catalog_requests
    WHERE action IN ('create_repo', 'delete_repo', 'resync_repo')
),
needs AS (
    SELECT request_id, subject, place, verb, 'apprepositories' AS resource, repo_namespace AS namespace
    FROM requests
    JOIN (VALUES ('create_repo', 1, 'create'), ('delete_repo', 1, 'get'), ('delete_repo', 2, 'delete'),
                 ('resync_repo', 1, 'get'), ('resync_repo', 2, 'update')) AS verbs(action, place, verb) USING (action)
    UNION ALL
    SELECT request_id, subject, 3, 'create', 'secrets', repo_namespace
    FROM requests
    WHERE action = 'create_repo' AND has_secret
    UNION ALL
    SELECT request_id, subject, 3, 'delete', 'secrets', 'edge-system'
    FROM requests JOIN repos USING (repo_namespace, repo_name)
    WHERE action = 'delete_repo' AND repo_namespace <> 'edge-system'
      AND (auth_header_ref IS NOT NULL OR custom_ca_ref IS NOT NULL)
),
lacking AS (
    SELECT request_id, list(concat_ws(' ', verb, resource, namespace) ORDER BY place) AS uncovered
    FROM needs n
    WHERE NOT EXISTS (
        FROM access_grants g
        WHERE g.subject = n.subject AND g.verb IN (n.verb, '*') AND g.resource IN (n.resource, '*')
          AND g.namespace IN (n.namespace, '*')
          AND if(n.resource = 'secrets', g.api_group IN ('', '*'),
                 g.api_group IN ('catalog.cluster.example', 'catalog.cluster.example/v1alpha1', '*'))
    )
    GROUP BY request_id
)
SELECT request_id, subject, action,
       CASE WHEN nameless THEN 'bad_request' WHEN uncovered IS NULL THEN 'allowed' ELSE 'forbidden' END AS verdict,
       if(nameless, [], coalesce(uncovered, [])) AS missing
FROM requests LEFT JOIN lacking USING (request_id)
