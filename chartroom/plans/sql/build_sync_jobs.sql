SELECT repo_namespace, repo_name,
       'apprepo-' || repo_namespace || '-sync-' || repo_name AS job_name,
       '*/10 * * * *' AS schedule,
       'OnFailure' AS restart_policy,
       ['repo-name=' || repo_name, 'repo-namespace=' || repo_namespace] AS labels,
       ['sync'] AS containers,
       ['sync', '--database-type=mongodb', '--database-url=localhost', '--database-user=root', '--database-name=charts',
        '--namespace=' || repo_namespace, repo_name, coalesce(url, '')] AS args,
       ['DB_PASSWORD'] || if(auth_header_ref IS NULL, [], ['AUTHORIZATION_HEADER']) AS env,
       if(custom_ca_ref IS NULL, [], [coalesce(custom_ca_ref.name, '')]) AS volumes,
       CASE WHEN auth_header_ref IS NOT NULL THEN coalesce(copy_name, auth_header_ref.name) END AS auth_secret,
       CASE WHEN custom_ca_ref IS NOT NULL THEN coalesce(copy_name, custom_ca_ref.name) END AS ca_secret
FROM (
    SELECT *, CASE WHEN repo_namespace <> 'edge-system' THEN repo_namespace || '-apprepo-' || repo_name END AS copy_name
    FROM repos
)
