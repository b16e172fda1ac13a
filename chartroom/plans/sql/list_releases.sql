WITH queries (status_query, statuses) AS (
    VALUES ('', ['DEPLOYED', 'FAILED']),
           ('all', ['UNKNOWN', 'DEPLOYED', 'DELETED', 'FAILED', 'DELETING',
                    'PENDING_INSTALL', 'PENDING_UPGRADE', 'PENDING_ROLLBACK']),
           ('deleted,none,Deployed', ['DELETED', 'DEPLOYED']),
           ('pending,deleting', ['PENDING_INSTALL', 'PENDING_UPGRADE', 'PENDING_ROLLBACK', 'DELETING']),
           ('superseded', ['SUPERSEDED'])
),
newest AS (
    SELECT *
    FROM (SELECT status_query, unnest(statuses) AS status FROM queries) JOIN releases USING (status)
    QUALIFY revision = max(revision) OVER (PARTITION BY status_query, namespace, release_name)
)
SELECT status_query, namespace, release_name,
       row_number() OVER (PARTITION BY status_query ORDER BY release_name, namespace) AS position,
       revision, status, chart_name, chart_version, coalesce(chart_metadata.icon, '') AS icon
FROM newest
