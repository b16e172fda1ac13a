WITH stored AS (
    SELECT namespace, release_name, max(revision) AS current_revision, list(revision) AS revisions,
           arg_max(status, revision) AS current_status
    FROM releases
    GROUP BY ALL
)
SELECT DISTINCT op_id, action,
       CASE WHEN action = 'install' THEN CASE WHEN revisions IS NULL THEN 'ok' ELSE 'conflict' END
            WHEN action = 'rollback' AND target_revision IS NULL THEN 'unprocessable'
            WHEN revisions IS NULL THEN 'not_found'
            WHEN action = 'rollback' AND NOT list_contains(revisions, target_revision) THEN 'not_found'
            WHEN action = 'upgrade' AND current_status = 'DELETED' THEN 'deleted'
            ELSE 'ok' END AS outcome,
       current_revision
FROM release_ops LEFT JOIN stored USING (namespace, release_name)
WHERE succeeded IS NULL AND action IN ('install', 'upgrade', 'rollback', 'delete', 'test')
