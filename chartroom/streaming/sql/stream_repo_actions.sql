WITH
-- include events
, changes AS (
    SELECT seq, namespace, name, event_type, doc ->> '$.spec.url' AS url,
           coalesce((doc ->> '$.spec.resyncRequests')::DOUBLE, 0) AS resyncs
    FROM events
    WHERE kind = 'AppRepository' AND state <> 'error'
)
SELECT seq, namespace AS repo_namespace, name AS repo_name,
       CASE event_type WHEN 'DELETED' THEN 'cleanup' ELSE 'sync' END AS action, url
FROM changes
WINDOW in_order AS (PARTITION BY namespace, name ORDER BY seq)
QUALIFY event_type <> 'MODIFIED'
     OR lag(event_type, 1, 'DELETED') OVER in_order = 'DELETED'
     OR coalesce(url, '') <> coalesce(lag(url) OVER in_order, '')
     OR resyncs <> lag(resyncs) OVER in_order
