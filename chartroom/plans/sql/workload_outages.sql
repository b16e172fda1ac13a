WITH
-- include events
, conditions AS (
    SELECT api_version, kind, namespace, name, seq, event_time AT TIME ZONE 'UTC' AS seen_at,
           (doc ->> CASE kind WHEN 'DaemonSet' THEN '$.status.currentNumberScheduled'
                              ELSE '$.status.replicas' END)::DOUBLE AS desired,
           (doc ->> CASE kind WHEN 'Deployment' THEN '$.status.availableReplicas'
                              WHEN 'StatefulSet' THEN '$.status.readyReplicas'
                              ELSE '$.status.numberReady' END)::DOUBLE AS available,
           CASE WHEN state = 'deleted' THEN 'deleted'
                WHEN desired IS NOT DISTINCT FROM available THEN 'recovered'
                ELSE 'unready' END AS condition
    FROM events
    WHERE state <> 'error' AND kind IN ('Deployment', 'StatefulSet', 'DaemonSet')
),
runs AS (
    SELECT *, count(*) FILTER (condition <> 'unready') OVER in_order AS run,
           lead(condition, 1, 'open') OVER in_order AS next_condition, lead(seen_at) OVER in_order AS next_at
    FROM conditions
    WINDOW in_order AS (PARTITION BY api_version, kind, namespace, name ORDER BY seq)
)
SELECT min(seq) AS start_seq, api_version, kind, namespace, name, arg_min(seen_at, seq) AS started_at,
       count(*) AS n_events, arg_max(next_condition, seq) AS ending,
       epoch_us(arg_max_null(next_at, seq)) - epoch_us(started_at) AS duration_us
FROM runs
WHERE condition = 'unready'
GROUP BY api_version, kind, namespace, name, run
