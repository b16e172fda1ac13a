WITH
-- include events
SELECT api_version, kind, namespace, name,
       coalesce((doc ->> CASE kind WHEN 'DaemonSet' THEN '$.status.currentNumberScheduled'
                                   ELSE '$.status.replicas' END)::INTEGER, 0) AS desired,
       CASE WHEN kind <> 'DaemonSet' THEN coalesce((doc ->> '$.status.updatedReplicas')::INTEGER, 0) END
           AS up_to_date,
       coalesce((doc ->> CASE kind WHEN 'Deployment' THEN '$.status.availableReplicas'
                                   WHEN 'StatefulSet' THEN '$.status.readyReplicas'
                                   ELSE '$.status.numberReady' END)::INTEGER, 0) AS available
FROM last_events
WHERE state = 'live' AND kind IN ('Deployment', 'StatefulSet', 'DaemonSet')
