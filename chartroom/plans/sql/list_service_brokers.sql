WITH
-- include services
, offers AS (
    SELECT class_name, class ->> '$.clusterServiceBrokerName' AS broker FROM classes
),
bindings AS (
    SELECT namespace, item ->> '$.spec.instanceRef.name' AS instance_name FROM objects WHERE kind = 'ServiceBinding'
)
SELECT name AS broker_name, item ->> '$.spec.url' AS url,
       coalesce(try_cast(item ->> '$.spec.relistRequests' AS BIGINT), 0) AS relist_requests,
       try_cast(item ->> '$.status.lastCatalogRetrievalTime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS refreshed_at,
       (SELECT count(*) FROM offers WHERE broker = name) AS n_classes,
       (SELECT count(*) FROM offers JOIN plans ON class_name = (plan ->> '$.clusterServiceClassRef.name')
        WHERE broker = name) AS n_plans,
       (SELECT count(*) FROM offers JOIN instances USING (class_name) WHERE broker = name) AS n_instances,
       (SELECT count(*) FROM offers JOIN instances USING (class_name) JOIN bindings USING (namespace, instance_name)
        WHERE broker = name) AS n_bindings
FROM objects
WHERE kind = 'ClusterServiceBroker'
