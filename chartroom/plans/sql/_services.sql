-- include objects
, classes AS (
    SELECT name AS class_name, item -> '$.spec' AS class FROM objects WHERE kind = 'ClusterServiceClass'
),
plans AS (
    SELECT name AS plan_name, item -> '$.spec' AS plan,
           CASE WHEN json_type(item, '$.spec.externalMetadata') = 'OBJECT'
                THEN item ->> '$.spec.externalMetadata.displayName'
                ELSE item ->> '$.spec.externalName' END AS plan_label,
           coalesce((item ->> '$.spec.free') = 'true', false) AS free
    FROM objects
    WHERE kind = 'ClusterServicePlan'
),
instances AS (
    SELECT namespace, name AS instance_name, item AS instance,
           item ->> '$.spec.clusterServiceClassRef.name' AS class_name,
           item ->> '$.spec.clusterServicePlanRef.name' AS plan_name
    FROM objects
    WHERE kind = 'ServiceInstance'
)
