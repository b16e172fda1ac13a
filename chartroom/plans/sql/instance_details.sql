WITH
-- include services
SELECT namespace, instance_name, coalesce(nullif(class ->> '$.externalName', ''), '-') AS class_label,
       class ->> '$.clusterServiceBrokerName' AS broker_name, class ->> '$.externalMetadata.imageUrl' AS icon,
       instance ->> '$.spec.clusterServicePlanExternalName' AS plan_external_name, plan_label, free
FROM instances LEFT JOIN classes USING (class_name) LEFT JOIN plans USING (plan_name)
