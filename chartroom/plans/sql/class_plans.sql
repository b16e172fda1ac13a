WITH
-- include services
SELECT plan_name, class_name, class ->> '$.externalName' AS class_external_name, plan_label AS display_name,
       CASE WHEN json_type(plan, '$.externalMetadata.bullets') = 'ARRAY'
            THEN plan ->> '$.externalMetadata.bullets[*]'
            ELSE [plan ->> '$.description'] END AS bullets,
       free
FROM plans JOIN classes ON class_name = (plan ->> '$.clusterServiceClassRef.name')
