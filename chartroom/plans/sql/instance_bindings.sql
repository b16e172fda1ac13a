WITH
-- include services
, bindings AS (
    SELECT namespace, name AS binding_name, item ->> '$.spec.instanceRef.name' AS instance_name,
           item ->> '$.spec.secretName' AS secret_name
    FROM objects
    WHERE kind = 'ServiceBinding'
),
secrets AS (
    SELECT namespace, name AS secret_name, coalesce(list_sort(json_keys(item, '$.data')), []) AS secret_keys
    FROM objects
    WHERE kind = 'Secret'
)
SELECT namespace, binding_name, instance_name, class_name, secret_name,
       secret_keys IS NOT NULL AS secret_found, secret_keys
FROM bindings
JOIN instances USING (namespace, instance_name)
JOIN classes USING (class_name)
LEFT JOIN secrets USING (namespace, secret_name)
WHERE (class ->> '$.bindable') = 'true'
