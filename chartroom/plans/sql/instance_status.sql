WITH
-- include services
, reasons AS (
    SELECT namespace, instance_name, instance ->> '$.status.conditions[0].reason' AS reason,
           lower(reason[1]) || reason[2:] AS label
    FROM instances
)
SELECT namespace, instance_name, reason,
       CASE WHEN contains(reason, 'Provisioning') THEN 'Provisioning'
            WHEN contains(reason, 'Provisioned') OR contains(reason, 'Success') THEN 'Provisioned'
            WHEN contains(reason, 'Failed') OR contains(reason, 'Error') THEN 'Failed'
            WHEN contains(reason, 'Deprovisioning') THEN 'Deprovisioning'
            ELSE 'Unknown' END AS status,
       coalesce(contains(lower(reason), 'provisioning'), false) AS pending,
       CASE WHEN contains(label, 'Provisioned') OR contains(label, 'Success') THEN 'Provisioned'
            WHEN contains(label, 'Failed') OR contains(label, 'Error') THEN 'Failed'
            ELSE label END AS list_label
FROM reasons
