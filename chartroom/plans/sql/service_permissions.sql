WITH needs(action, verb, resource) AS (
    VALUES ('provision', 'create', 'serviceinstances'), ('deprovision', 'delete', 'serviceinstances'),
           ('bind', 'create', 'servicebindings'), ('unbind', 'delete', 'servicebindings'),
           ('resync_broker', 'patch', 'clusterservicebrokers'),
           ('view_instance', 'list', 'clusterserviceclasses'), ('view_instance', 'list', 'clusterserviceplans'),
           ('view_instance', 'list', 'serviceinstances'), ('view_instance', 'list', 'servicebindings')
),
reviewed AS (
    SELECT s.subject, s.namespace, n.action, n.verb || ' ' || n.resource AS need,
           EXISTS (
               FROM access_grants g
               WHERE g.subject = s.subject AND g.verb IN (n.verb, '*') AND g.resource IN (n.resource, '*')
                 AND g.api_group IN ('services.cluster.example', 'services.cluster.example/v1beta1', '*')
                 AND (g.namespace = '*' OR (g.namespace = s.namespace AND n.resource NOT LIKE 'cluster%'))
           ) AS covered
    FROM (SELECT DISTINCT subject, namespace FROM access_grants) s, needs n
)
SELECT subject, namespace, action, bool_and(covered) AS allowed,
       coalesce(list(need ORDER BY need) FILTER (NOT covered), []) AS missing
FROM reviewed
GROUP BY subject, namespace, action
