WITH
-- include objects
SELECT subject, o.name AS namespace, bool_or(g.namespace = '*') AS everywhere
FROM access_grants g JOIN objects o ON g.namespace IN (o.name, '*')
WHERE o.kind = 'Namespace' AND verb IN ('get', '*') AND api_group IN ('', '*') AND resource IN ('secrets', '*')
GROUP BY subject, o.name
