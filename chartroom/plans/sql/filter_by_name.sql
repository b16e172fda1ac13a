WITH
-- include objects
, names AS (
    SELECT 'chart' AS entity, repo_namespace AS namespace, repo_name || '/' || chart_name AS name FROM charts
    UNION SELECT 'release', namespace, release_name FROM releases
    UNION SELECT 'instance', namespace, name FROM objects WHERE kind = 'ServiceInstance'
)
SELECT *
FROM (SELECT unnest(['CACHE', 'main/F', 'a.e', 'Ba', '']) AS filter_text, * FROM names)
WHERE contains(lower(name), lower(filter_text))
