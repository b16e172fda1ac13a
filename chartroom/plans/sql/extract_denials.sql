WITH messages AS (
    SELECT DISTINCT op_id, error,
           'User ".*?" cannot (.*?) resource "(.*?)" in API group "(.*?)"(?: in the namespace "(.*?)")?' AS form
    FROM release_ops
),
denials AS (
    SELECT op_id,
           unnest(regexp_extract_all(error, form, 1)) AS verb,
           unnest(regexp_extract_all(error, form, 2)) AS resource,
           unnest(regexp_extract_all(error, form, 3)) AS api_group,
           coalesce(unnest(regexp_extract_all(error, form, 4)), '') AS namespace,
           generate_subscripts(regexp_extract_all(error, form), 1) AS place
    FROM messages
)
SELECT op_id, namespace, api_group, resource, namespace = '' AS cluster_wide, list(verb ORDER BY place) AS verbs
FROM (SELECT * EXCLUDE (place), min(place) AS place FROM denials GROUP BY ALL)
GROUP BY ALL
