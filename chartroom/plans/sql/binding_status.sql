WITH
-- include objects
, conditions AS (
    SELECT namespace, name, unnest(item -> '$.status.conditions[*]') AS condition,
           generate_subscripts(item -> '$.status.conditions[*]', 1) AS place
    FROM objects
    WHERE kind = 'ServiceBinding'
),
newest AS (
    SELECT *, coalesce(condition ->> '$.lastTransitionTime', '') AS changed
    FROM conditions
    QUALIFY row_number() OVER (PARTITION BY namespace, name ORDER BY changed DESC, place DESC) = 1
)
SELECT namespace, name AS binding_name, coalesce(condition ->> '$.reason', '') AS reason,
       coalesce(condition ->> '$.message', '') AS message,
       try_cast(changed AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS changed_at
FROM objects LEFT JOIN newest USING (namespace, name)
WHERE kind = 'ServiceBinding'
