-- objects: the newest copy of every exported cluster object.
pages AS (
    SELECT page_id, kind, CASE WHEN json_valid(body) THEN body::JSON -> '$.items' END AS items
    FROM cluster_lists
),
items AS (
    SELECT page_id, kind, unnest(items -> '$[*]') AS item, generate_subscripts(items -> '$[*]', 1) - 1 AS item_pos
    FROM pages
    WHERE json_type(items) = 'ARRAY'
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY kind, namespace, name) AS copies
    FROM (
        SELECT *, coalesce(item ->> '$.metadata.namespace', '') AS namespace, item ->> '$.metadata.name' AS name
        FROM items
    )
    WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY kind, namespace, name ORDER BY page_id DESC, item_pos DESC) = 1
)
