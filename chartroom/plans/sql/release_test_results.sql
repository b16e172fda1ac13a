WITH runs AS (
    SELECT DISTINCT op_id, namespace, release_name, test_output,
           op_id = max(op_id) OVER (PARTITION BY namespace, release_name) AS is_latest
    FROM release_ops
    WHERE succeeded IS NOT NULL AND action = 'test'
)
SELECT op_id, coalesce(line.status, 'UNKNOWN') AS status, namespace, release_name,
       list(coalesce(line.message, '') ORDER BY place) AS messages, is_latest
FROM (SELECT *, unnest(test_output) AS line, generate_subscripts(test_output, 1) AS place FROM runs)
GROUP BY ALL
