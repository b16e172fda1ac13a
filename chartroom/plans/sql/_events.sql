-- events: each watch event once, with its body as JSON if it shows a live object.
events AS (
    SELECT *, CASE WHEN state = 'live' THEN body::JSON END AS doc
    FROM (
        SELECT DISTINCT *,
               CASE WHEN event_type = 'DELETED' THEN 'deleted'
                    WHEN event_type <> 'ERROR' AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'live'
                    ELSE 'error' END AS state
        FROM watch_events
    )
),
last_events AS (
    SELECT * FROM events QUALIFY seq = max(seq) OVER (PARTITION BY api_version, kind, namespace, name)
)
