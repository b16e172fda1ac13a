WITH
-- include events
SELECT api_version, kind, namespace, name, seq, event_time AT TIME ZONE 'UTC' AS event_time, state,
       CASE WHEN state = 'live' THEN body END AS body, error
FROM last_events
