WITH
-- include services
, brokers AS (
    SELECT name, item ->> '$.status.lastCatalogRetrievalTime' AS refreshed
    FROM objects
    WHERE kind = 'ClusterServiceBroker'
),
described AS (
    SELECT *, class ->> '$.externalName' AS external_name, class ->> '$.clusterServiceBrokerName' AS broker_name,
           json_type(class, '$.externalMetadata') = 'OBJECT' AS has_metadata
    FROM classes
)
SELECT class_name,
       row_number() OVER (ORDER BY icu_sort_key(coalesce(external_name, ''), 'en'), class_name) AS position,
       external_name, broker_name,
       CASE WHEN has_metadata THEN class ->> '$.externalMetadata.displayName' ELSE external_name END
           AS display_name,
       class ->> CASE WHEN has_metadata THEN '$.externalMetadata.longDescription' ELSE '$.description' END
           AS description,
       class ->> '$.externalMetadata.imageUrl' AS image_url,
       try_cast(refreshed AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS broker_refreshed_at
FROM described LEFT JOIN brokers ON brokers.name = broker_name
