WITH
-- include events
SELECT api_version, namespace, name, doc ->> '$.spec.type' AS service_type, doc ->> '$.spec.clusterIP' AS cluster_ip,
       CASE WHEN service_type = 'LoadBalancer'
            THEN coalesce(nullif(doc ->> '$.status.loadBalancer.ingress[0].hostname', ''),
                          nullif(doc ->> '$.status.loadBalancer.ingress[0].ip', ''), 'Pending')
            ELSE 'None' END AS external_ip,
       coalesce(array_to_string([
           concat_ws(':', p.port, nullif(p.nodePort, 0)) || '/' || coalesce(nullif(p.protocol, ''), 'TCP')
           FOR p IN from_json(
               json_extract(doc, '$.spec.ports'), '[{"port": "BIGINT", "nodePort": "BIGINT", "protocol": "VARCHAR"}]'
           )
       ], ', '), '') AS ports
FROM last_events
WHERE state = 'live' AND kind = 'Service'
