WITH
-- include objects
SELECT kind, namespace, name, page_id, item_pos::INTEGER AS item_pos, copies,
       coalesce(len(json_keys(item, '$.metadata.labels')), 0)::INTEGER AS n_labels,
       coalesce(json_array_length(item, '$.status.conditions'), 0)::INTEGER AS n_conditions
FROM objects
