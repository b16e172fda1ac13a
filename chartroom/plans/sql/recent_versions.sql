SELECT repo_namespace, repo_name, chart_name, place::INTEGER AS position, entry.version,
       strftime(entry.created AT TIME ZONE 'UTC', '%b %-d, %Y') AS created_label,
       len(versions) > 5 AS has_more
FROM (SELECT *, unnest(versions) AS entry, generate_subscripts(versions, 1) AS place FROM charts)
WHERE place <= 5
