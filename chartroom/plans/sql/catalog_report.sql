SELECT repo_namespace, repo_name, chart_name, '/charts/' || repo_name || '/' || chart_name AS link,
       CASE WHEN length(description) > 90 THEN regexp_replace(description[1:91], ' ?[^ ]*$', '') || '...'
            ELSE coalesce(description, '') END AS short_description,
       coalesce(nullif(versions[1].app_version, ''), '-') AS app_version,
       [coalesce('mailto:' || nullif(person.email, ''), person.name, '')
        FOR person IN coalesce(maintainers, [])] AS maintainer_links
FROM charts
