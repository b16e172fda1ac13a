WITH
-- include catalog
, active AS (
    SELECT namespace, release_name, revision, chart_name, chart_version, coalesce(app_version, '') AS app_version
    FROM releases
    WHERE status IN ('DEPLOYED', 'FAILED')
    QUALIFY revision = max(revision) OVER (PARTITION BY namespace, release_name)
),
holders AS (
    SELECT chart_name, entry.version AS chart_version, coalesce(entry.app_version, '') AS app_version,
           repo_namespace, repo_name, latest_version, coalesce(versions[1].app_version, '') AS latest_app_version
    FROM (SELECT *, unnest(versions) AS entry FROM catalog)
),
parts AS (
    SELECT version, regexp_extract(
        version,
        '^v?((?:0|[1-9]\d*)(?:\.(?:0|[1-9]\d*)){2})'
        || '(?:-([0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*))?(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?$',
        ['core', 'pre']
    ) AS part
    FROM (SELECT chart_version AS version FROM active UNION SELECT latest_version FROM catalog)
),
-- Strict versions as lists of text that sort by precedence: padded numbers, then words, then "no pre-release".
precedence AS (
    SELECT version, [
        CASE WHEN piece = '' THEN '2' WHEN regexp_full_match(piece, '\d+') THEN lpad(piece, 99, '0')
             ELSE '1' || piece END
        FOR piece IN string_split(part.core || '.' || part.pre, '.')
    ] AS rank
    FROM parts
    WHERE part.core <> '' AND NOT regexp_matches(part.pre, '(^|\.)0\d+(\.|$)')
),
judged AS (
    SELECT active.*, repo_namespace, repo_name, latest_version, latest_app_version,
           CASE WHEN repo_name IS NULL THEN 'no_match'
                WHEN own.rank IS NULL OR bool_or(offered.rank IS NULL) OVER same_release THEN 'invalid_version'
                WHEN own.rank >= offered.rank THEN 'current'
                WHEN latest_app_version <> active.app_version THEN 'app_update'
                ELSE 'chart_update' END AS state
    FROM active
    LEFT JOIN holders USING (chart_name, chart_version, app_version)
    LEFT JOIN precedence own ON own.version = active.chart_version
    LEFT JOIN precedence offered ON offered.version = latest_version
    WINDOW same_release AS (PARTITION BY namespace, release_name)
    QUALIFY row_number() OVER (same_release ORDER BY offered.rank, repo_name, repo_namespace) = 1
)
SELECT namespace, release_name, revision, chart_name, chart_version, state,
       state IN ('no_match', 'current') AS up_to_date,
       CASE WHEN picked THEN repo_namespace ELSE '' END AS repo_namespace,
       CASE WHEN picked THEN repo_name ELSE '' END AS repo_name,
       CASE WHEN picked THEN latest_version ELSE '' END AS latest_version,
       CASE WHEN picked THEN latest_app_version ELSE '' END AS latest_app_version
FROM (SELECT *, state NOT IN ('no_match', 'invalid_version') AS picked FROM judged)
