WITH newest AS (
    SELECT * FROM releases QUALIFY revision = max(revision) OVER (PARTITION BY namespace, release_name)
),
targets AS (
    SELECT namespace, release_name, newest.revision AS current_revision,
           unnest(range(1, newest.revision)) AS revision
    FROM newest
    WHERE deleted_at IS NULL
)
SELECT namespace, release_name, revision AS target_revision, current_revision,
       revision = current_revision - 1 AS is_default, status IS NOT NULL AS stored,
       status AS target_status, chart_version AS target_chart_version
FROM targets LEFT JOIN releases USING (namespace, release_name, revision)
