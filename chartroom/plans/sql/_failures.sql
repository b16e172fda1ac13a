-- failures: each failed operation once, with the status code of its error.
failures AS (
    SELECT DISTINCT op_id, action, requested_at AT TIME ZONE 'UTC' AS failed_at,
           CASE WHEN contains(error, 'is still in use') OR contains(error, 'already exists') THEN 409
                WHEN contains(error, 'Unauthorized') OR contains(error, 'forbidden') THEN 403
                WHEN contains(error, 'not found') OR contains(error, 'no revision for release') THEN 404
                WHEN regexp_matches(error, '[rR]elease.*failed') THEN 422
                ELSE 500 END AS code
    FROM release_ops
    WHERE NOT succeeded
)
