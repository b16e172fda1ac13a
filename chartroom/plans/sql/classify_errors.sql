WITH
-- include failures
SELECT op_id, action, code FROM failures
