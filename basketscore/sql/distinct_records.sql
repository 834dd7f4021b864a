-- The log with records of identical key and value bytes counted once.
batch_records AS (
  SELECT * FROM txn_log
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") = 1
)
