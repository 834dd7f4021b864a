-- The whole transaction log as one batch.
batch_records AS (SELECT * FROM txn_log)
