-- Records at or after the rfm-scorer group's positions; partitions without a commit from the start.
batch_records AS (
  SELECT l.* FROM txn_log l
  LEFT JOIN (SELECT * FROM positions WHERE group_id = 'rfm-scorer') p
    ON l.topic = p.topic AND l."partition" = p."partition"
  WHERE p.next_offset IS NULL OR l."offset" >= p.next_offset
)
