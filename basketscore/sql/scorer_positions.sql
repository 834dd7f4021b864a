-- Latest commit of each group per topic partition (latest time, then larger offset).
positions AS (
  SELECT group_id, topic, "partition", next_offset, committed_at
  FROM read_positions
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) = 1
)
