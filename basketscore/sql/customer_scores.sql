-- Scores of every metric row against the cuts; NULL values and cuts take the last branch.
scored AS (
  SELECT metrics.*,
         CASE WHEN days <= rq[1] THEN 4 WHEN days <= rq[2] THEN 3 WHEN days <= rq[3] THEN 2 ELSE 1 END AS recency_score,
         CASE WHEN frequency <= fq[1] THEN 1 WHEN frequency <= fq[2] THEN 2 WHEN frequency <= fq[3] THEN 3 ELSE 4 END AS frequency_score,
         CASE WHEN CAST(total AS DOUBLE) <= mq[1] THEN 1 WHEN CAST(total AS DOUBLE) <= mq[2] THEN 2 WHEN CAST(total AS DOUBLE) <= mq[3] THEN 3 ELSE 4 END AS monetary_score
  FROM metrics, cuts
)
