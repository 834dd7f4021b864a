-- Each UTC day of arrivals scored on its own: metrics, cuts and scores per batch_date.
day_lines AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date, lines.* FROM lines
),
day_metrics AS (
  SELECT batch_date, customer_id, max(purchase_date) AS purchase_date,
         date_diff('day', max(purchase_date), DATE '2024-08-26') AS days,
         count(customer_id) AS frequency, sum(amount) AS total
  FROM day_lines GROUP BY batch_date, customer_id
),
day_cuts AS (
  SELECT batch_date,
         quantile_disc(days, [0.25, 0.5, 0.75]) AS rq,
         quantile_disc(frequency, [0.25, 0.5, 0.75]) AS fq,
         quantile_disc(CAST(total AS DOUBLE), [0.25, 0.5, 0.75]) AS mq
  FROM day_metrics GROUP BY batch_date
),
day_scored AS (
  SELECT m.*,
         CASE WHEN days <= rq[1] THEN 4 WHEN days <= rq[2] THEN 3 WHEN days <= rq[3] THEN 2 ELSE 1 END AS recency_score,
         CASE WHEN frequency <= fq[1] THEN 1 WHEN frequency <= fq[2] THEN 2 WHEN frequency <= fq[3] THEN 3 ELSE 4 END AS frequency_score,
         CASE WHEN CAST(total AS DOUBLE) <= mq[1] THEN 1 WHEN CAST(total AS DOUBLE) <= mq[2] THEN 2 WHEN CAST(total AS DOUBLE) <= mq[3] THEN 3 ELSE 4 END AS monetary_score
  FROM day_metrics m LEFT JOIN day_cuts c USING (batch_date)
)
