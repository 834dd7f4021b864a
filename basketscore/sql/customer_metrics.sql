-- Per customer of the log lines: latest date, days to 2024-08-26, line count, exact total.
metrics AS (
  SELECT customer_id,
         max(purchase_date) AS purchase_date,
         date_diff('day', max(purchase_date), DATE '2024-08-26') AS days,
         count(customer_id) AS frequency,
         sum(amount) AS total
  FROM lines
  GROUP BY customer_id
)
