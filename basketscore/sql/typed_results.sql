-- Result-table rows with typed columns; unreadable text gives NULL.
typed AS (
  SELECT transaction_id, customer_id,
         CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN TRY_CAST(substr(purchase_date, 1, 10) AS DATE) END AS purchase_date,
         TRY_CAST(total_price AS DOUBLE) AS total_price,
         TRY_CAST(recency_score AS INTEGER) AS recency_score,
         TRY_CAST(frequency_score AS INTEGER) AS frequency_score,
         TRY_CAST(monetary_score AS INTEGER) AS monetary_score,
         RFM_score
  FROM rfm_table
)
