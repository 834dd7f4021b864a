-- One row per purchased item of every record of batch_records (DuckDB).
-- Values are read as JSON objects; product may be an array, a lone object or a
-- string holding either; amounts are rounded half-up to cents on the shortest
-- decimal text of the double product.
records AS (
  SELECT "partition", "offset", "timestamp", key, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM batch_records
),
objects AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o
  FROM records
),
transactions AS (
  SELECT "partition", "offset", "timestamp", key, value, o IS NOT NULL AS is_object,
         CASE json_type(o, '$.customer_id')
           WHEN 'VARCHAR' THEN json_extract_string(o, '$.customer_id')
           WHEN 'BIGINT' THEN json_extract(o, '$.customer_id')::VARCHAR
           WHEN 'UBIGINT' THEN json_extract(o, '$.customer_id')::VARCHAR
           WHEN 'DOUBLE' THEN json_extract(o, '$.customer_id')::VARCHAR
         END AS customer_id,
         CASE WHEN json_type(o, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(o, '$.purchase_date') END AS date_text,
         json_extract(o, '$.product') AS pj
  FROM objects
),
products AS (
  SELECT *,
         CASE json_type(pj)
           WHEN 'ARRAY' THEN pj::VARCHAR
           WHEN 'OBJECT' THEN '[' || pj::VARCHAR || ']'
           WHEN 'VARCHAR' THEN CASE
             WHEN json_valid(json_extract_string(pj, '$')) AND json_type(json_extract_string(pj, '$')) = 'ARRAY' THEN json_extract_string(pj, '$')
             WHEN json_valid(json_extract_string(pj, '$')) AND json_type(json_extract_string(pj, '$')) = 'OBJECT' THEN '[' || json_extract_string(pj, '$') || ']'
           END
         END AS items
  FROM transactions
),
readable AS (
  -- an element that is neither an object nor null makes the whole list unreadable
  SELECT *, CASE WHEN items IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM unnest(json_extract(items, '$[*]')) AS e(x)
           WHERE json_type(e.x) NOT IN ('OBJECT', 'NULL')) THEN items END AS good_items
  FROM products
),
elements AS (
  SELECT "partition", "offset", "timestamp", key, value, customer_id, date_text,
         i AS item_index, json_extract(good_items, '$[' || i || ']') AS e
  FROM readable, range(0, CAST(coalesce(json_array_length(good_items), 0) AS BIGINT)) AS r(i)
),
typed AS (
  SELECT "partition", "offset", "timestamp", key, value, item_index::INTEGER AS item_index, customer_id,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS purchase_date,
         CASE json_type(e, '$.name') WHEN 'VARCHAR' THEN json_extract_string(e, '$.name')
              WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.name')::VARCHAR END AS name,
         CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(e, '$.price')::DOUBLE END AS price,
         CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT')
                   AND json_extract(e, '$.quantity')::HUGEINT BETWEEN -2147483648 AND 2147483647
              THEN json_extract(e, '$.quantity')::INTEGER END AS quantity
  FROM elements
),
lines AS (
  SELECT *,
         CASE WHEN isfinite(quantity * price)
              THEN TRY_CAST(round(TRY_CAST(CAST(quantity * price AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) END AS amount
  FROM typed
)
