-- Elements of status-200 feed bodies that are whole JSON arrays, with 0-based positions.
accepted AS (
  SELECT fetch_id, body FROM feed_fetches
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
  SELECT fetch_id, i::INTEGER AS element_index, json_extract(body, '$[' || i || ']') AS e
  FROM accepted, range(0, CAST(json_array_length(body) AS BIGINT)) AS r(i)
),
feed_tx AS (
  SELECT fetch_id, element_index, e,
         CASE json_type(e, '$.transaction_id') WHEN 'VARCHAR' THEN json_extract_string(e, '$.transaction_id')
              WHEN 'BIGINT' THEN json_extract(e, '$.transaction_id')::VARCHAR
              WHEN 'UBIGINT' THEN json_extract(e, '$.transaction_id')::VARCHAR
              WHEN 'DOUBLE' THEN json_extract(e, '$.transaction_id')::VARCHAR END AS transaction_id,
         CASE json_type(e, '$.customer_id') WHEN 'VARCHAR' THEN json_extract_string(e, '$.customer_id')
              WHEN 'BIGINT' THEN json_extract(e, '$.customer_id')::VARCHAR
              WHEN 'UBIGINT' THEN json_extract(e, '$.customer_id')::VARCHAR
              WHEN 'DOUBLE' THEN json_extract(e, '$.customer_id')::VARCHAR END AS customer_id,
         CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
         CASE json_type(e, '$.product')
           WHEN 'ARRAY' THEN json_extract(e, '$.product')::VARCHAR
           WHEN 'OBJECT' THEN '[' || json_extract(e, '$.product')::VARCHAR || ']'
           WHEN 'VARCHAR' THEN CASE
             WHEN json_valid(json_extract_string(e, '$.product')) AND json_type(json_extract_string(e, '$.product')) = 'ARRAY' THEN json_extract_string(e, '$.product')
             WHEN json_valid(json_extract_string(e, '$.product')) AND json_type(json_extract_string(e, '$.product')) = 'OBJECT' THEN '[' || json_extract_string(e, '$.product') || ']'
           END
         END AS items
  FROM elements WHERE json_type(e) = 'OBJECT'
),
feed_items AS (
  SELECT t.*, i::INTEGER AS item_index, json_extract(items, '$[' || i || ']') AS x
  FROM feed_tx t, range(0, CAST(coalesce(json_array_length(items), 0) AS BIGINT)) AS r(i)
  WHERE NOT EXISTS (SELECT 1 FROM unnest(json_extract(items, '$[*]')) AS u(y) WHERE json_type(u.y) NOT IN ('OBJECT', 'NULL'))
),
feed_line_rows AS (
  SELECT fetch_id, element_index, item_index, transaction_id,
         CASE json_type(x, '$.name') WHEN 'VARCHAR' THEN json_extract_string(x, '$.name') END AS name,
         CASE WHEN json_type(x, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(x, '$.price')::DOUBLE END AS price,
         CASE WHEN json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                   AND json_extract(x, '$.quantity')::HUGEINT BETWEEN -2147483648 AND 2147483647
              THEN json_extract(x, '$.quantity')::INTEGER END AS quantity,
         customer_id, purchase_date
  FROM feed_items
)
