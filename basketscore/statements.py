"""What the jobs return, stated as DuckDB SQL over the same tables.

They are independent restatements used to test the Spark jobs: the tables are
registered as DuckDB views under their names and each statement's rows are compared
with the job's rows. The fragments in ``sql/`` are common table expressions that
the statements compose.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def fragment(name: str) -> str:
    """The text of ``sql/<name>.sql`` without its comment lines."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_fragments(*names: str, select: str) -> str:
    """``WITH <fragments> <select>``."""
    return "WITH " + ",\n".join(fragment(n) for n in names) + "\n" + select


_SCORED = ("all_records", "log_lines", "customer_metrics", "quartile_cuts", "customer_scores")

RESULT_SELECT = """SELECT customer_id, purchase_date, CAST(total AS DOUBLE) AS total_price,
       recency_score, frequency_score, monetary_score,
       concat(recency_score, frequency_score, monetary_score) AS RFM_score
FROM scored WHERE customer_id IS NOT NULL"""


#: Flagship scores of every non-NULL customer of the log.
CUSTOMER_RFM_SCORES_SQL = with_fragments(*_SCORED, select=RESULT_SELECT)

#: One row per purchased item of every log record.
LOG_LINE_ITEMS_SQL = with_fragments(
    "all_records", "log_lines",
    select='SELECT "partition", "offset", item_index, customer_id, purchase_date, name, price, quantity, amount FROM lines',
)

#: Per-customer metrics in one pass, NULL customer included.
CUSTOMER_METRICS_SQL = with_fragments(
    "all_records", "log_lines", "customer_metrics",
    select="SELECT customer_id, purchase_date, days, frequency, CAST(total AS DOUBLE) AS total_price FROM metrics",
)

#: Latest valid purchase date per customer.
LAST_PURCHASE_SQL = with_fragments(
    "all_records", "log_lines", select="SELECT customer_id, max(purchase_date) AS purchase_date FROM lines GROUP BY customer_id"
)

#: Purchased lines per customer.
LINE_FREQUENCY_SQL = with_fragments(
    "all_records", "log_lines", select="SELECT customer_id, count(customer_id) AS frequency FROM lines GROUP BY customer_id"
)

#: Exact sum of cent-rounded line amounts per customer.
MONETARY_TOTAL_SQL = with_fragments(
    "all_records", "log_lines", select="SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS total_price FROM lines GROUP BY customer_id"
)

#: Exact quartile cut points of the three metrics.
QUARTILE_CUTS_SQL = with_fragments(
    "all_records", "log_lines", "customer_metrics", "quartile_cuts",
    select="""SELECT 'recency' AS metric, CAST(rq[1] AS DOUBLE) AS cut1, CAST(rq[2] AS DOUBLE) AS cut2, CAST(rq[3] AS DOUBLE) AS cut3 FROM cuts
UNION ALL SELECT 'frequency', CAST(fq[1] AS DOUBLE), CAST(fq[2] AS DOUBLE), CAST(fq[3] AS DOUBLE) FROM cuts
UNION ALL SELECT 'monetary', mq[1], mq[2], mq[3] FROM cuts""",
)

#: Recency score per customer.
RECENCY_SCORES_SQL = with_fragments(
    *_SCORED, select="SELECT customer_id, days, recency_score FROM scored WHERE customer_id IS NOT NULL"
)

#: Frequency score per customer.
FREQUENCY_SCORES_SQL = with_fragments(
    *_SCORED, select="SELECT customer_id, frequency, frequency_score FROM scored WHERE customer_id IS NOT NULL"
)

#: Monetary score per customer.
MONETARY_SCORES_SQL = with_fragments(
    *_SCORED,
    select="SELECT customer_id, CAST(total AS DOUBLE) AS total_price, monetary_score FROM scored WHERE customer_id IS NOT NULL",
)

#: Customers, money and share of customers per RFM code.
SEGMENT_SUMMARY_SQL = with_fragments(
    *_SCORED,
    select="""SELECT RFM_score, count(*) AS customers, CAST(sum(total) AS DOUBLE) AS total_price,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT *, concat(recency_score, frequency_score, monetary_score) AS RFM_score FROM scored WHERE customer_id IS NOT NULL)
GROUP BY RFM_score""",
)

#: Flagship scores of the shared order tables (each order one transaction).
ORDER_RFM_SCORES_SQL = """WITH c AS (
  SELECT CAST(o_custkey AS VARCHAR) AS customer_id,
         CAST(max(o_orderdate) AS DATE) AS purchase_date,
         date_diff('day', CAST(max(o_orderdate) AS DATE), DATE '2024-08-26') AS r,
         count(o_custkey) AS f,
         sum(CAST(round(l_quantity * p_retailprice, 2) AS DECIMAL(18,2))) AS m
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
  GROUP BY 1
), q AS (
  SELECT quantile_disc(r, [0.25, 0.5, 0.75]) AS rq,
         quantile_disc(f, [0.25, 0.5, 0.75]) AS fq,
         quantile_disc(m, [0.25, 0.5, 0.75]) AS mq
  FROM c
), s AS (
  SELECT customer_id, purchase_date, CAST(m AS DOUBLE) AS total_price,
         CASE WHEN r <= rq[1] THEN 4 WHEN r <= rq[2] THEN 3 WHEN r <= rq[3] THEN 2 ELSE 1 END AS recency_score,
         CASE WHEN f <= fq[1] THEN 1 WHEN f <= fq[2] THEN 2 WHEN f <= fq[3] THEN 3 ELSE 4 END AS frequency_score,
         CASE WHEN m <= mq[1] THEN 1 WHEN m <= mq[2] THEN 2 WHEN m <= mq[3] THEN 3 ELSE 4 END AS monetary_score
  FROM c CROSS JOIN q
)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS RFM_score FROM s WHERE customer_id IS NOT NULL"""

#: Scores of the records at or after the scorer group's positions, cuts from that batch.
RESUMED_RFM_SCORES_SQL = with_fragments(
    "scorer_positions", "unread_records", "log_lines", "customer_metrics", "quartile_cuts", "customer_scores",
    select=RESULT_SELECT,
)

#: Each group's position per topic partition and its unread retained records.
CONSUMER_POSITIONS_SQL = with_fragments(
    "scorer_positions",
    select="""SELECT p.group_id, p.topic, p."partition", p.next_offset, p.committed_at,
       (SELECT count(*) FROM txn_log l WHERE l.topic = p.topic AND l."partition" = p."partition" AND l."offset" >= p.next_offset) AS unread
FROM positions p""",
)

#: Records sent more than once with identical key and value bytes.
LOG_RESENDS_SQL = """SELECT decode(key) AS key, CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
       count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM txn_log GROUP BY key, value HAVING count(*) > 1"""

#: Records that yield no line item, with the reason.
LOG_QUARANTINE_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT "partition", "offset", decode(key) AS key,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_object THEN 'not_object' ELSE 'no_items' END AS reason
FROM readable
WHERE value IS NULL OR NOT is_object OR coalesce(json_array_length(good_items), 0) = 0""",
)

#: The result table with typed columns.
TYPED_RESULTS_SQL = with_fragments("typed_results", select="SELECT * FROM typed")

#: The latest result row of each customer.
LATEST_SCORES_SQL = with_fragments(
    "typed_results",
    select="SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) = 1",
)

#: Result rows equal in all columns but the id.
RETRY_DUPLICATES_SQL = """SELECT customer_id, purchase_date, total_price, recency_score, frequency_score, monetary_score, RFM_score,
       count(*) AS copies, min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM rfm_table
GROUP BY customer_id, purchase_date, total_price, recency_score, frequency_score, monetary_score, RFM_score
HAVING count(*) > 1"""

#: Moves between RFM codes from each customer's previous to latest distinct stored row.
SCORE_MIGRATION_SQL = """WITH d AS (
  SELECT customer_id, RFM_score, min(transaction_id) AS id FROM rfm_table
  GROUP BY customer_id, purchase_date, total_price, recency_score, frequency_score, monetary_score, RFM_score
), r AS (
  SELECT customer_id, RFM_score, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn FROM d
)
SELECT a.RFM_score AS from_code, b.RFM_score AS to_code, count(*) AS customers
FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.rn = 2 AND b.rn = 1
GROUP BY 1, 2"""

#: Fetches and elements that cannot be published, with the reason.
FEED_QUARANTINE_SQL = with_fragments(
    "feed_elements",
    select="""SELECT fetch_id, -1 AS element_index, CASE WHEN http_status <> 200 THEN 'bad_status' ELSE 'bad_body' END AS reason
FROM feed_fetches WHERE fetch_id NOT IN (SELECT fetch_id FROM accepted)
UNION ALL
SELECT fetch_id, element_index, 'no_transaction_id' FROM elements
WHERE json_type(e) <> 'OBJECT' OR json_type(e, '$.transaction_id') IS NULL OR json_type(e, '$.transaction_id') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')""",
)

#: One row per item of the accepted feed bodies.
FEED_LINES_SQL = with_fragments("feed_elements", select="SELECT * FROM feed_line_rows")

#: Feed lines with a transaction id per customer.
FEED_FREQUENCY_SQL = with_fragments(
    "feed_elements", select="SELECT customer_id, count(transaction_id) AS frequency FROM feed_line_rows GROUP BY customer_id"
)

#: Flagship scores with re-sent records (identical key and value) counted once.
DISTINCT_RECORD_SCORES_SQL = with_fragments(
    "distinct_records", "log_lines", "customer_metrics", "quartile_cuts", "customer_scores", select=RESULT_SELECT
)

#: Scores of each UTC day of arrivals, cuts from that day only.
DAILY_BATCH_SCORES_SQL = with_fragments(
    "all_records", "log_lines", "daily_scores",
    select="""SELECT batch_date, customer_id, purchase_date, CAST(total AS DOUBLE) AS total_price,
       recency_score, frequency_score, monetary_score,
       concat(recency_score, frequency_score, monetary_score) AS RFM_score
FROM day_scored WHERE customer_id IS NOT NULL""",
)

#: Each distinct raw purchase-date text and the date it denotes.
PURCHASE_DATES_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT DISTINCT date_text AS raw,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS purchase_date
FROM transactions WHERE date_text IS NOT NULL""",
)

#: Every record with key and value decoded as text.
DECODED_LOG_SQL = """SELECT decode(key) AS key, CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
       topic, "partition", "offset", "timestamp" FROM txn_log"""

#: Records per lag bucket between purchase day and arrival day (UTC).
ARRIVAL_LAG_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT lag, count(*) AS records, min(lag_days) AS min_days, max(lag_days) AS max_days FROM (
  SELECT lag_days,
         CASE WHEN lag_days IS NULL THEN 'no_date' WHEN lag_days < 0 THEN 'future' WHEN lag_days = 0 THEN 'same_day'
              WHEN lag_days <= 3 THEN '1-3_days' WHEN lag_days <= 30 THEN '4-30_days'
              WHEN lag_days <= 365 THEN '31-365_days' ELSE 'over_a_year' END AS lag
  FROM (
    SELECT date_diff('day',
             CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END,
             CAST(timezone('UTC', "timestamp") AS DATE)) AS lag_days
    FROM transactions
  )
) GROUP BY lag""",
)

#: Customer ids written in more than one way, by normalized id.
CUSTOMER_ID_VARIANTS_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT customer, list_sort(list(DISTINCT customer_id)) AS variants, count(*) AS records FROM (
  SELECT customer_id,
         CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+')
              THEN regexp_replace(trim(customer_id), '^0+([0-9])', '\\1') ELSE trim(customer_id) END AS customer
  FROM transactions WHERE customer_id IS NOT NULL
) GROUP BY customer HAVING count(DISTINCT customer_id) > 1""",
)

#: Pairs of product names that share a record, with confidence and lift.
PRODUCT_PAIRS_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT a.name AS name_a, b.name AS name_b, count(*) AS baskets,
       count(*) / any_value(na.n) AS confidence_ab, count(*) / any_value(nb.n) AS confidence_ba,
       count(*) * CAST((SELECT count(DISTINCT ("partition", "offset")) FROM lines WHERE name IS NOT NULL) AS DOUBLE)
         / (any_value(na.n) * CAST(any_value(nb.n) AS DOUBLE)) AS lift
FROM (SELECT DISTINCT "partition", "offset", name FROM lines) a
JOIN (SELECT DISTINCT "partition", "offset", name FROM lines) b
  ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.name < b.name
JOIN (SELECT name, count(DISTINCT ("partition", "offset")) AS n FROM lines GROUP BY name) na ON na.name = a.name
JOIN (SELECT name, count(DISTINCT ("partition", "offset")) AS n FROM lines GROUP BY name) nb ON nb.name = b.name
GROUP BY a.name, b.name""",
)

#: Sales of every product per RFM code.
SEGMENT_PRODUCTS_SQL = with_fragments(
    *_SCORED,
    select="""SELECT concat(recency_score, frequency_score, monetary_score) AS RFM_score, name,
       count(DISTINCT customer_id) AS customers, count(*) AS lines, sum(quantity) AS quantity, sum(amount) AS sales
FROM lines JOIN scored USING (customer_id) GROUP BY 1, 2""",
)

#: Customers whose latest stored code differs from the flagship scores.
SCORE_CHANGES_SQL = with_fragments(
    *_SCORED,
    select="""SELECT customer_id, old_code, new_code FROM (
  SELECT customer_id, RFM_score AS old_code FROM rfm_table
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) = 1
) FULL JOIN (
  SELECT customer_id, concat(recency_score, frequency_score, monetary_score) AS new_code FROM scored WHERE customer_id IS NOT NULL
) USING (customer_id) WHERE old_code IS DISTINCT FROM new_code""",
)

#: Sales per purchase day over the whole log.
DAILY_SALES_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT purchase_date, count(DISTINCT ("partition", "offset")) AS transactions, count(*) AS lines,
       count(DISTINCT customer_id) AS buyers, sum(amount) AS sales
FROM lines GROUP BY purchase_date""",
)

#: Buyers and sales per first-purchase month and months after it.
COHORT_RETENTION_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(cohort_size) AS share, sum(amount) AS sales
FROM (
  SELECT customer_id, amount, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM lines WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
) JOIN (
  SELECT customer_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM (SELECT customer_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort_month FROM lines
        WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY customer_id)
) USING (customer_id) GROUP BY 1, 2""",
)

#: The latest readable version of every transaction that is not cancelled.
CURRENT_TRANSACTIONS_SQL = with_fragments(
    "all_records", "log_lines",
    select="""SELECT v."partition", decode(v.key) AS key, v."offset", v."timestamp", v.customer_id,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS purchase_date,
       coalesce(json_array_length(good_items), 0) AS lines, total_price
FROM (
  SELECT * FROM readable WHERE value IS NULL OR is_object
  QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
) v
LEFT JOIN (SELECT "partition", "offset", sum(amount) AS total_price FROM lines GROUP BY ALL) s
  ON s."partition" = v."partition" AND s."offset" = v."offset"
WHERE v.value IS NOT NULL""",
)
