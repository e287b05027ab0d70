"""DuckDB SQL stating what some reports return, over the tables registered as views by name.

Each statement is written independently of the Spark code, in a second
engine, and the tests compare the two. The session time zone must be UTC.
Doubles enter decimals through their shortest text and decimal results leave
through text, so both conversions are correctly rounded, as in Spark.
"""

from __future__ import annotations

# Decodable sale messages: one JSON object, only the twelve sale keys, each of an allowed JSON type.
DECODED_SALES = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp", key, value, try(decode(value)) AS text FROM sale_messages
), valid AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS t FROM raw
), obj AS (
  SELECT *, coalesce(json_type(t) = 'OBJECT' AND rtrim(t) LIKE '%}', false) AS is_obj FROM valid
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_keys(t) END AS keys,
    CASE WHEN is_obj THEN json_type(t, '$.transactionId') END AS j_id,
    CASE WHEN is_obj THEN json_type(t, '$.productId') END AS j_pid,
    CASE WHEN is_obj THEN json_type(t, '$.productName') END AS j_pname,
    CASE WHEN is_obj THEN json_type(t, '$.productCategory') END AS j_cat,
    CASE WHEN is_obj THEN json_type(t, '$.productPrice') END AS j_price,
    CASE WHEN is_obj THEN json_type(t, '$.productQuantity') END AS j_qty,
    CASE WHEN is_obj THEN json_type(t, '$.productBrand') END AS j_brand,
    CASE WHEN is_obj THEN json_type(t, '$.totalAmount') END AS j_total,
    CASE WHEN is_obj THEN json_type(t, '$.currency') END AS j_cur,
    CASE WHEN is_obj THEN json_type(t, '$.customerId') END AS j_cust,
    CASE WHEN is_obj THEN json_type(t, '$.transactionDate') END AS j_date,
    CASE WHEN is_obj THEN json_type(t, '$.paymentMethod') END AS j_pay
  FROM obj
), judged AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN len(list_filter(keys, lambda k: NOT list_contains(['transactionId', 'productId', 'productName',
           'productCategory', 'productPrice', 'productQuantity', 'productBrand', 'totalAmount', 'currency',
           'customerId', 'transactionDate', 'paymentMethod'], k))) > 0 THEN 'unknown_field'
      WHEN NOT (coalesce(j_id, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(j_pid, 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(j_pname, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(j_cat, 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(j_brand, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(j_cur, 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(j_cust, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(j_pay, 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(j_price, 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(j_total, 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(j_qty, 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(j_date, 'NULL') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')) THEN 'type_mismatch'
    END AS reason
  FROM typed
), fields AS (
  SELECT "partition", "offset", "timestamp", key, value, reason,
    CASE WHEN j_id = 'VARCHAR' THEN json_extract_string(t, '$.transactionId') END AS transaction_id,
    CASE WHEN j_cat = 'VARCHAR' THEN json_extract_string(t, '$.productCategory') END AS product_category,
    CASE WHEN j_brand = 'VARCHAR' THEN json_extract_string(t, '$.productBrand') END AS product_brand,
    CASE WHEN j_cust = 'VARCHAR' THEN json_extract_string(t, '$.customerId') END AS customer_id,
    CASE WHEN j_price IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.productPrice')::VARCHAR::DOUBLE END AS product_price,
    CASE WHEN j_qty IN ('UBIGINT', 'BIGINT') THEN json_extract(t, '$.productQuantity')::INTEGER END AS product_quantity,
    CASE WHEN j_total IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.totalAmount')::VARCHAR::DOUBLE END AS total_amount,
    CASE WHEN j_date = 'VARCHAR' THEN json_extract_string(t, '$.transactionDate') END AS date_text,
    CASE WHEN j_date IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.transactionDate')::VARCHAR::DOUBLE END AS date_ms
  FROM judged
), sales AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
           THEN TRY_CAST(date_text AS TIMESTAMPTZ) END,
      CASE WHEN date_ms IS NOT NULL THEN make_timestamp(floor(date_ms * 1000)::BIGINT)::TIMESTAMPTZ END,
      CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}T\d{2}')
           THEN try_strptime(substr(date_text, 1, 13), '%Y-%m-%dT%H')::TIMESTAMPTZ END) AS transaction_date
  FROM fields WHERE reason IS NULL
), counted AS (
  SELECT *, CAST(transaction_date AS DATE) AS sale_date FROM sales
  WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL
)
"""

SALES_PER_DAY = DECODED_SALES + """
SELECT sale_date AS transaction_date, sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_sales
FROM counted GROUP BY 1
"""

SALES_PER_CATEGORY = DECODED_SALES + """
SELECT sale_date AS transaction_date, product_category AS category,
       sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_sales
FROM counted GROUP BY 1, 2
"""

SALES_PER_MONTH = DECODED_SALES + """
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_sales
FROM counted GROUP BY 1, 2
"""

SALES_QUARANTINE = DECODED_SALES.replace("FROM fields WHERE reason IS NULL", "FROM fields") + """
SELECT "partition", "offset", decode(key) AS key, value, reason FROM fields WHERE reason IS NOT NULL
"""

SALES_PER_DAY_BY_ARRIVAL = DECODED_SALES + """
SELECT CAST("timestamp" AS DATE) AS arrival_date, sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_sales,
       count(*) AS sales_count
FROM sales GROUP BY 1
"""

REGIONAL_PERFORMANCE = DECODED_SALES + """
, per_nation AS (
  SELECT s.region, s.nation, sum(c.total_amount::VARCHAR::DECIMAL(38,18)) AS revenue, count(*) AS sales_count
  FROM counted c LEFT JOIN shoppers s ON s.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT region, nation, revenue::VARCHAR::DOUBLE AS revenue, sales_count,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) <> 0
            THEN round((revenue / sum(revenue) OVER (PARTITION BY region))::VARCHAR::DOUBLE, 6) END AS share,
       (rank() OVER (PARTITION BY region ORDER BY revenue DESC))::INTEGER AS rank
FROM per_nation
"""

# Payments in all three spellings; the first non-null alias of each column wins.
NORMALIZED_PAYMENTS = r"""
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS text FROM payment_messages
), valid AS (
  SELECT "partition", "offset", CASE WHEN json_valid(text) THEN text END AS t FROM raw
), obj AS (
  SELECT "partition", "offset", CASE WHEN json_type(t) = 'OBJECT' AND rtrim(t) LIKE '%}' THEN t END AS t FROM valid
), payments AS (
  SELECT "partition", "offset",
    coalesce(CASE WHEN json_type(t, '$.merchantId') = 'VARCHAR' THEN json_extract_string(t, '$.merchantId') END,
             CASE WHEN json_type(t, '$.merchant_id') = 'VARCHAR' THEN json_extract_string(t, '$.merchant_id') END) AS merchant_id,
    CASE WHEN json_type(t, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.amount')::VARCHAR::DOUBLE END AS amount,
    coalesce(CASE WHEN json_type(t, '$.currency') = 'VARCHAR' THEN json_extract_string(t, '$.currency') END) AS currency,
    coalesce(CASE WHEN json_type(t, '$.transactionTime') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.transactionTime')::VARCHAR::DOUBLE END,
             CASE WHEN json_type(t, '$.transaction_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.transaction_time')::VARCHAR::DOUBLE END) AS epoch,
    coalesce(CASE WHEN json_type(t, '$.transactionType') = 'VARCHAR' THEN json_extract_string(t, '$.transactionType') END,
             CASE WHEN json_type(t, '$.transaction_type') = 'VARCHAR' THEN json_extract_string(t, '$.transaction_type') END) AS transaction_type
  FROM obj
)
"""

MERCHANT_TOTALS = NORMALIZED_PAYMENTS + """
SELECT merchant_id, sum(amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_amount, count(*) AS transaction_count
FROM payments GROUP BY 1
"""

MERCHANT_CURRENCY_TOTALS = NORMALIZED_PAYMENTS + """
SELECT merchant_id, currency, transaction_type, sum(amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_amount,
       count(*) AS transaction_count
FROM payments GROUP BY 1, 2, 3
"""

TOPIC_COMPACTION = """
SELECT decode(key) AS key, "partition", "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC,
                                                      value DESC NULLS LAST) AS rn
  FROM payment_messages WHERE key IS NOT NULL)
WHERE rn = 1
"""

MESSAGE_THROUGHPUT = """
WITH m AS (
  SELECT topic, date_trunc('minute', "timestamp") AS minute_start, count(*) AS records
  FROM (SELECT topic, "timestamp" FROM sale_messages UNION ALL SELECT topic, "timestamp" FROM payment_messages)
  GROUP BY 1, 2
)
SELECT topic, minute_start, records, records / 60.0 AS records_per_second,
       sum(records) OVER (PARTITION BY topic ORDER BY minute_start)::BIGINT AS cumulative_records
FROM m
"""

# One row per event id: earliest ingest_ts, then ts, then least type, product and page, then the
# remaining columns (nulls first), so even rows that tie on all of those pick one row.
FIRST_CLICKS = """
WITH clicks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, ts, event_type NULLS FIRST,
                                 product_id NULLS FIRST, page_url NULLS FIRST, user_id NULLS FIRST,
                                 quantity NULLS FIRST, price NULLS FIRST, device NULLS FIRST,
                                 search_query NULLS FIRST) AS rn
    FROM click_events) WHERE rn = 1
)
"""

EVENT_DEDUPE = FIRST_CLICKS + "SELECT * FROM clicks"

PRODUCT_PERFORMANCE = FIRST_CLICKS + """
SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'product_view') > 0
            THEN round(count(*) FILTER (WHERE event_type = 'purchase')
                       / count(*) FILTER (WHERE event_type = 'product_view'), 6) END AS view_to_purchase
FROM clicks WHERE product_id IS NOT NULL GROUP BY 1
"""

CONVERSION_BY_CATEGORY = FIRST_CLICKS + """
SELECT p.category, count(DISTINCT c.user_id) AS users,
       count(DISTINCT c.user_id) FILTER (WHERE c.event_type = 'purchase') AS purchasers,
       round(count(DISTINCT c.user_id) FILTER (WHERE c.event_type = 'purchase') / count(DISTINCT c.user_id), 6)
         AS conversion_rate
FROM clicks c JOIN products p ON p.product_id = c.product_id
WHERE c.user_id IS NOT NULL GROUP BY 1
"""

USER_SESSIONS = FIRST_CLICKS + """
, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM clicks WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS sid FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN price::VARCHAR::DECIMAL(38,18) * quantity END), 0)::VARCHAR::DOUBLE AS revenue
FROM numbered GROUP BY user_id, sid
"""

USER_STATE = FIRST_CLICKS + """
, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk
  FROM clicks WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS sid FROM gaps
)
SELECT event_id, user_id, ts,
       count(*) OVER s AS state_count,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN price::VARCHAR::DECIMAL(38,18) * quantity END) OVER s, 0)::VARCHAR::DOUBLE
         AS state_spend
FROM numbered
WINDOW s AS (PARTITION BY user_id, sid ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CART_ABANDONMENT = FIRST_CLICKS + """
, carts AS (
  SELECT event_id, user_id, product_id, ts FROM clicks
  WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
), judged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM clicks b WHERE b.event_type = 'purchase' AND b.user_id = c.user_id
                      AND b.product_id = c.product_id AND b.ts > c.ts AND b.ts <= c.ts + INTERVAL 24 HOUR) AS bought
  FROM carts c
)
SELECT CAST(ts AS DATE) AS cart_date, count(*) AS carts, count(*) FILTER (WHERE NOT bought) AS abandoned,
       round(count(*) FILTER (WHERE NOT bought) / count(*), 6) AS abandonment_rate
FROM judged GROUP BY 1
"""

CONVERSION_FUNNEL = FIRST_CLICKS + """
, e AS (SELECT user_id, event_type, ts FROM clicks WHERE user_id IS NOT NULL)
, s1 AS (SELECT user_id, min(ts) AS t1 FROM e WHERE event_type = 'product_view' GROUP BY 1)
, s2 AS (SELECT s1.user_id, s1.t1, min(e.ts) AS t FROM s1 JOIN e ON e.user_id = s1.user_id
         AND e.event_type = 'add_to_cart' AND e.ts >= s1.t1 AND e.ts <= s1.t1 + INTERVAL 24 HOUR GROUP BY 1, 2)
, s3 AS (SELECT s2.user_id, s2.t1, min(e.ts) AS t FROM s2 JOIN e ON e.user_id = s2.user_id
         AND e.event_type = 'checkout_start' AND e.ts >= s2.t AND e.ts <= s2.t1 + INTERVAL 24 HOUR GROUP BY 1, 2)
, s4 AS (SELECT s3.user_id, s3.t1, min(e.ts) AS t FROM s3 JOIN e ON e.user_id = s3.user_id
         AND e.event_type = 'purchase' AND e.ts >= s3.t AND e.ts <= s3.t1 + INTERVAL 24 HOUR GROUP BY 1, 2)
, counts AS (
  SELECT 1 AS step_no, 'product_view' AS event_type, (SELECT count(*) FROM s1) AS users
  UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'checkout_start', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT step_no::INTEGER AS step_no, event_type, users,
       coalesce(lag(users) OVER (ORDER BY step_no) - users, 0) AS drop_off,
       CASE WHEN first(users) OVER (ORDER BY step_no) > 0
            THEN round(users / first(users) OVER (ORDER BY step_no), 6) END AS rate_from_start
FROM counts
"""

ORDER_METRICS = """
WITH l AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines)
SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS item_count,
  sum(unit_price::VARCHAR::DECIMAL(38,18) * quantity)::VARCHAR::DOUBLE AS gross,
  sum(coalesce(discount::VARCHAR::DECIMAL(38,18), 0))::VARCHAR::DOUBLE AS discount,
  sum((unit_price::VARCHAR::DECIMAL(38,18) * quantity - coalesce(discount::VARCHAR::DECIMAL(38,18), 0))::DECIMAL(28,10) * tax_rate::VARCHAR::DECIMAL(10,8))::VARCHAR::DOUBLE AS tax,
  sum(shipping_fee::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS shipping,
  (sum(unit_price::VARCHAR::DECIMAL(38,18) * quantity - coalesce(discount::VARCHAR::DECIMAL(38,18), 0))
   + sum((unit_price::VARCHAR::DECIMAL(38,18) * quantity - coalesce(discount::VARCHAR::DECIMAL(38,18), 0))::DECIMAL(28,10) * tax_rate::VARCHAR::DECIMAL(10,8))
   + sum(shipping_fee::VARCHAR::DECIMAL(38,18)))::VARCHAR::DOUBLE AS total,
  CASE WHEN count(*) FILTER (WHERE unit_cost IS NULL) = 0 THEN sum(unit_cost::VARCHAR::DECIMAL(38,18) * quantity)::VARCHAR::DOUBLE END AS cost,
  CASE WHEN count(*) FILTER (WHERE unit_cost IS NULL) = 0
       THEN (sum(unit_price::VARCHAR::DECIMAL(38,18) * quantity - coalesce(discount::VARCHAR::DECIMAL(38,18), 0))
             - sum(unit_cost::VARCHAR::DECIMAL(38,18) * quantity))::VARCHAR::DOUBLE END AS margin
FROM l GROUP BY 1
"""

AVG_ORDER_VALUE_BY_SEGMENT = """
WITH l AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines),
o AS (SELECT order_id, min(customer_id) AS customer_id,
             sum(unit_price::VARCHAR::DECIMAL(38,18) * quantity - coalesce(discount::VARCHAR::DECIMAL(38,18), 0)) AS value
      FROM l GROUP BY 1)
SELECT s.segment, count(*) AS orders, sum(o.value)::VARCHAR::DOUBLE AS revenue, (sum(o.value) / count(*))::VARCHAR::DOUBLE AS avg_order_value
FROM o LEFT JOIN shoppers s ON s.customer_id = o.customer_id GROUP BY 1
"""

LOG_RECORD_ASSEMBLY = """
WITH l AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM broker_logs),
k AS (SELECT *, max(CASE WHEN starts_with(line, '[') THEN line_no END)
                  OVER (PARTITION BY file ORDER BY line_no) AS rec FROM l)
SELECT file, min(line_no)::INTEGER AS line_no, count(*)::INTEGER AS n_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS record
FROM k GROUP BY file, coalesce(rec, -1)
"""

METRIC_RATES = """
WITH s AS (
  SELECT DISTINCT ON (instance, bean, ts) instance, bean, ts, value FROM metric_samples
  WHERE ends_with(bean, '><>Count')
), v AS (SELECT * FROM s WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM v
      WINDOW w AS (PARTITION BY instance, bean ORDER BY ts))
SELECT instance, bean, ts,
       CASE WHEN epoch_us(ts) - epoch_us(pts) <> 0 THEN
         (CASE WHEN value < pv THEN value ELSE value - pv END) / ((epoch_us(ts) - epoch_us(pts)) / 1e6) END AS rate
FROM p WHERE pts IS NOT NULL
"""

PERIOD_COMPARISON = SALES_PER_DAY.replace("SELECT sale_date AS transaction_date", ", daily AS (SELECT sale_date AS transaction_date", 1) + """)
SELECT d.transaction_date, d.total_sales, a.total_sales AS prev_day_sales, b.total_sales AS prev_week_sales,
       c.total_sales AS prev_year_sales,
       (d.total_sales::VARCHAR::DECIMAL(38,18) - a.total_sales::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS day_diff,
       (d.total_sales::VARCHAR::DECIMAL(38,18) - b.total_sales::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS week_diff,
       (d.total_sales::VARCHAR::DECIMAL(38,18) - c.total_sales::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS year_diff,
       CASE WHEN a.total_sales <> 0 THEN round(d.total_sales / a.total_sales, 6) END AS day_ratio,
       CASE WHEN b.total_sales <> 0 THEN round(d.total_sales / b.total_sales, 6) END AS week_ratio,
       CASE WHEN c.total_sales <> 0 THEN round(d.total_sales / c.total_sales, 6) END AS year_ratio
FROM daily d
LEFT JOIN daily a ON a.transaction_date = d.transaction_date - INTERVAL 1 DAY
LEFT JOIN daily b ON b.transaction_date = d.transaction_date - INTERVAL 7 DAY
LEFT JOIN daily c ON c.transaction_date = d.transaction_date - INTERVAL 12 MONTH
"""

SALES_PER_CATEGORY_CUMULATIVE = DECODED_SALES + """
, daily AS (SELECT sale_date, product_category, sum(total_amount::VARCHAR::DECIMAL(38,18)) AS amt FROM counted GROUP BY 1, 2)
SELECT sale_date AS transaction_date, product_category AS category,
       (sum(amt) OVER (PARTITION BY product_category ORDER BY sale_date))::VARCHAR::DOUBLE AS cumulative_sales
FROM daily
"""

CATEGORY_RUNNING_TOTAL = DECODED_SALES + """
SELECT "partition", "offset", product_category AS category, transaction_date, total_amount,
       (sum(total_amount::VARCHAR::DECIMAL(38,18)) OVER (PARTITION BY product_category
            ORDER BY transaction_date, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::VARCHAR::DOUBLE
         AS running_total
FROM counted
"""

DAILY_SALES_BY_DIMENSION = DECODED_SALES + """
, x AS (SELECT c.sale_date, c.product_category, s.region, s.segment, c.total_amount::VARCHAR::DECIMAL(38,18) AS amt
        FROM counted c LEFT JOIN shoppers s ON s.customer_id = c.customer_id)
SELECT sale_date AS transaction_date, 'category' AS dimension, product_category AS value,
       sum(amt)::VARCHAR::DOUBLE AS total_sales, count(*) AS sales_count FROM x GROUP BY 1, 3
UNION ALL
SELECT sale_date, 'region', region, sum(amt)::VARCHAR::DOUBLE, count(*) FROM x GROUP BY 1, 3
UNION ALL
SELECT sale_date, 'segment', segment, sum(amt)::VARCHAR::DOUBLE, count(*) FROM x GROUP BY 1, 3
"""

FISCAL_SALES = DECODED_SALES + """
, f AS (SELECT (sale_date - INTERVAL 3 MONTH) AS shifted, total_amount::VARCHAR::DECIMAL(38,18) AS amt FROM counted)
SELECT year(shifted)::INTEGER AS fiscal_year, ((month(shifted) - 1) // 3 + 1)::INTEGER AS fiscal_quarter,
       month(shifted)::INTEGER AS fiscal_period, sum(amt)::VARCHAR::DOUBLE AS total_sales, count(*) AS sales_count
FROM f GROUP BY 1, 2, 3
"""

SALES_HIERARCHY = DECODED_SALES + """
, x AS (SELECT year(c.sale_date)::INTEGER AS year, month(c.sale_date)::INTEGER AS month, c.product_category,
               c.product_brand, s.region, s.nation, c.total_amount::VARCHAR::DECIMAL(38,18) AS amt
        FROM counted c LEFT JOIN shoppers s ON s.customer_id = c.customer_id)
SELECT year, month, 'all' AS hierarchy, 0 AS depth, NULL::VARCHAR AS level1, NULL::VARCHAR AS level2,
       sum(amt)::VARCHAR::DOUBLE AS total_sales FROM x GROUP BY 1, 2
UNION ALL SELECT year, month, 'product', 1, product_category, NULL, sum(amt)::VARCHAR::DOUBLE FROM x GROUP BY 1, 2, 5
UNION ALL SELECT year, month, 'product', 2, product_category, product_brand, sum(amt)::VARCHAR::DOUBLE FROM x GROUP BY 1, 2, 5, 6
UNION ALL SELECT year, month, 'geography', 1, region, NULL, sum(amt)::VARCHAR::DOUBLE FROM x GROUP BY 1, 2, 5
UNION ALL SELECT year, month, 'geography', 2, region, nation, sum(amt)::VARCHAR::DOUBLE FROM x GROUP BY 1, 2, 5, 6
"""

BUSINESS_DAY_SALES = DECODED_SALES + """
SELECT CAST((transaction_date AT TIME ZONE 'America/New_York') - INTERVAL 6 HOUR AS DATE) AS business_day,
       sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_sales, count(*) AS sales_count
FROM counted GROUP BY 1
"""

SLIDING_WINDOW_METRICS = DECODED_SALES + """
, w AS (SELECT date_trunc('minute', transaction_date) - to_minutes(k) AS window_start, total_amount
        FROM counted, range(5) t(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS sales_count,
       sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS total_amount,
       sum(total_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE / count(*) AS mean_amount
FROM w GROUP BY 1
"""

SALES_LATENESS_REPORT = DECODED_SALES + """
, l AS (SELECT CAST(transaction_date AS DATE) AS event_date,
               (epoch_us("timestamp") - epoch_us(transaction_date)) / 1e6 AS lag FROM sales
        WHERE transaction_date IS NOT NULL)
SELECT event_date, count(*) AS messages, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_1d, max(lag) AS max_lag_s
FROM l GROUP BY 1
"""

PROMOTION_ATTRIBUTION = DECODED_SALES + """
, t AS (SELECT "partition", "offset", transaction_id, product_category AS category, transaction_date FROM sales
        WHERE transaction_date IS NOT NULL),
m AS (SELECT t.*, p.promo_id, p.discount_pct, p.starts_at FROM t LEFT JOIN promotions p
      ON p.category = t.category AND p.starts_at <= t.transaction_date AND t.transaction_date < p.ends_at),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY starts_at DESC NULLS LAST, promo_id) AS rn
      FROM m)
SELECT "partition", "offset", transaction_id, category, transaction_date, promo_id, discount_pct FROM r WHERE rn = 1
"""

DAILY = SALES_PER_DAY.replace("SELECT sale_date AS transaction_date", ", daily AS (SELECT sale_date AS transaction_date", 1) + ")"

DAILY_TARGET_VARIANCE = DAILY + """
SELECT coalesce(d.transaction_date, t.target_date) AS day, coalesce(d.total_sales, 0.0) AS actual,
       t.target_amount AS target,
       (coalesce(d.total_sales, 0.0)::VARCHAR::DECIMAL(38,18) - t.target_amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE AS variance,
       CASE WHEN t.target_amount <> 0 THEN round(coalesce(d.total_sales, 0.0) / t.target_amount, 6) END AS attainment
FROM daily d FULL OUTER JOIN daily_targets t ON t.target_date = d.transaction_date
"""

MONTH_TO_DATE = DAILY + """
, m AS (SELECT transaction_date,
               sum(total_sales::VARCHAR::DECIMAL(38,18)) OVER (PARTITION BY year(transaction_date), month(transaction_date)
                                                      ORDER BY transaction_date) AS mtd
        FROM daily),
b AS (SELECT DISTINCT ON (year, month) year, month, budget, forecast FROM monthly_budgets)
SELECT m.transaction_date AS day, m.mtd::VARCHAR::DOUBLE AS mtd_sales, b.budget, b.forecast,
       CASE WHEN b.budget <> 0 THEN round(m.mtd::VARCHAR::DOUBLE / b.budget, 6) END AS budget_share,
       CASE WHEN b.forecast <> 0 THEN round(m.mtd::VARCHAR::DOUBLE / b.forecast, 6) END AS forecast_share
FROM m LEFT JOIN b ON b.year = year(m.transaction_date) AND b.month = month(m.transaction_date)
"""

MONTH_END_PROJECTION = DAILY + """
, m AS (SELECT transaction_date AS day,
               sum(total_sales::VARCHAR::DECIMAL(38,18)) OVER (PARTITION BY year(transaction_date), month(transaction_date)
                                                      ORDER BY transaction_date) AS mtd
        FROM daily),
x AS (SELECT day, mtd, day(day) AS dom, day(last_day(day)) AS dim,
             date_trunc('month', day) - INTERVAL 1 MONTH AS pm FROM m),
p AS (SELECT x.day, sum(d.total_sales::VARCHAR::DECIMAL(38,18)) FILTER (WHERE day(d.transaction_date) <= least(x.dom, day(last_day(x.pm)))) AS upto,
             sum(d.total_sales::VARCHAR::DECIMAL(38,18)) AS ptotal
      FROM x LEFT JOIN daily d ON date_trunc('month', d.transaction_date) = x.pm GROUP BY 1)
SELECT x.day, x.mtd::VARCHAR::DOUBLE AS mtd_sales, x.dim::INTEGER AS days_in_month, x.mtd::VARCHAR::DOUBLE / x.dom * x.dim AS run_rate,
       CASE WHEN p.ptotal IS NOT NULL AND p.ptotal <> 0 THEN coalesce(p.upto, 0)::VARCHAR::DOUBLE / p.ptotal::VARCHAR::DOUBLE END AS prev_share,
       CASE WHEN p.ptotal IS NOT NULL AND p.ptotal <> 0 AND coalesce(p.upto, 0) <> 0
            THEN x.mtd::VARCHAR::DOUBLE / (p.upto::VARCHAR::DOUBLE / p.ptotal::VARCHAR::DOUBLE) END AS historical
FROM x JOIN p ON p.day = x.day
"""

EXECUTIVE_KPIS = FIRST_CLICKS + """
, d AS (SELECT CAST(ts AS DATE) AS day,
               coalesce(sum(CASE WHEN event_type = 'purchase' THEN price::VARCHAR::DECIMAL(38,18) * quantity END), 0) AS rev,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
               count(*) FILTER (WHERE event_type = 'product_view') AS views
        FROM clicks GROUP BY 1)
SELECT a.day, a.rev::VARCHAR::DOUBLE AS revenue, a.purchases, a.views,
       CASE WHEN a.views > 0 THEN round(a.purchases / a.views, 6) END AS conversion_rate,
       (SELECT sum(b.rev) FROM d b WHERE b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day)::VARCHAR::DOUBLE AS revenue_7d
FROM d a
"""

PEAK_HOURS = FIRST_CLICKS + """
SELECT isodow(ts)::INTEGER AS weekday, hour(ts)::INTEGER AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN price::VARCHAR::DECIMAL(38,18) * quantity END), 0)::VARCHAR::DOUBLE AS revenue
FROM clicks GROUP BY 1, 2
"""

PROCESSING_LATENCY = FIRST_CLICKS + """
, l AS (SELECT date_trunc('hour', ts) AS hour_start, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS latency FROM clicks)
SELECT hour_start, count(*) AS events, sum(latency::VARCHAR::DECIMAL(38,6))::VARCHAR::DOUBLE / count(*) AS mean_s,
       quantile_cont(latency, 0.5) AS p50_s, quantile_cont(latency, 0.95) AS p95_s, max(latency) AS max_s
FROM l GROUP BY 1
"""

TRANSACTION_OUTLIERS = NORMALIZED_PAYMENTS.replace(
    "coalesce(CASE WHEN json_type(t, '$.currency')",
    """coalesce(CASE WHEN json_type(t, '$.transactionId') = 'VARCHAR' THEN json_extract_string(t, '$.transactionId') END,
             CASE WHEN json_type(t, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(t, '$.transaction_id') END) AS transaction_id,
    coalesce(CASE WHEN json_type(t, '$.currency')""") + """
, c AS (SELECT * FROM payments WHERE merchant_id IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT merchant_id, sum(amount::VARCHAR::DECIMAL(38,18))::VARCHAR::DOUBLE / count(*) AS mean_amount,
             CASE WHEN count(*) >= 2 THEN stddev_samp(amount) END AS stddev_amount FROM c GROUP BY 1)
SELECT c."partition", c."offset", c.transaction_id, c.merchant_id, c.amount, s.mean_amount, s.stddev_amount,
       CASE WHEN s.stddev_amount IS NOT NULL AND s.stddev_amount <> 0 THEN (c.amount - s.mean_amount) / s.stddev_amount END
         AS z_score,
       coalesce(abs(CASE WHEN s.stddev_amount IS NOT NULL AND s.stddev_amount <> 0
                         THEN (c.amount - s.mean_amount) / s.stddev_amount END) > 3.0, false) AS is_outlier
FROM c JOIN s ON s.merchant_id = c.merchant_id
"""

MERCHANT_DAILY_NET = NORMALIZED_PAYMENTS + """
, p AS (SELECT *, CAST(make_timestamp(floor(epoch * CASE WHEN epoch < 100000000000 THEN 1000000 ELSE 1000 END)::BIGINT)
                       AS DATE) AS day,
               (epoch IS NOT NULL AND amount IS NOT NULL AND transaction_type IN ('purchase', 'refund')) AS usable
        FROM payments)
SELECT merchant_id, currency, day,
       count(*) FILTER (WHERE usable AND transaction_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE usable AND transaction_type = 'refund') AS refunds,
       coalesce(sum(amount::VARCHAR::DECIMAL(38,18)) FILTER (WHERE usable AND transaction_type = 'purchase'), 0)::VARCHAR::DOUBLE
         AS purchase_amount,
       coalesce(sum(amount::VARCHAR::DECIMAL(38,18)) FILTER (WHERE usable AND transaction_type = 'refund'), 0)::VARCHAR::DOUBLE
         AS refund_amount,
       (coalesce(sum(amount::VARCHAR::DECIMAL(38,18)) FILTER (WHERE usable AND transaction_type = 'purchase'), 0)
        - coalesce(sum(amount::VARCHAR::DECIMAL(38,18)) FILTER (WHERE usable AND transaction_type = 'refund'), 0))::VARCHAR::DOUBLE
         AS net_amount,
       count(*) FILTER (WHERE NOT coalesce(usable, false)) AS unusable
FROM p GROUP BY 1, 2, 3
"""

SALE_LINE_TOTALS = DECODED_SALES + """
SELECT "partition", "offset", transaction_id, product_price * product_quantity AS line_total, total_amount FROM sales
"""

SALES_RECONCILIATION = DECODED_SALES + """
, ranked AS (
  SELECT "partition", "offset", row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS nth
  FROM sales WHERE transaction_id IS NOT NULL
), shares AS (
  SELECT sale_date, total_amount::VARCHAR::DECIMAL(38,18) AS amount, nth FROM counted LEFT JOIN ranked USING ("partition", "offset")
)
SELECT sale_date AS transaction_date, sum(amount)::VARCHAR::DOUBLE AS total_sales,
       coalesce(sum(amount) FILTER (WHERE nth = 1), 0)::VARCHAR::DOUBLE AS table_sales,
       coalesce(sum(amount) FILTER (WHERE nth > 1), 0)::VARCHAR::DOUBLE AS repeated_sales,
       coalesce(sum(amount) FILTER (WHERE nth IS NULL), 0)::VARCHAR::DOUBLE AS unidentified_sales,
       count(*) FILTER (WHERE nth > 1) AS repeated_count
FROM shares GROUP BY 1
"""

PRODUCT_RECOMMENDATIONS = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines),
owners AS (SELECT order_id, min(customer_id) AS customer_id FROM order_lines GROUP BY 1),
bought AS (SELECT DISTINCT customer_id, product_id FROM items JOIN owners USING (order_id) WHERE customer_id IS NOT NULL),
together AS (
  SELECT a.product_id AS bought, b.product_id, count(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), scores AS (
  SELECT customer_id, t.product_id, sum(n)::BIGINT AS score
  FROM bought b JOIN together t ON t.bought = b.product_id
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = t.product_id) GROUP BY 1, 2
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INTEGER AS rank, product_id, score
FROM scores QUALIFY rank <= 10
"""

# Payments with all fields that say something about a user's habits.
PAYMENTS_OF_USERS = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS text FROM payment_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' AND rtrim(text) LIKE '%}' THEN text END AS t FROM raw
), fields AS (
  SELECT "partition", "offset", "timestamp",
    [json_extract_string(t, p) FOR p IN ['$.transactionId', '$.transaction_id'] IF json_type(t, p) = 'VARCHAR'][1] AS transaction_id,
    [json_extract_string(t, p) FOR p IN ['$.userId', '$.user_id'] IF json_type(t, p) = 'VARCHAR'][1] AS user_id,
    [json_extract_string(t, p) FOR p IN ['$.merchantId', '$.merchant_id'] IF json_type(t, p) = 'VARCHAR'][1] AS merchant_id,
    [json_extract(t, p)::VARCHAR::DOUBLE FOR p IN ['$.transactionTime', '$.transaction_time'] IF json_type(t, p) IN ('DOUBLE', 'UBIGINT', 'BIGINT')][1] AS epoch,
    CASE WHEN json_type(t, '$.location') = 'VARCHAR' THEN json_extract_string(t, '$.location') END AS location,
    CASE WHEN json_type(t, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(t, '$.amount')::VARCHAR::DOUBLE END AS amount
  FROM obj
)
"""

PAYMENT_RISK_FEATURES = PAYMENTS_OF_USERS + """
, p AS (
  SELECT *, make_timestamp((epoch * CASE WHEN epoch >= 100000000000 THEN 1000 ELSE 1000000 END)::BIGINT)::TIMESTAMPTZ AS transaction_time
  FROM fields WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT a.transaction_id, a.user_id, a.transaction_time,
       count(*) FILTER (WHERE recent) AS payments_24h,
       coalesce(sum(b.amount::VARCHAR::DECIMAL(38,18)) FILTER (WHERE recent), 0)::VARCHAR::DOUBLE AS amount_24h,
       count(DISTINCT b.merchant_id) FILTER (WHERE recent) AS merchants_24h,
       (epoch_us(a.transaction_time) - epoch_us(max(b.transaction_time) FILTER (WHERE earlier))) / 1e6 AS seconds_since_previous,
       any_value(a.location) IS NOT NULL AND count(*) FILTER (WHERE earlier AND b.location = a.location) = 0 AS new_location
FROM p a JOIN (SELECT * FROM p) b ON a.user_id = b.user_id AND b.transaction_time <= a.transaction_time,
     LATERAL (SELECT b.transaction_time > a.transaction_time - INTERVAL 24 HOURS AS recent, b.transaction_time < a.transaction_time AS earlier)
GROUP BY 1, 2, 3
"""

PAYMENT_ANOMALY_STREAM = PAYMENTS_OF_USERS + """
, baseline AS (
  SELECT merchant_id, (sum(amount::VARCHAR::DECIMAL(38,18)) / count(*))::DOUBLE AS mean_amount, stddev_samp(amount) AS stddev_amount
  FROM fields WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND "timestamp" < '2024-01-01 00:00:00+00'
  GROUP BY 1 HAVING min(amount) < max(amount)
)
SELECT "partition", "offset", transaction_id, merchant_id, amount, mean_amount, stddev_amount, (amount - mean_amount) / stddev_amount AS z_score
FROM fields JOIN baseline USING (merchant_id) WHERE "timestamp" >= '2024-01-01 00:00:00+00' AND abs((amount - mean_amount) / stddev_amount) > 3
"""

LIVE_SHOP_METRICS = FIRST_CLICKS + """
, placed AS (
  SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, category, event_type, price::VARCHAR::DECIMAL(38,18) * quantity AS value
  FROM clicks LEFT JOIN products USING (product_id), range(5) AS r(back) WHERE product_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, category,
       count(*) FILTER (WHERE event_type = 'product_view') AS views, count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0)::VARCHAR::DOUBLE AS revenue,
       CASE WHEN views > 0 THEN round(purchases / views, 6) END AS view_to_purchase
FROM placed GROUP BY 1, 2, 3
"""

METRIC_ALERT_TRANSITIONS = """
WITH samples AS (
  SELECT DISTINCT instance, bean, ts, value, coalesce(NOT isnan(value) AND value > 100, false) AS above
  FROM metric_samples WHERE contains(bean, 'name=RequestLatencyMs')
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT above) OVER (PARTITION BY instance, bean ORDER BY ts, value NULLS FIRST
                                                    ROWS UNBOUNDED PRECEDING) AS run FROM samples
), started AS (
  SELECT *, min(ts) FILTER (WHERE above) OVER (PARTITION BY instance, bean, run) AS pending_at FROM numbered
), fired AS (
  SELECT instance, bean, run, pending_at, min(ts) AS transition_at, arg_min(value, ts) AS value
  FROM started WHERE above AND ts >= pending_at + INTERVAL 1 MINUTE GROUP BY ALL
), resolved AS (
  SELECT f.instance, f.bean, f.run, f.pending_at, n.ts AS transition_at, n.value
  FROM fired f JOIN numbered n ON n.instance = f.instance AND n.bean = f.bean AND n.run = f.run + 1 AND NOT n.above
)
SELECT instance, bean, pending_at, state, transition_at, value, 'HighRequestLatency' AS alert_name, 'warning' AS severity
FROM (SELECT *, 'firing' AS state FROM fired UNION ALL SELECT *, 'resolved' AS state FROM resolved)
"""

# Texts of the sale that the decoding above leaves out.
SALE_TEXTS = DECODED_SALES.replace("""    CASE WHEN j_cat =""", """    CASE WHEN j_pid = 'VARCHAR' THEN json_extract_string(t, '$.productId') END AS product_id,
    CASE WHEN j_pname = 'VARCHAR' THEN json_extract_string(t, '$.productName') END AS product_name,
    CASE WHEN j_cur = 'VARCHAR' THEN json_extract_string(t, '$.currency') END AS currency,
    CASE WHEN j_pay = 'VARCHAR' THEN json_extract_string(t, '$.paymentMethod') END AS payment_method,
    CASE WHEN j_cat =""", 1)

SALES_TABLE_SNAPSHOT = SALE_TEXTS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS nth,
         min("timestamp") OVER (PARTITION BY transaction_id) AS first_seen
  FROM sales WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, product_id, product_name, product_category, product_price, product_quantity, product_brand, total_amount,
       currency, customer_id, transaction_date, payment_method,
       CASE WHEN first_seen >= TIMESTAMP '2024-11-25' THEN 'inserted' WHEN "timestamp" >= TIMESTAMP '2024-11-25' THEN 'updated'
            ELSE 'kept' END AS change
FROM ranked WHERE nth = 1
"""

# The same decoding, but no message is refused for unknown fields.
LENIENT_SALES = DECODED_SALES.replace("> 0 THEN 'unknown_field'", "< 0 THEN 'unknown_field'")

SALES_QUARANTINE_REPLAY = f"""
WITH refused AS ({SALES_QUARANTINE}), readable AS ({LENIENT_SALES} SELECT * FROM sales), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS nth
  FROM readable
)
SELECT q."partition", q."offset", q.reason, r.nth IS NOT NULL AS recovered, r.transaction_id, r.transaction_date, r.total_amount,
       coalesce(r.nth = 1 AND r.transaction_id IS NOT NULL, false) AS is_current
FROM refused q LEFT JOIN ranked r ON r."partition" = q."partition" AND r."offset" = q."offset"
"""

CUSTOMER_RETENTION = """
WITH orders AS (
  SELECT min(customer_id) AS customer_id, date_trunc('month', arg_min(order_ts, line_no))::DATE AS month FROM order_lines GROUP BY order_id
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM orders WHERE customer_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / customers AS retention
FROM orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, customers
"""


def all_sql() -> dict[str, str]:
    """Reference SQL by report name."""
    return {
        "sales_per_day": SALES_PER_DAY,
        "sales_per_category": SALES_PER_CATEGORY,
        "sales_per_month": SALES_PER_MONTH,
        "sales_quarantine": SALES_QUARANTINE,
        "sales_per_day_by_arrival": SALES_PER_DAY_BY_ARRIVAL,
        "regional_performance": REGIONAL_PERFORMANCE,
        "period_comparison": PERIOD_COMPARISON,
        "merchant_totals": MERCHANT_TOTALS,
        "merchant_currency_totals": MERCHANT_CURRENCY_TOTALS,
        "topic_compaction": TOPIC_COMPACTION,
        "message_throughput": MESSAGE_THROUGHPUT,
        "event_dedupe": EVENT_DEDUPE,
        "product_performance": PRODUCT_PERFORMANCE,
        "conversion_by_category": CONVERSION_BY_CATEGORY,
        "conversion_funnel": CONVERSION_FUNNEL,
        "user_sessions": USER_SESSIONS,
        "user_state": USER_STATE,
        "cart_abandonment": CART_ABANDONMENT,
        "order_metrics": ORDER_METRICS,
        "avg_order_value_by_segment": AVG_ORDER_VALUE_BY_SEGMENT,
        "log_record_assembly": LOG_RECORD_ASSEMBLY,
        "metric_rates": METRIC_RATES,
        "sales_per_category_cumulative": SALES_PER_CATEGORY_CUMULATIVE,
        "category_running_total": CATEGORY_RUNNING_TOTAL,
        "daily_sales_by_dimension": DAILY_SALES_BY_DIMENSION,
        "fiscal_sales": FISCAL_SALES,
        "sales_hierarchy": SALES_HIERARCHY,
        "business_day_sales": BUSINESS_DAY_SALES,
        "sliding_window_metrics": SLIDING_WINDOW_METRICS,
        "sales_lateness_report": SALES_LATENESS_REPORT,
        "promotion_attribution": PROMOTION_ATTRIBUTION,
        "daily_target_variance": DAILY_TARGET_VARIANCE,
        "month_to_date": MONTH_TO_DATE,
        "month_end_projection": MONTH_END_PROJECTION,
        "executive_kpis": EXECUTIVE_KPIS,
        "peak_hours": PEAK_HOURS,
        "processing_latency": PROCESSING_LATENCY,
        "transaction_outliers": TRANSACTION_OUTLIERS,
        "merchant_daily_net": MERCHANT_DAILY_NET,
        "sale_line_totals": SALE_LINE_TOTALS,
        "sales_reconciliation": SALES_RECONCILIATION,
        "product_recommendations": PRODUCT_RECOMMENDATIONS,
        "payment_risk_features": PAYMENT_RISK_FEATURES,
        "live_shop_metrics": LIVE_SHOP_METRICS,
        "payment_anomaly_stream": PAYMENT_ANOMALY_STREAM,
        "sales_table_snapshot": SALES_TABLE_SNAPSHOT,
        "sales_quarantine_replay": SALES_QUARANTINE_REPLAY,
        "customer_retention": CUSTOMER_RETENTION,
        "metric_alert_transitions": METRIC_ALERT_TRANSITIONS,
    }
