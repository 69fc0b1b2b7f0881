"""DuckDB SQL that states what several jobs return, over the input tables registered as views
under their own names. The tests run each statement with DuckDB and compare it with the
Spark job's result; the library itself never runs them.
"""

# Cleaned and typed lines (one per raw row), as a CTE body.
_PARSED_LINES = r"""
cleaned AS (
    SELECT
        nullif(regexp_replace(invoice, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS invoice,
        nullif(regexp_replace(stock_code, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS stock_code,
        nullif(regexp_replace(description, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS description,
        nullif(regexp_replace(quantity, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS quantity,
        nullif(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS invoice_date,
        nullif(regexp_replace(price, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS price,
        nullif(regexp_replace(customer_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS customer_id,
        nullif(regexp_replace(country, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS country,
        loaded_at
    FROM invoice_lines
),
parsed AS (
    SELECT
        invoice AS invoice_no,
        stock_code,
        description AS product_name,
        TRY_CAST(TRY_CAST(quantity AS DECIMAL(38, 0)) AS INTEGER) AS quantity,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
             THEN try_strptime(invoice_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
        END AS invoice_timestamp,
        TRY_CAST(price AS DECIMAL(18, 2)) AS unit_price,
        TRY_CAST(round_even(TRY_CAST(customer_id AS DOUBLE), 0) AS BIGINT) AS customer_id,
        country,
        loaded_at
    FROM cleaned
)"""

# Deduplicated, flagged lines, as a CTE body following _PARSED_LINES.
_STAGED_LINES = r"""
distinct_lines AS (
    SELECT DISTINCT invoice_no, stock_code, product_name, quantity, invoice_timestamp,
           unit_price, customer_id, country
    FROM parsed
),
staged AS (
    SELECT *,
        TRY_CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount,
        coalesce(left(invoice_no, 1) IN ('C', 'c'), false) AS is_cancellation_invoice,
        coalesce(quantity < 0, false) AS is_negative_quantity,
        coalesce(left(invoice_no, 1) IN ('C', 'c'), false) OR coalesce(quantity < 0, false)
            AS is_return_or_adjustment,
        coalesce(unit_price <= 0, false) AS is_non_positive_price
    FROM distinct_lines
)"""

STAGE_ORDER_LINES_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT * FROM staged
"""

# Each customer's latest country and segment over all lines and overrides, as a CTE body.
_CUSTOMER_SOURCE = r"""
latest AS (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY invoice_timestamp DESC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM parsed WHERE customer_id IS NOT NULL
),
segments AS (
    SELECT customer_id, customer_segment,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY effective_from DESC, customer_segment ASC) AS rn
    FROM (SELECT DISTINCT * FROM segment_overrides)
),
source AS (
    SELECT l.customer_id, coalesce(l.country, 'Unknown') AS country,
           coalesce(s.customer_segment, 'Standard') AS customer_segment
    FROM latest l LEFT JOIN segments s ON s.customer_id = l.customer_id AND s.rn = 1
    WHERE l.rn = 1
)"""

STAGE_CUSTOMERS_SQL = f"""
WITH {_PARSED_LINES}, {_CUSTOMER_SOURCE}
SELECT * FROM source
"""

_PRODUCTS = r"""
products AS (
    SELECT codes.stock_code, coalesce(named.product_name, 'Unknown Product') AS product_name
    FROM (SELECT DISTINCT stock_code FROM parsed WHERE stock_code IS NOT NULL) codes
    LEFT JOIN (
        SELECT stock_code, product_name,
               row_number() OVER (PARTITION BY stock_code
                                  ORDER BY invoice_timestamp DESC NULLS LAST, product_name) AS rn
        FROM parsed WHERE stock_code IS NOT NULL AND product_name IS NOT NULL
    ) named ON named.stock_code = codes.stock_code AND named.rn = 1
)"""

STAGE_PRODUCTS_SQL = f"""
WITH {_PARSED_LINES}, {_PRODUCTS}
SELECT * FROM products
"""

_DIM_PRODUCT = r"""
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS product_sk, stock_code, product_name
    FROM products
)"""

DIM_PRODUCT_SQL = f"""
WITH {_PARSED_LINES}, {_PRODUCTS}, {_DIM_PRODUCT}
SELECT * FROM dim_product
"""

_DIM_DATE = r"""
bounds AS (
    SELECT CAST(min(invoice_timestamp) AS DATE) AS lo, CAST(max(invoice_timestamp) AS DATE) AS hi FROM staged
),
days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
dim_date AS (
    SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_sk,
           full_date,
           CAST(year(full_date) AS SMALLINT) AS year,
           CAST(quarter(full_date) AS SMALLINT) AS quarter,
           CAST(month(full_date) AS SMALLINT) AS month_number,
           monthname(full_date) AS month_name,
           CAST(weekofyear(full_date) AS SMALLINT) AS week_number,
           CAST(day(full_date) AS SMALLINT) AS day_of_month,
           dayname(full_date) AS day_name,
           dayofweek(full_date) IN (0, 6) AS is_weekend
    FROM days
)"""

DIM_DATE_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}, {_DIM_DATE}
SELECT * FROM dim_date
"""

_DIM_CUSTOMER = r"""
versions AS (
    SELECT customer_id,
           coalesce(country, 'Unknown') AS country,
           coalesce(customer_segment, 'Unknown') AS customer_segment,
           valid_from, valid_to, scd_id,
           row_number() OVER (ORDER BY customer_id, valid_from, scd_id) AS sk,
           row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, scd_id) AS version_number
    FROM customer_history
),
dim_customer AS (
    SELECT CAST(sk AS BIGINT) AS customer_sk, customer_id, country, customer_segment,
           CASE WHEN version_number = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS valid_from,
           valid_to, valid_to IS NULL AS is_current, scd_id AS customer_version_id
    FROM versions
    UNION ALL
    SELECT -1, NULL, 'Unknown', 'Unknown', TIMESTAMP '1900-01-01 00:00:00', NULL, true, 'unknown_customer'
)"""

DIM_CUSTOMER_SQL = f"""
WITH {_DIM_CUSTOMER}
SELECT * FROM dim_customer
"""

_FACT = r"""
numbered AS (
    SELECT *, CAST(row_number() OVER (
        ORDER BY invoice_timestamp ASC NULLS LAST, invoice_no ASC NULLS LAST, stock_code ASC NULLS LAST,
                 coalesce(customer_id, -1) ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                 product_name ASC NULLS LAST, country ASC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT)
        AS order_line_sk
    FROM staged
),
matches AS (
    SELECT n.order_line_sk, c.customer_sk,
           row_number() OVER (PARTITION BY n.order_line_sk ORDER BY c.valid_from DESC, c.customer_sk DESC) AS rn
    FROM numbered n
    JOIN dim_customer c
      ON n.customer_id = c.customer_id
     AND c.valid_from <= n.invoice_timestamp
     AND (c.valid_to IS NULL OR n.invoice_timestamp < c.valid_to)
    WHERE c.customer_sk <> -1
),
fact AS (
    SELECT n.order_line_sk, n.invoice_no,
           coalesce(m.customer_sk, -1) AS customer_sk,
           p.product_sk, d.date_sk,
           n.invoice_timestamp, n.quantity, n.unit_price, n.line_amount,
           n.is_cancellation_invoice, n.is_negative_quantity, n.is_return_or_adjustment, n.is_non_positive_price
    FROM numbered n
    LEFT JOIN dim_product p ON p.stock_code = n.stock_code
    LEFT JOIN dim_date d ON d.full_date = CAST(n.invoice_timestamp AS DATE)
    LEFT JOIN matches m ON m.order_line_sk = n.order_line_sk AND m.rn = 1
)"""

FACT_ORDER_LINES_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}, {_PRODUCTS}, {_DIM_PRODUCT}, {_DIM_DATE}, {_DIM_CUSTOMER}, {_FACT}
SELECT * FROM fact
"""

_MART = r"""
sales AS (
    SELECT f.*, d.full_date, d.year, d.quarter, d.month_number, d.month_name,
           date_trunc('month', d.full_date)::DATE AS month_start_date,
           c.country, c.customer_segment
    FROM fact f
    JOIN dim_date d ON d.date_sk = f.date_sk
    JOIN dim_customer c ON c.customer_sk = f.customer_sk
),
mart AS (
    SELECT md5(strftime(month_start_date, '%Y-%m-%d') || '|' || country) AS monthly_sales_sk,
           month_start_date, year, month_number, month_name, country,
           count(*) AS order_line_count,
           count(DISTINCT invoice_no) AS invoice_count,
           count(DISTINCT product_sk) AS distinct_product_count,
           count(DISTINCT CASE WHEN customer_sk <> -1 THEN customer_sk END) AS known_customer_count,
           count(DISTINCT CASE WHEN is_cancellation_invoice THEN invoice_no END) AS cancellation_invoice_count,
           coalesce(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END), 0) AS sold_quantity,
           abs(coalesce(sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END), 0)) AS returned_or_adjusted_quantity,
           coalesce(sum(CASE WHEN line_amount > 0 AND NOT is_return_or_adjustment THEN line_amount ELSE 0 END), 0)
               AS gross_sales_amount,
           coalesce(sum(CASE WHEN is_return_or_adjustment OR line_amount < 0 THEN line_amount ELSE 0 END), 0)
               AS return_adjustment_amount,
           sum(line_amount) AS net_sales_amount
    FROM sales
    GROUP BY month_start_date, year, month_number, month_name, country
)"""

_STAR = f"{_PARSED_LINES}, {_STAGED_LINES}, {_PRODUCTS}, {_DIM_PRODUCT}, {_DIM_DATE}, {_DIM_CUSTOMER}, {_FACT}, {_MART}"

MART_MONTHLY_SALES_SQL = f"""
WITH {_STAR}
SELECT * FROM mart
"""

RECONCILE_MART_TO_FACT_SQL = f"""
WITH {_STAR},
totals AS (
    SELECT CAST((SELECT coalesce(sum(line_amount), 0) FROM fact) AS DECIMAL(38, 2)) AS fact_net_total,
           CAST((SELECT coalesce(sum(net_sales_amount), 0) FROM mart) AS DECIMAL(38, 2)) AS mart_net_total
)
SELECT fact_net_total, mart_net_total, CAST(fact_net_total - mart_net_total AS DECIMAL(38, 2)) AS difference
FROM totals WHERE abs(fact_net_total - mart_net_total) > 0.01
"""

DAILY_SALES_BY_COUNTRY_SQL = f"""
WITH {_STAR}
SELECT full_date, country, count(*) AS order_line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(CASE WHEN line_amount > 0 AND NOT is_return_or_adjustment THEN line_amount ELSE 0 END), 0)
           AS gross_sales_amount,
       coalesce(sum(CASE WHEN is_return_or_adjustment OR line_amount < 0 THEN line_amount ELSE 0 END), 0)
           AS return_adjustment_amount,
       sum(line_amount) AS net_sales_amount
FROM sales GROUP BY full_date, country
"""

WEEKLY_SALES_BY_COUNTRY_SQL = f"""
WITH {_STAR}
SELECT date_trunc('week', full_date)::DATE AS week_start_date, country,
       count(*) AS order_line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END), 0) AS sold_quantity,
       sum(line_amount) AS net_sales_amount
FROM sales GROUP BY 1, 2
"""

MONTHLY_SALES_BY_SEGMENT_SQL = f"""
WITH {_STAR}
SELECT month_start_date, customer_segment, count(*) AS order_line_count,
       count(DISTINCT CASE WHEN customer_sk <> -1 THEN customer_sk END) AS known_customer_count,
       sum(line_amount) AS net_sales_amount
FROM sales GROUP BY 1, 2
"""

MONTHLY_PRODUCT_SALES_SQL = f"""
WITH {_STAR}
SELECT s.month_start_date, s.product_sk, p.stock_code, count(*) AS order_line_count,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END), 0) AS sold_quantity,
       abs(coalesce(sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END), 0)) AS returned_or_adjusted_quantity,
       sum(line_amount) AS net_sales_amount
FROM sales s LEFT JOIN dim_product p ON p.product_sk = s.product_sk
GROUP BY 1, 2, 3
"""

QUARTERLY_SALES_ROLLUP_SQL = f"""
WITH {_STAR}
SELECT CASE grouping(year, quarter, country) WHEN 0 THEN 'country' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, country, count(*) AS order_line_count, sum(line_amount) AS net_sales_amount
FROM sales GROUP BY ROLLUP (year, quarter, country)
"""

GUEST_SALES_SHARE_SQL = f"""
WITH {_STAR}
SELECT month_start_date,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(28, 2)) AS total_net,
       CAST(coalesce(sum(line_amount) FILTER (WHERE customer_sk = -1), 0) AS DECIMAL(28, 2)) AS unknown_net,
       CASE WHEN coalesce(sum(line_amount), 0) <> 0
            THEN CAST(coalesce(sum(line_amount) FILTER (WHERE customer_sk = -1), 0) AS DOUBLE)
                 / CAST(sum(line_amount) AS DOUBLE) END AS unknown_share
FROM sales GROUP BY 1
"""

CANCELLATION_RATE_BY_MONTH_COUNTRY_SQL = f"""
WITH {_STAR}
SELECT month_start_date, country, invoice_count, cancellation_invoice_count,
       CASE WHEN invoice_count <> 0 THEN cancellation_invoice_count / invoice_count END AS cancellation_rate
FROM mart
"""

RUNNING_NET_SALES_SQL = f"""
WITH {_STAR}
SELECT month_start_date, country, net_sales_amount,
       CAST(coalesce(sum(net_sales_amount) OVER (PARTITION BY country ORDER BY month_start_date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DECIMAL(38, 2)) AS cumulative_net
FROM mart
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {_STAR}
SELECT m.month_start_date, m.country, m.net_sales_amount, p.net_sales_amount AS prior_year_net,
       CASE WHEN p.net_sales_amount <> 0
            THEN CAST(m.net_sales_amount AS DOUBLE) / CAST(p.net_sales_amount AS DOUBLE) - 1 END AS growth
FROM mart m
LEFT JOIN mart p ON p.country = m.country AND p.month_start_date = m.month_start_date - INTERVAL 12 MONTH
"""

SALES_RESTATED_BY_CURRENT_COUNTRY_SQL = f"""
WITH {_STAR},
current_version AS (
    SELECT customer_id, arg_max(country, (valid_from, customer_sk)) AS current_country
    FROM dim_customer WHERE is_current AND customer_sk <> -1 GROUP BY customer_id
)
SELECT c.country AS historical_country, coalesce(cv.current_country, 'Unknown') AS current_country,
       count(*) AS line_count, sum(f.line_amount) AS net_sales_amount
FROM fact f JOIN dim_customer c ON c.customer_sk = f.customer_sk
LEFT JOIN current_version cv ON cv.customer_id = c.customer_id
WHERE f.customer_sk <> -1
GROUP BY 1, 2
"""

INVOICE_SUMMARY_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT invoice_no, min(invoice_timestamp) AS invoice_timestamp, min(customer_id) AS customer_id,
       count(*) AS line_count, count(DISTINCT stock_code) AS distinct_product_count,
       coalesce(sum(quantity), 0) AS total_quantity, sum(line_amount) AS net_amount,
       left(invoice_no, 1) IN ('C', 'c') AS is_cancellation
FROM staged WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT customer_id, min(invoice_timestamp) AS first_invoice_timestamp, max(invoice_timestamp) AS last_invoice_timestamp,
       count(DISTINCT invoice_no) AS invoice_count,
       count(DISTINCT CASE WHEN is_cancellation_invoice THEN invoice_no END) AS cancellation_invoice_count,
       sum(line_amount) AS net_amount, count(DISTINCT country) AS distinct_country_count
FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT month_start_date, count(*) AS new_customer_count
FROM (SELECT customer_id, date_trunc('month', min(invoice_timestamp))::DATE AS month_start_date
      FROM staged WHERE customer_id IS NOT NULL AND invoice_timestamp IS NOT NULL GROUP BY customer_id)
GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES},
dated AS (SELECT * FROM staged WHERE customer_id IS NOT NULL AND invoice_timestamp IS NOT NULL),
cohorts AS (SELECT customer_id, date_trunc('month', min(invoice_timestamp))::DATE AS cohort_month
            FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_timestamp)::DATE AS activity_month FROM dated)
SELECT c.cohort_month, a.activity_month,
       CAST(datediff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       count(*) AS active_customer_count, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT stock_code, count(DISTINCT product_name) AS name_count, list_sort(list(DISTINCT product_name)) AS names
FROM staged WHERE stock_code IS NOT NULL AND product_name IS NOT NULL
GROUP BY stock_code HAVING count(DISTINCT product_name) >= 2
"""

PRICE_POINTS_PER_PRODUCT_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT stock_code, unit_price, min(invoice_timestamp) AS first_seen, max(invoice_timestamp) AS last_seen,
       count(*) AS line_count
FROM staged WHERE stock_code IS NOT NULL AND unit_price > 0 AND NOT is_return_or_adjustment
GROUP BY 1, 2
"""

RETURN_TO_SALE_MATCH_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES},
returns AS (
    SELECT row_number() OVER () AS rid, * FROM staged
    WHERE is_cancellation_invoice AND quantity < 0 AND customer_id IS NOT NULL
      AND stock_code IS NOT NULL AND invoice_timestamp IS NOT NULL
),
sales AS (SELECT * FROM staged WHERE NOT is_return_or_adjustment AND quantity > 0),
ranked AS (
    SELECT r.rid, s.invoice_no AS matched_invoice_no, s.invoice_timestamp AS matched_invoice_timestamp,
           s.quantity AS matched_quantity,
           row_number() OVER (PARTITION BY r.rid ORDER BY s.invoice_timestamp DESC, s.invoice_no DESC NULLS LAST,
                                                           s.unit_price DESC NULLS LAST, s.quantity DESC NULLS LAST) AS rn
    FROM returns r JOIN sales s
      ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_timestamp < r.invoice_timestamp
)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.invoice_timestamp, r.quantity, r.unit_price,
       k.matched_invoice_no, k.matched_invoice_timestamp, k.matched_quantity
FROM returns r LEFT JOIN ranked k ON k.rid = r.rid AND k.rn = 1
"""

LATE_LINES_BY_MONTH_SQL = f"""
WITH {_PARSED_LINES}
SELECT date_trunc('month', invoice_timestamp)::DATE AS month_start_date, count(*) AS line_count,
       count(*) FILTER (WHERE loaded_at > invoice_timestamp + INTERVAL 24 HOUR) AS late_line_count,
       max(epoch_us(loaded_at) - epoch_us(invoice_timestamp)) / 3600000000.0 AS max_delay_hours
FROM parsed WHERE invoice_timestamp IS NOT NULL GROUP BY 1
"""

DUPLICATE_LINE_REPORT_SQL = f"""
WITH {_PARSED_LINES},
raw_keyed AS (
    SELECT p.*, i.invoice AS r1, i.stock_code AS r2, i.description AS r3, i.quantity AS r4,
           i.invoice_date AS r5, i.price AS r6, i.customer_id AS r7, i.country AS r8
    FROM (SELECT row_number() OVER () AS rid, * FROM invoice_lines) i
    JOIN (SELECT row_number() OVER () AS rid, * FROM parsed) p USING (rid)
)
SELECT invoice_no, stock_code, product_name, quantity, invoice_timestamp, unit_price, customer_id, country,
       count(*) AS raw_row_count,
       count(DISTINCT (r1, r2, r3, r4, r5, r6, r7, r8)) AS raw_variant_count
FROM raw_keyed
GROUP BY ALL HAVING count(*) > 1
"""

_RAW_TYPED = r"""
typed AS (
    SELECT *,
        TRY_CAST(quantity AS DOUBLE) AS quantity_number,
        TRY_CAST(price AS DOUBLE) AS price_number,
        TRY_CAST(customer_id AS DOUBLE) AS customer_number
    FROM invoice_lines
)"""

PROFILE_SUMMARY_SQL = f"""
WITH {_PARSED_LINES}, {_RAW_TYPED}
SELECT count(*) AS total_row_count,
       count(*) FILTER (WHERE customer_number IS NULL) AS null_customer_count,
       count(*) FILTER (WHERE description IS NULL OR description = '') AS null_description_count,
       count(*) FILTER (WHERE quantity_number <= 0) AS non_positive_quantity_count,
       count(*) FILTER (WHERE price_number <= 0) AS non_positive_price_count,
       count(DISTINCT CASE WHEN country <> '' THEN country END) AS distinct_country_count,
       (SELECT min(invoice_timestamp) FROM parsed) AS minimum_invoice_date,
       (SELECT max(invoice_timestamp) FROM parsed) AS maximum_invoice_date
FROM typed
"""

PROFILE_ENTITIES_SQL = f"""
WITH {_RAW_TYPED}
SELECT count(*) AS total_row_count,
       count(DISTINCT CASE WHEN invoice <> '' THEN invoice END) AS distinct_invoice_count,
       count(DISTINCT CASE WHEN stock_code <> '' THEN stock_code END) AS distinct_product_count,
       count(DISTINCT customer_number) AS distinct_customer_count
FROM typed
"""

PROFILE_NULLS_SQL = """
SELECT count(*) FILTER (WHERE invoice IS NULL OR invoice = '') AS null_invoice_count,
       count(*) FILTER (WHERE stock_code IS NULL OR stock_code = '') AS null_stock_code_count,
       count(*) FILTER (WHERE invoice_date IS NULL OR invoice_date = '') AS null_invoice_date_count,
       count(*) FILTER (WHERE country IS NULL OR country = '') AS null_country_count
FROM invoice_lines
"""

PROFILE_CANCELLATIONS_SQL = f"""
WITH {_RAW_TYPED},
flagged AS (
    SELECT *, CASE WHEN invoice IS NOT NULL AND invoice <> '' THEN upper(invoice) LIKE 'C%' END AS on_c FROM typed
)
SELECT count(*) FILTER (WHERE on_c) AS cancellation_row_count,
       count(DISTINCT CASE WHEN on_c THEN invoice END) AS cancellation_invoice_count,
       count(*) FILTER (WHERE quantity_number < 0) AS negative_quantity_count,
       count(*) FILTER (WHERE quantity_number < 0 AND on_c) AS negative_quantity_with_c_invoice_count,
       count(*) FILTER (WHERE quantity_number < 0 AND NOT on_c) AS negative_quantity_without_c_invoice_count
FROM flagged
"""

PROFILE_DUPLICATES_SQL = """
SELECT count(*) AS duplicate_group_count, coalesce(sum(n - 1), 0) AS extra_duplicate_row_count
FROM (
    SELECT count(*) AS n FROM invoice_lines
    GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
    HAVING count(*) > 1
)
"""

PREVIEW_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines
ORDER BY invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST, quantity NULLS LAST,
         invoice_date NULLS LAST, price NULLS LAST, customer_id NULLS LAST, country NULLS LAST
LIMIT 5
"""

CHECK_HISTORY_INTERVALS_SQL = """
WITH h AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count FROM customer_history),
numbered AS (SELECT row_number() OVER () AS rid, * FROM customer_history),
problems AS (
    SELECT customer_id, 'several_open' AS problem FROM h WHERE valid_to IS NULL
    GROUP BY customer_id HAVING count(*) > 1
    UNION
    SELECT a.customer_id, 'overlap' FROM numbered a JOIN numbered b
      ON a.customer_id = b.customer_id AND a.rid < b.rid
     AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
     AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
    UNION
    SELECT customer_id, 'empty_interval' FROM customer_history WHERE valid_to <= valid_from
    UNION
    SELECT customer_id, 'repeated_scd_id' FROM customer_history
    WHERE scd_id IN (SELECT scd_id FROM customer_history GROUP BY scd_id HAVING count(*) > 1)
)
SELECT p.customer_id, p.problem, (SELECT count(*) FROM customer_history c WHERE c.customer_id = p.customer_id) AS version_count
FROM problems p
"""

CUSTOMER_COUNTRY_CHANGES_SQL = """
WITH v AS (
    SELECT customer_id, valid_from, country, customer_segment,
           lag(country) OVER w AS old_country, lag(customer_segment) OVER w AS old_segment,
           row_number() OVER w AS n
    FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, scd_id)
)
SELECT customer_id, valid_from AS changed_at, old_country, country AS new_country,
       old_segment, customer_segment AS new_segment
FROM v WHERE n > 1 AND (old_country IS DISTINCT FROM country OR old_segment IS DISTINCT FROM customer_segment)
"""

APPROX_TOP_PRODUCTS_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT stock_code, CAST(count(*) AS DOUBLE) AS line_estimate
FROM staged WHERE stock_code IS NOT NULL GROUP BY stock_code
HAVING count(*) > 0.01 * (SELECT count(*) FROM staged WHERE stock_code IS NOT NULL)
"""

STREAM_DAILY_COUNTRY_SALES_SQL = f"""
WITH {_PARSED_LINES}, {_STAGED_LINES}
SELECT CAST(invoice_timestamp AS DATE) AS sale_date, coalesce(country, 'Unknown') AS country,
       count(*) AS line_count, coalesce(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END), 0) AS sold_quantity,
       sum(line_amount) AS net_amount
FROM staged WHERE invoice_timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATE_LINE_ALERTS_SQL = f"""
WITH {_PARSED_LINES},
firsts AS (
    SELECT invoice_no, stock_code, product_name, quantity, invoice_timestamp, unit_price, customer_id, country,
           min(loaded_at) AS first_loaded_at
    FROM parsed WHERE invoice_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, (epoch_us(first_loaded_at) - epoch_us(invoice_timestamp)) / 3600000000.0 AS delay_hours
FROM firsts WHERE first_loaded_at > invoice_timestamp + INTERVAL 24 HOUR
"""

SNAPSHOT_CUSTOMERS_SQL = f"""
WITH {_PARSED_LINES},
run AS (SELECT as_of FROM snapshot_runs WHERE run_id = 7),
latest AS (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY invoice_timestamp DESC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM parsed WHERE customer_id IS NOT NULL AND invoice_timestamp < (SELECT as_of FROM run)
),
segments AS (
    SELECT customer_id, customer_segment,
           row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, customer_segment ASC) AS rn
    FROM (SELECT DISTINCT * FROM segment_overrides) WHERE effective_from <= (SELECT as_of FROM run)
),
source AS (
    SELECT l.customer_id, coalesce(l.country, 'Unknown') AS country,
           coalesce(s.customer_segment, 'Standard') AS customer_segment
    FROM latest l LEFT JOIN segments s ON s.customer_id = l.customer_id AND s.rn = 1
    WHERE l.rn = 1
),
kept AS (
    SELECT h.customer_id, h.country, h.customer_segment, h.valid_from,
           CASE WHEN h.valid_to IS NULL AND s.customer_id IS NOT NULL
                     AND (h.country IS DISTINCT FROM s.country OR h.customer_segment IS DISTINCT FROM s.customer_segment)
                THEN (SELECT as_of FROM run) ELSE h.valid_to END AS valid_to,
           h.scd_id
    FROM customer_history h LEFT JOIN source s ON s.customer_id = h.customer_id
),
opened AS (
    SELECT s.customer_id, s.country, s.customer_segment, (SELECT as_of FROM run) AS valid_from,
           CAST(NULL AS TIMESTAMP) AS valid_to,
           md5(CAST(s.customer_id AS VARCHAR) || '|' || strftime((SELECT as_of FROM run), '%Y-%m-%d %H:%M:%S')) AS scd_id
    FROM source s
    WHERE NOT EXISTS (
        SELECT 1 FROM customer_history h
        WHERE h.customer_id = s.customer_id AND h.valid_to IS NULL
          AND h.country IS NOT DISTINCT FROM s.country AND h.customer_segment IS NOT DISTINCT FROM s.customer_segment
    )
)
SELECT * FROM kept UNION ALL SELECT * FROM opened
"""

UNMATCHED_CUSTOMER_LINES_SQL = f"""
WITH {_STAR},
lost AS (
    SELECT n.customer_id, n.invoice_timestamp
    FROM numbered n LEFT JOIN matches m ON m.order_line_sk = n.order_line_sk AND m.rn = 1
    WHERE n.customer_id IS NOT NULL AND n.invoice_timestamp IS NOT NULL AND m.customer_sk IS NULL
)
SELECT customer_id, count(*) AS line_count, min(invoice_timestamp) AS first_unmatched_timestamp,
       max(invoice_timestamp) AS last_unmatched_timestamp,
       customer_id IN (SELECT customer_id FROM customer_history) AS has_any_version
FROM lost GROUP BY customer_id
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH {_STAR},
product_sales AS (
    SELECT s.month_start_date, s.product_sk, p.stock_code, sum(s.line_amount) AS net_sales_amount
    FROM sales s LEFT JOIN dim_product p ON p.product_sk = s.product_sk
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month_start_date
                                     ORDER BY net_sales_amount DESC, stock_code ASC NULLS LAST) AS INTEGER) AS sales_rank
    FROM product_sales WHERE product_sk IS NOT NULL AND net_sales_amount IS NOT NULL
)
SELECT month_start_date, sales_rank, product_sk, stock_code, net_sales_amount FROM ranked WHERE sales_rank <= 10
"""

PUBLISH_FACT_BY_MONTH_SQL = f"""
WITH {_STAR}
SELECT date_trunc('month', invoice_timestamp)::DATE AS month_start_date, count(*) AS row_count,
       sum(line_amount) AS net_amount
FROM fact GROUP BY 1
"""

ANOMALY_SAMPLES_SQL = f"""
WITH {_RAW_TYPED},
price_rule AS (
    SELECT 'non_positive_price' AS rule, invoice, stock_code, description, quantity, price, customer_id, country
    FROM typed WHERE price_number <= 0
    ORDER BY invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST, quantity NULLS LAST,
             price NULLS LAST, customer_id NULLS LAST, country NULLS LAST
    LIMIT 20
),
quantity_rule AS (
    SELECT 'negative_quantity' AS rule, invoice, stock_code, description, quantity, price, customer_id, country
    FROM typed WHERE quantity_number < 0
    ORDER BY invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST, quantity NULLS LAST,
             price NULLS LAST, customer_id NULLS LAST, country NULLS LAST
    LIMIT 20
)
SELECT * FROM price_rule UNION ALL SELECT * FROM quantity_rule
"""

VALIDATE_RAW_LINES_SQL = f"""
WITH {_PARSED_LINES},
both_forms AS (
    SELECT r.*, c.invoice AS c_invoice, c.stock_code AS c_stock_code, c.invoice_date AS c_invoice_date,
           c.quantity AS c_quantity, c.price AS c_price, c.customer_id AS c_customer_id, c.country AS c_country,
           p.invoice_timestamp, p.quantity AS p_quantity, p.unit_price, p.customer_id AS p_customer_id
    FROM (SELECT row_number() OVER () AS rid, * FROM invoice_lines) r
    JOIN (SELECT row_number() OVER () AS rid, * FROM cleaned) c USING (rid)
    JOIN (SELECT row_number() OVER () AS rid, * FROM parsed) p USING (rid)
),
flagged AS (
    SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at,
           list_sort(list_filter([
               CASE WHEN c_invoice IS NULL THEN 'missing_invoice' END,
               CASE WHEN c_stock_code IS NULL THEN 'missing_stock_code' END,
               CASE WHEN c_invoice_date IS NULL THEN 'missing_invoice_date' END,
               CASE WHEN c_quantity IS NULL THEN 'missing_quantity' END,
               CASE WHEN c_price IS NULL THEN 'missing_price' END,
               CASE WHEN c_country IS NULL THEN 'missing_country' END,
               CASE WHEN c_invoice_date IS NOT NULL AND invoice_timestamp IS NULL THEN 'bad_invoice_date' END,
               CASE WHEN c_quantity IS NOT NULL AND p_quantity IS NULL THEN 'bad_quantity' END,
               CASE WHEN c_price IS NOT NULL AND unit_price IS NULL THEN 'bad_price' END,
               CASE WHEN c_customer_id IS NOT NULL AND p_customer_id IS NULL THEN 'bad_customer_id' END
           ], lambda x: x IS NOT NULL)) AS problems
    FROM both_forms
)
SELECT * FROM flagged WHERE len(problems) > 0
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {_STAR}
SELECT 'dim_customer' AS table_name, 'customer_segment' AS column_name, customer_segment AS bad_value, count(*) AS row_count
FROM dim_customer WHERE customer_segment NOT IN ('Standard', 'Premium', 'Unknown') GROUP BY 3
UNION ALL
SELECT 'mart_monthly_sales', 'month_number', CAST(month_number AS VARCHAR), count(*)
FROM mart WHERE month_number NOT BETWEEN 1 AND 12 GROUP BY 3
"""

SCD0_CUSTOMER_COUNTRY_SQL = f"""
WITH {_PARSED_LINES}, {_CUSTOMER_SOURCE},
first_versions AS (
    SELECT customer_id, arg_min(country, (valid_from, scd_id)) AS country FROM customer_history GROUP BY customer_id
)
SELECT coalesce(f.customer_id, s.customer_id) AS customer_id,
       CASE WHEN f.customer_id IS NOT NULL THEN f.country ELSE s.country END AS country,
       f.customer_id IS NULL AS is_new
FROM first_versions f FULL OUTER JOIN source s ON s.customer_id = f.customer_id
"""

SCD3_CUSTOMER_SEGMENT_SQL = f"""
WITH {_PARSED_LINES}, {_CUSTOMER_SOURCE},
opened AS (
    SELECT customer_id, arg_max(customer_segment, (valid_from, scd_id)) AS current_segment,
           max(valid_from) AS current_from
    FROM customer_history WHERE valid_to IS NULL GROUP BY customer_id
),
existing AS (
    SELECT c.customer_id, o.current_segment,
           (SELECT arg_max(h.customer_segment, (h.valid_from, h.scd_id)) FROM customer_history h
             WHERE h.customer_id = c.customer_id AND h.valid_from < o.current_from
               AND h.customer_segment IS DISTINCT FROM o.current_segment) AS previous_segment
    FROM (SELECT DISTINCT customer_id FROM customer_history) c LEFT JOIN opened o USING (customer_id)
)
SELECT coalesce(e.customer_id, s.customer_id) AS customer_id,
       CASE WHEN e.customer_id IS NOT NULL AND s.customer_id IS NOT NULL
                 AND e.current_segment IS DISTINCT FROM s.customer_segment THEN s.customer_segment
            WHEN e.customer_id IS NOT NULL THEN e.current_segment
            ELSE s.customer_segment END AS current_segment,
       CASE WHEN e.customer_id IS NOT NULL AND s.customer_id IS NOT NULL
                 AND e.current_segment IS DISTINCT FROM s.customer_segment THEN e.current_segment
            WHEN e.customer_id IS NOT NULL THEN e.previous_segment END AS previous_segment
FROM existing e FULL OUTER JOIN source s ON s.customer_id = e.customer_id
"""

SCD1_CUSTOMER_COUNTRY_SQL = f"""
WITH {_PARSED_LINES}, {_CUSTOMER_SOURCE},
existing AS (
    SELECT customer_id, arg_max(country, (valid_from, scd_id)) AS country,
           arg_max(customer_segment, (valid_from, scd_id)) AS customer_segment
    FROM customer_history WHERE valid_to IS NULL GROUP BY customer_id
),
keyed AS (SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key FROM existing),
merged AS (
    SELECT coalesce(k.customer_id, s.customer_id) AS customer_id, k.customer_key,
           CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE k.country END AS country,
           CASE WHEN s.customer_id IS NOT NULL THEN s.customer_segment ELSE k.customer_segment END AS customer_segment
    FROM keyed k FULL OUTER JOIN source s ON s.customer_id = k.customer_id
)
SELECT customer_id,
       CAST(coalesce(customer_key,
                     (SELECT count(*) FROM existing)
                     + row_number() OVER (PARTITION BY customer_key IS NULL ORDER BY customer_id)) AS BIGINT)
           AS customer_key,
       country, customer_segment
FROM merged
"""

CHECK_NOT_NULL_KEYS_SQL = f"""
WITH {_STAR}
SELECT 'dim_product' AS table_name, 'product_sk' AS column_name, count(*) FILTER (WHERE product_sk IS NULL) AS null_count FROM dim_product
UNION ALL SELECT 'dim_date', 'date_sk', count(*) FILTER (WHERE date_sk IS NULL) FROM dim_date
UNION ALL SELECT 'dim_customer', 'customer_sk', count(*) FILTER (WHERE customer_sk IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'customer_segment', count(*) FILTER (WHERE customer_segment IS NULL) FROM dim_customer
UNION ALL SELECT 'fact_orders', 'order_line_sk', count(*) FILTER (WHERE order_line_sk IS NULL) FROM fact
UNION ALL SELECT 'fact_orders', 'customer_sk', count(*) FILTER (WHERE customer_sk IS NULL) FROM fact
UNION ALL SELECT 'fact_orders', 'product_sk', count(*) FILTER (WHERE product_sk IS NULL) FROM fact
UNION ALL SELECT 'fact_orders', 'date_sk', count(*) FILTER (WHERE date_sk IS NULL) FROM fact
UNION ALL SELECT 'mart_monthly_sales', 'monthly_sales_sk', count(*) FILTER (WHERE monthly_sales_sk IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'month_start_date', count(*) FILTER (WHERE month_start_date IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'year', count(*) FILTER (WHERE year IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'month_number', count(*) FILTER (WHERE month_number IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'month_name', count(*) FILTER (WHERE month_name IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'country', count(*) FILTER (WHERE country IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'order_line_count', count(*) FILTER (WHERE order_line_count IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'invoice_count', count(*) FILTER (WHERE invoice_count IS NULL) FROM mart
UNION ALL SELECT 'mart_monthly_sales', 'net_sales_amount', count(*) FILTER (WHERE net_sales_amount IS NULL) FROM mart
"""

RUN_MODELS_SQL = f"""
WITH {_STAR}
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_orders', count(*) FROM fact
UNION ALL SELECT 'mart_monthly_sales', count(*) FROM mart
"""
