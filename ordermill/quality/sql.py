"""What the quality reports must return, stated plainly in DuckDB SQL. Tests compare the two."""

from ordermill.models.sql import (
    ORDER_STATUSES_SQL,
    MODEL_CTES,
    ratio_sql,
    timestamp_sql,
)
from ordermill.quality.audits import TABLE_KEYS, FOREIGN_KEYS
from ordermill.sources.tables import RAW_COLUMNS

_DUPLICATE_ORDER_PREDICATE = (
    "order_id IN (SELECT order_id FROM raw_orders GROUP BY ALL HAVING count(*) > 1)"
)

# The standing row-level checks: table, check type, column, and the condition that a violating row meets.
VIOLATIONS = (
    ("orders", "not_null", "order_id", "order_id ISNULL"),
    ("orders", "not_null", "customer_id", "customer_id ISNULL"),
    (
        "orders",
        "not_null",
        "order_purchase_timestamp",
        "order_purchase_timestamp ISNULL",
    ),
    ("orders", "unique", "order_id", _DUPLICATE_ORDER_PREDICATE),
    ("orders", "in_set", "order_status", f"order_status NOT IN {ORDER_STATUSES_SQL}"),
    ("order_items", "not_null", "order_id", "order_id ISNULL"),
    ("order_items", "not_null", "product_id", "product_id ISNULL"),
    ("order_items", "not_null", "seller_id", "seller_id ISNULL"),
    ("order_items", "between", "price", "price NOT BETWEEN 0 AND 10000"),
    ("order_items", "between", "freight_value", "freight_value NOT BETWEEN 0 AND 5000"),
    ("customers", "not_null", "customer_id", "customer_id ISNULL"),
    ("customers", "not_null", "customer_state", "customer_state ISNULL"),
    (
        "customers",
        "between",
        "customer_zip_code_prefix",
        "customer_zip_code_prefix NOT BETWEEN 0 AND 99999",
    ),
)

UNEXPECTED_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, bad_value))::INT AS value_rank,
           (sum(count(*)) OVER ())::BIGINT AS unexpected_count
    FROM raw_{table} WHERE {condition} GROUP BY bad_value QUALIFY value_rank <= 20
    """
    for table, check_type, column, condition in VIOLATIONS
    if check_type != "not_null"
)

DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM raw_{table}) AS row_count,
           (SELECT count(*) FROM raw_{table}) - coalesce(sum(n), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (n > 1) AS duplicated_keys,
           coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_in_duplicated_keys,
           coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS n, count(DISTINCT whole_row) AS variants FROM raw_{table} whole_row
        WHERE {" AND ".join(f"{column} NOTNULL" for column in key)} GROUP BY {", ".join(key)}
    )
    """ for table, key in TABLE_KEYS.items())

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) - count(id) AS null_rows, count(id) FILTER (NOT is_known) AS orphan_rows,
           count(DISTINCT id) FILTER (NOT is_known) AS orphan_keys, orphan_rows = 0 AS success
    FROM (
        SELECT {column} AS id, EXISTS (FROM raw_{parent} p WHERE p.{column} = c.{column}) AS is_known
        FROM raw_{child} c
    )
    """ for child, parent, column in FOREIGN_KEYS)

ORDER_TIMELINE_CHECKS_SQL = MODEL_CTES + " UNION ALL ".join(
    f"SELECT order_id, '{problem}' AS problem, count(*) AS row_count FROM timed_orders WHERE {condition} GROUP BY 1"
    for problem, condition in {
        "bad_purchase_time": "order_purchase_timestamp NOTNULL AND purchase_ts ISNULL",
        "bad_delivery_time": "order_delivered_customer_date NOTNULL AND delivered_ts ISNULL",
        "delivered_before_purchase": "delivered_ts < purchase_ts",
        "delivered_without_time": "order_status = 'delivered' AND delivered_ts ISNULL",
        "time_without_delivered": "order_status <> 'delivered' AND delivered_ts NOTNULL",
    }.items()
)

ITEM_NUMBERING_CHECK_SQL = """
    SELECT order_id, count(*) AS line_count, count(*) - count(place) AS unnumbered,
           count(place) - count(DISTINCT place) AS repeated,
           coalesce(max(place), 0) - count(DISTINCT place) AS missing
    FROM (SELECT *, if(order_item_id >= 1, order_item_id, NULL) AS place FROM raw_order_items)
    WHERE order_id NOTNULL GROUP BY order_id
    HAVING list(coalesce(order_item_id, 0) ORDER BY order_item_id) <> generate_series(1, count(*))
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
           min(length(word))::INT AS min_length, max(length(word))::INT AS max_length,
           first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
    FROM (
        SELECT {column}::VARCHAR AS value, count({column}) OVER (PARTITION BY {column}) AS n,
               {"NULL" if data_type == "string" else column}::DOUBLE AS number,
               {column if data_type == "string" else "NULL"}::VARCHAR AS word
        FROM raw_{table}
    )
    """
    for table in ("orders", "order_items", "customers", "products")
    for column, data_type in RAW_COLUMNS[table].items()
)

LINEAGE_RECONCILIATION_SQL = f"""{MODEL_CTES}
    SELECT order_id, metrics_value::DOUBLE AS metrics_value, mart_value::DOUBLE AS mart_value,
           metrics_days, mart_days,
           CASE WHEN mart_value ISNULL THEN 'missing_in_mart'
                WHEN metrics_value <> mart_value THEN 'value_differs'
                WHEN metrics_days IS DISTINCT FROM mart_days THEN 'days_differ'
                ELSE 'same' END AS verdict
    FROM (SELECT order_id, sum(value) AS metrics_value, max(days) AS metrics_days FROM order_rows GROUP BY 1)
    LEFT JOIN (SELECT order_id, sum(value) AS mart_value, max(elapsed) AS mart_days FROM mart_rows GROUP BY 1)
    USING (order_id)
"""

REVENUE_BRIDGE_SQL = """
    WITH matched AS (
        SELECT price AS p,
               (SELECT count(*) FROM raw_orders o WHERE o.order_id = i.order_id) AS m,
               (SELECT count(product_category_name) FROM raw_products p WHERE p.product_id = i.product_id) AS k
        FROM raw_order_items i
    )
""" + " UNION ALL ".join(
    f"SELECT '{line}' AS line, coalesce({amount}, 0)::DECIMAL(38, 2) AS amount FROM matched"
    for line, amount in {
        "raw_items": "sum(p)",
        "no_order": "sum(-p) FILTER (m = 0)",
        "repeated_orders": "sum(p * (m - 1)) FILTER (m > 1)",
        "order_metrics": "sum(p * m)",
        "negative_prices": "sum(-p * m) FILTER (p < 0)",
        "mart": "sum(p * m) FILTER (p >= 0)",
        "no_category": "sum(-p) FILTER (k = 0)",
        "repeated_products": "sum(p * (k - 1)) FILTER (k > 1)",
        "categories": "sum(p * k)",
    }.items()
)

PAYMENT_RECONCILIATION_SQL = """
    SELECT order_id, billed, paid, coalesce(paid, 0) - coalesce(billed, 0) AS difference,
           CASE WHEN billed ISNULL THEN 'no_items' WHEN paid ISNULL THEN 'no_payment'
                WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS verdict
    FROM (
        SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS billed
        FROM raw_order_items GROUP BY order_id
    )
    FULL JOIN (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM raw_payments GROUP BY order_id)
    USING (order_id)
    WHERE order_id NOTNULL AND billed IS DISTINCT FROM paid
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""{MODEL_CTES},
    calendar AS (
        SELECT unnest(generate_series(min(purchase_ts::DATE), max(purchase_ts::DATE), INTERVAL 1 DAY))::DATE AS day
        FROM timed_orders
    ),
    daily AS (
        SELECT day, count(purchase_ts) AS row_count
        FROM calendar LEFT JOIN timed_orders ON purchase_ts::DATE = day GROUP BY day
    ),
    judged AS (
        SELECT *, (
            SELECT if(count(*) = 8, median(past.row_count), NULL) FROM daily past
            WHERE daily.day - past.day IN (7, 14, 21, 28, 35, 42, 49, 56)
        )::DOUBLE AS baseline
        FROM daily
    )
    SELECT *, CASE WHEN baseline ISNULL THEN 'no_baseline' WHEN row_count < baseline / 2 THEN 'low'
                   WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
    FROM judged
"""

CATEGORY_MIX_DRIFT_SQL = f"""{MODEL_CTES},
    shares AS (
        SELECT month, category, count(*) AS lines, lines / sum(lines) OVER (PARTITION BY month) AS share
        FROM categorised_items JOIN order_places USING (order_id) WHERE month NOTNULL GROUP BY month, category
    ),
    moves AS (
        SELECT month, category, sum(lines) AS lines, abs(sum(share)) AS moved
        FROM (FROM shares UNION ALL SELECT month + INTERVAL 1 MONTH, category, NULL, -share FROM shares)
        GROUP BY month, category
    )
    SELECT month, sum(lines)::BIGINT AS line_count, count(lines) AS category_count,
           if(month - INTERVAL 1 MONTH IN (SELECT month FROM shares), sum(moved) / 2, NULL) AS drift
    FROM moves GROUP BY month HAVING count(lines) > 0
"""

PRICE_OUTLIERS_SQL = """
    SELECT order_id, order_item_id, product_id, price, middle::DOUBLE AS median_price
    FROM raw_order_items
    JOIN (
        SELECT product_id, median(price::DECIMAL(28, 3)) AS middle FROM raw_order_items
        GROUP BY product_id HAVING count(price) >= 5
    ) USING (product_id)
    WHERE middle > 0 AND (price > 5 * middle OR 5 * price::DECIMAL(28, 2) < middle)
"""

LEARNED_PRICE_BOUNDS_SQL = f"""{MODEL_CTES},
    dated AS (
        SELECT category, price::DOUBLE AS price, {timestamp_sql("shipping_limit_date")} >= '2024-07-01' AS is_checked
        FROM categorised_items WHERE category NOTNULL AND price NOTNULL
    ),
    bounds AS (
        SELECT category, count(*) AS training_rows,
               round(exp(avg(ln(price)) - 3 * stddev_samp(ln(price))), 2) AS lower_bound,
               round(exp(avg(ln(price)) + 3 * stddev_samp(ln(price))), 2) AS upper_bound
        FROM dated WHERE NOT is_checked AND price > 0 GROUP BY category HAVING count(*) >= 30
    )
    SELECT category AS product_category_name, training_rows, lower_bound, upper_bound,
           count(*) FILTER (is_checked) AS checked_rows,
           count(*) FILTER (is_checked AND price NOT BETWEEN lower_bound AND upper_bound) AS unexpected_count
    FROM bounds JOIN dated USING (category) GROUP BY ALL
"""

ZIP_STATE_CONFLICTS_SQL = """
    SELECT customer_zip_code_prefix, sum(n)::BIGINT AS row_count, count(*) AS state_count,
           first(customer_state ORDER BY n DESC, customer_state) AS likely_state,
           (sum(n) - max(n))::BIGINT AS conflicting_rows
    FROM (SELECT customer_zip_code_prefix, customer_state, count(*) AS n FROM raw_customers GROUP BY ALL)
    WHERE customer_zip_code_prefix NOTNULL AND customer_state NOTNULL
    GROUP BY customer_zip_code_prefix HAVING count(*) > 1
"""

CITY_SPELLING_VARIANTS_SQL = r"""
    SELECT *, first(customer_city) OVER (PARTITION BY folded ORDER BY row_count DESC, customer_city) AS preferred
    FROM (
        SELECT customer_city,
               trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t-\r]+', ' ', 'g'), ' ') AS folded,
               count(*) AS row_count
        FROM raw_customers GROUP BY customer_city
    )
    WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

REPAIRED_CUSTOMERS_SQL = f"""
    WITH accounts AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS source_rows FROM raw_customers
        WHERE customer_id NOTNULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id
            ORDER BY (customer_unique_id ISNULL)::INT + (customer_zip_code_prefix ISNULL)::INT
                     + (customer_city ISNULL)::INT + (customer_state ISNULL)::INT,
                     customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
        )
    ),
    majorities AS (
        SELECT customer_zip_code_prefix, customer_state AS likely_state FROM raw_customers
        WHERE customer_zip_code_prefix BETWEEN 0 AND 99999 AND customer_state NOTNULL
        GROUP BY customer_zip_code_prefix, customer_state
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY customer_zip_code_prefix)
    ),
    proposed AS (
        SELECT accounts.*, coalesce(preferred, customer_city) AS city, coalesce(likely_state, customer_state) AS state
        FROM accounts
        LEFT JOIN ({CITY_SPELLING_VARIANTS_SQL}) USING (customer_city)
        LEFT JOIN majorities USING (customer_zip_code_prefix)
    )
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, city AS customer_city, state AS customer_state,
           source_rows,
           concat_ws(',', if(city IS DISTINCT FROM proposed.customer_city, 'customer_city', NULL),
                     if(state IS DISTINCT FROM proposed.customer_state, 'customer_state', NULL)) AS repairs
    FROM proposed
"""

VIOLATION_IMPACT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check_type}' AS check_type, '{column}' AS column_name,
           (SELECT count(*) FROM raw_{table} WHERE {condition}) AS unexpected_count,
           (SELECT count(DISTINCT order_id) FROM raw_{table} WHERE {condition}) AS orders,
           coalesce(sum(price), 0)::DOUBLE AS revenue,
           {ratio_sql("100 * coalesce(sum(price), 0)", "SELECT sum(price) FROM raw_order_items", 2)} AS revenue_share_pct
    FROM raw_order_items WHERE order_id IN (SELECT order_id FROM raw_{table} WHERE {condition})
    """ for table, check_type, column, condition in VIOLATIONS if table != "customers")

_DAILY_FEED_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT changed_at::DATE AS day, '{check_type}' AS check_type, '{column}' AS column_name,
           count(*) AS element_count, count(*) FILTER ({condition}) AS unexpected_count
    FROM (SELECT DISTINCT * FROM order_updates) GROUP BY day
    """
    for table, check_type, column, condition in VIOLATIONS
    if table == "orders" and check_type != "unique"
)

VIOLATION_SPIKES_SQL = f"""
    WITH daily AS ({_DAILY_FEED_OUTCOMES}),
    rated AS (
        SELECT *, (
            SELECT (sum(unexpected_count)::DOUBLE + 0.5) / (sum(element_count) + 1) FROM daily past
            WHERE past.column_name = daily.column_name AND daily.day - past.day BETWEEN 1 AND 28
        ) AS rate
        FROM daily WHERE unexpected_count > 0
    )
    SELECT * EXCLUDE (rate), rate * element_count AS expected_count,
           (unexpected_count >= 3 AND unexpected_count > expected_count + 4 * sqrt(expected_count * (1 - rate)))
           IS TRUE AS is_spike
    FROM rated
"""

_CHANGED_ORDER_COLUMNS = ", ".join(
    f"if(bool_or(stored.{name} IS DISTINCT FROM latest.{name}), '{name}', NULL)"
    for name in RAW_COLUMNS["orders"]
)

PENDING_ORDER_CHANGES_SQL = f"""
    WITH latest AS (
        SELECT * FROM order_updates WHERE order_id NOTNULL
        QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC)
    ),
    compared AS (
        SELECT latest.order_id, count(stored.order_id) AS rows_before, (NOT is_deleted)::BIGINT AS rows_after,
               concat_ws(',', {_CHANGED_ORDER_COLUMNS}) AS varied
        FROM latest LEFT JOIN raw_orders AS stored ON stored.order_id = latest.order_id
        GROUP BY latest.order_id, is_deleted
    )
    SELECT order_id, if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'changed')) AS change,
           rows_before, rows_after, if(change = 'changed', varied, NULL) AS changed_columns
    FROM compared WHERE rows_before <> rows_after OR (rows_after = 1 AND varied <> '')
"""

CHECK_REGRESSIONS_SQL = f"""
    WITH latest AS (
        SELECT * FROM order_updates WHERE order_id NOTNULL
        QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC)
    ),
    versions AS (
        SELECT *, false AS is_later FROM raw_orders
        UNION ALL BY NAME SELECT *, true AS is_later FROM raw_orders ANTI JOIN latest USING (order_id)
        UNION ALL BY NAME SELECT *, true AS is_later FROM latest WHERE NOT is_deleted
    ),
    judged AS (
        SELECT order_id, is_later, checks.*
        FROM (SELECT *, count(order_id) OVER (PARTITION BY is_later, order_id) AS copies FROM versions),
        LATERAL (VALUES
            ('not_null', 'order_id', order_id ISNULL),
            ('not_null', 'customer_id', customer_id ISNULL),
            ('not_null', 'order_purchase_timestamp', order_purchase_timestamp ISNULL),
            ('unique', 'order_id', copies > 1),
            ('in_set', 'order_status', order_status NOT IN {ORDER_STATUSES_SQL})
        ) checks(check_type, column_name, is_broken)
    )
    SELECT check_type, column_name, order_id,
           count(*) FILTER (is_broken AND NOT is_later) AS violations_before,
           count(*) FILTER (is_broken AND is_later) AS violations_after,
           CASE WHEN violations_before > 0 AND violations_after > 0 THEN 'persisting'
                WHEN violations_after > 0 THEN if(bool_and(is_later), 'new', 'regressed')
                ELSE if(bool_or(is_later), 'fixed', 'removed') END AS verdict
    FROM judged GROUP BY check_type, column_name, order_id HAVING bool_or(is_broken)
"""
