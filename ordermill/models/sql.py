"""What the models must return, stated plainly in DuckDB SQL over the source tables. Tests compare the two."""

from ordermill.models.domain import ORDER_STATUSES


def timestamp_sql(column: str) -> str:
    """The timestamp in a text column, or null."""
    layout = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({column}, '{layout}') THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"


def ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """A quotient of amounts or counts, rounded half away from zero in whole numbers."""
    top = f"(({numerator}) * 100)::HUGEINT"
    bottom = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    steps = f"(2 * abs({top}) * {10**digits} + abs({bottom})) // (2 * abs({bottom}))"
    return f"((sign({top}) * sign({bottom}) * ({steps}))::DOUBLE / {10**digits})"


def mean(column: str, digits: int) -> str:
    """A rounded mean."""
    return ratio_sql(f"sum({column})", f"count({column})", digits)


def segment_sql(value: str) -> str:
    """The value segment of a lifetime value."""
    return (
        f"if({value} > 500, 'high_value', if({value} > 100, 'mid_value', 'low_value'))"
    )


ORDER_STATUSES_SQL = str(ORDER_STATUSES)

# Named subqueries that most statements start from.
MODEL_CTES = f"""
    WITH RECURSIVE timed_orders AS (
        SELECT *,
               {timestamp_sql("order_purchase_timestamp")} AS purchase_ts,
               {timestamp_sql("order_delivered_customer_date")} AS delivered_ts,
               {timestamp_sql("order_estimated_delivery_date")} AS promised_ts,
               date_trunc('month', purchase_ts)::TIMESTAMP AS month,
               (delivered_ts::DATE - purchase_ts::DATE)::INT AS days,
               (date_diff('second', purchase_ts, delivered_ts) // 86400)::INT AS elapsed
        FROM raw_orders
    ),
    order_rows AS (
        SELECT order_id, customer_id, order_status, purchase_ts, month,
               sum(price) AS value, count(order_item_id) AS items, max(days) AS days
        FROM timed_orders JOIN raw_order_items USING (order_id)
        GROUP BY ALL
    ),
    mart_rows AS (
        SELECT order_id, customer_id, order_status, purchase_ts, elapsed,
               sum(price) AS value, count(order_item_id) AS items
        FROM timed_orders JOIN raw_order_items USING (order_id)
        WHERE price >= 0
        GROUP BY ALL
    ),
    accounts AS (
        SELECT customer_id, count(*) AS orders, sum(value) AS lifetime,
               {mean("days", 1)}::DECIMAL(18, 1) AS mean_days, {segment_sql("lifetime")} AS segment
        FROM order_rows
        GROUP BY customer_id
    ),
    categorised_items AS (
        SELECT * FROM raw_order_items
        LEFT JOIN (SELECT product_id, min(product_category_name) AS category FROM raw_products GROUP BY ALL)
        USING (product_id)
    ),
    located_orders AS (
        SELECT * FROM timed_orders
        LEFT JOIN (SELECT customer_id, min(customer_state) AS state FROM raw_customers GROUP BY ALL)
        USING (customer_id)
    ),
    order_places AS (SELECT order_id, min(month) AS month, min(state) AS state FROM located_orders GROUP BY ALL)
"""

STG_ORDERS_SQL = f"""{MODEL_CTES}
    SELECT order_id, customer_id, order_status, purchase_ts, delivered_ts FROM timed_orders WHERE order_id NOTNULL
"""

STG_ORDER_ITEMS_SQL = """
    SELECT * EXCLUDE (shipping_limit_date) FROM raw_order_items WHERE order_id NOTNULL AND price >= 0
"""

STG_CUSTOMERS_SQL = """
    SELECT customer_id, customer_unique_id, customer_state, customer_zip_code_prefix
    FROM raw_customers WHERE customer_id NOTNULL
"""

ORDER_METRICS_SQL = f"""{MODEL_CTES}
    SELECT order_id, customer_id, order_status, purchase_ts AS order_purchase_timestamp,
           value::DOUBLE AS total_value, items AS items_count, days AS delivery_days
    FROM order_rows
"""

CUSTOMER_STATS_SQL = f"""{MODEL_CTES}
    SELECT customer_id, orders AS total_orders, lifetime::DOUBLE AS lifetime_value,
           mean_days::DOUBLE AS avg_delivery_days, segment AS customer_segment
    FROM accounts
"""

MONTHLY_REVENUE_SQL = f"""{MODEL_CTES}
    SELECT month, sum(value)::DOUBLE AS revenue, count(DISTINCT customer_id) AS unique_customers,
           count(*) AS total_orders
    FROM order_rows GROUP BY month ORDER BY month NULLS FIRST
"""

MART_ORDER_METRICS_SQL = f"""{MODEL_CTES}
    SELECT order_id, customer_id, order_status, purchase_ts, elapsed AS delivery_days,
           value::DOUBLE AS total_value, items AS items_count
    FROM mart_rows
"""

MART_DELIVERY_QUALITY_SQL = f"""{MODEL_CTES}
    SELECT order_status, count(*) AS orders, {mean("elapsed", 1)} AS avg_delivery_days,
           {mean("value", 2)} AS avg_order_value
    FROM mart_rows GROUP BY order_status
"""

DEDUPLICATE_ORDERS_SQL = f"""{MODEL_CTES}
    SELECT order_id, customer_id, order_status, purchase_ts, delivered_ts,
           count(*) OVER (PARTITION BY order_id) AS source_rows
    FROM timed_orders
    WHERE order_id NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered_ts DESC NULLS LAST, purchase_ts DESC NULLS LAST,
                 order_status NULLS LAST, customer_id NULLS LAST
    )
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id NOTNULL
    ),
    firsts AS (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_unique_id) AS first_account
        FROM holdings WHERE customer_unique_id NOTNULL
    ),
    links AS (
        SELECT customer_id AS near, first_account AS far FROM firsts
        UNION ALL
        SELECT first_account, customer_id FROM firsts
    ),
    reach(customer_id, other) AS (
        SELECT customer_id, customer_id FROM holdings
        UNION
        SELECT far, other FROM reach JOIN links ON near = customer_id WHERE other < far
    ),
    members AS (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY ALL),
    sizes AS (
        SELECT cluster_id, count(DISTINCT customer_id) AS accounts,
               count(DISTINCT customer_unique_id) AS person_ids
        FROM members JOIN holdings USING (customer_id) GROUP BY ALL
    )
    SELECT customer_id, cluster_id, accounts, person_ids FROM members JOIN sizes USING (cluster_id)
"""

ORDER_STATUS_HISTORY_SQL = """
    WITH changes AS (
        SELECT DISTINCT order_id, changed_at, update_id, is_deleted, order_status,
               if(is_deleted, 'removed', coalesce('status ' || order_status, 'unknown')) AS state
        FROM order_updates WHERE order_id NOTNULL
    ),
    starts AS (
        SELECT * FROM changes
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
    ),
    periods AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS valid_to
        FROM starts
    )
    SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id))::INT AS version,
           order_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM periods WHERE NOT is_deleted
"""
