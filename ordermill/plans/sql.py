"""DuckDB reference queries over the source tables. Tests compare their results with the batch jobs' reports."""

from ordermill.models.sql import ORDER_STATUSES_SQL, MODEL_CTES, mean, timestamp_sql
from ordermill.quality.sql import VIOLATIONS
from ordermill.reports.sql import CATEGORY_PERFORMANCE_SQL

TRANSFORM_RUN_SQL = f"""{MODEL_CTES}
    SELECT 'order_metrics' AS table_name, order_status AS bucket, count(*) AS row_count,
           count(*) AS total_orders, sum(value)::DOUBLE AS total_value
    FROM order_rows GROUP BY order_status
    UNION ALL
    SELECT 'customer_stats', segment, count(*), sum(orders)::BIGINT, sum(lifetime) FROM accounts GROUP BY segment
    UNION ALL
    SELECT 'monthly_revenue', strftime(month, '%Y-%m'), 1, count(*), sum(value) FROM order_rows GROUP BY month
"""

_ROW_CHECK_OUTCOMES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check_type}' AS check_type, '{column}' AS column_name,
           count(*) AS element_count, count(*) - count({column}) AS null_count,
           count(*) FILTER ({condition}) AS unexpected_count, NULL::DOUBLE AS observed_value,
           count(*) FILTER ({condition}) = 0 AS success, 'critical' AS severity
    FROM raw_{table}
    """ for table, check_type, column, condition in VIOLATIONS)

VALIDATE_RAW_TABLES_SQL = f"""{_ROW_CHECK_OUTCOMES}
    UNION ALL
    SELECT 'orders', 'row_count', '*', count(*), NULL, NULL, count(*), count(*) BETWEEN 90000 AND 120000, 'critical'
    FROM raw_orders
    UNION ALL
    SELECT 'customers', 'unique_proportion', 'customer_unique_id', count(*),
           count(*) - count(customer_unique_id), NULL,
           count(DISTINCT customer_unique_id) / nullif(count(customer_unique_id), 0) AS proportion,
           coalesce(proportion >= 0.95, false), 'critical'
    FROM raw_customers
"""

VALIDATION_SUMMARY_SQL = f"""
    WITH labelled AS (
        SELECT *, replace(check_type || ':' || column_name, ':*', '') AS label FROM ({VALIDATE_RAW_TABLES_SQL})
    ),
    verdicts AS (
        SELECT table_name, count(*) AS checks_total, count(*) FILTER (success) AS checks_passed,
               if(bool_and(success), 'PASSED', 'FAILED') AS status,
               coalesce(string_agg(label, ',' ORDER BY label) FILTER (NOT success), '') AS failed_checks
        FROM labelled GROUP BY table_name
    )
    SELECT *, (SELECT count(*) FROM verdicts WHERE status = 'PASSED') AS tables_passed,
           (SELECT coalesce(string_agg(table_name, ',' ORDER BY table_name), '')
            FROM verdicts WHERE status = 'FAILED') AS failed_tables
    FROM verdicts
"""

VALIDATION_BY_MONTH_SQL = MODEL_CTES + " UNION ALL ".join(f"""
    SELECT month, '{check_type}' AS check_type, '{column}' AS column_name, count(*) AS element_count,
           count(*) FILTER ({"copies > 1" if check_type == "unique" else condition}) AS unexpected_count,
           unexpected_count = 0 AS success
    FROM (SELECT *, count(order_id) OVER (PARTITION BY month, order_id) AS copies FROM timed_orders)
    GROUP BY month
    """ for table, check_type, column, condition in VIOLATIONS if table == "orders")

UNEXPECTED_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check_type}' AS check_type, '{column}' AS column_name,
           {"customer_id" if table == "customers" else "order_id"} AS row_id, {column}::VARCHAR AS bad_value
    FROM raw_{table} WHERE {condition}
    """ for table, check_type, column, condition in VIOLATIONS)

_MODELS = {}
_FAILURE_COUNT_EXPRS = {
    "not_null": "coalesce(sum(n) FILTER (id ISNULL), 0)",
    "unique": "count(id) FILTER (n > 1)",
}

BUILD_AND_TEST_MODELS_SQL = MODEL_CTES + " UNION ALL ".join(f"""
    SELECT '{model}' AS model_name, '{test}' AS test_name, '{column}' AS column_name,
           coalesce(sum(n), 0)::BIGINT AS model_rows, ({_FAILURE_COUNT_EXPRS[test]})::BIGINT AS failures,
           failures = 0 AS success
    FROM (SELECT {column} AS id, count(*) AS n FROM {_MODELS[model]} GROUP BY id)
    """ for model, column, tests in () for test in tests)

GATED_MART_PUBLISH_SQL = f"""{MODEL_CTES}
    SELECT order_id, customer_id, order_status, purchase_ts, elapsed AS delivery_days,
           sum(price)::DOUBLE AS total_value, count(order_item_id) AS items_count
    FROM (SELECT * FROM timed_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
    JOIN raw_order_items USING (order_id)
    WHERE customer_id NOTNULL AND purchase_ts NOTNULL AND (order_status ISNULL OR order_status IN {ORDER_STATUSES_SQL})
      AND product_id NOTNULL AND seller_id NOTNULL AND price BETWEEN 0 AND 10000
      AND coalesce(freight_value, 0) BETWEEN 0 AND 5000
    GROUP BY ALL
"""

PUBLISH_BUSINESS_VIEWS_SQL = f"""{MODEL_CTES}
    SELECT 'v_monthly_performance' AS view_name, count(*) AS row_count, sum(n)::DOUBLE AS control_total
    FROM (SELECT sum(value) AS n FROM order_rows GROUP BY month)
    UNION ALL
    SELECT 'v_delivery_quality', count(*), sum(n) FROM (SELECT count(*) AS n FROM order_rows GROUP BY order_status)
    UNION ALL
    SELECT 'v_customer_segments', count(*), sum(n) FROM (SELECT count(*) AS n FROM accounts GROUP BY segment)
    UNION ALL
    SELECT 'v_data_quality_summary', 1, count(*) FROM raw_orders
    UNION ALL
    SELECT 'v_category_performance', count(*), sum(revenue::DECIMAL(28, 2)) FROM ({CATEGORY_PERFORMANCE_SQL})
"""

DASHBOARD_REFRESH_SQL = f"""{MODEL_CTES}
    SELECT 'revenue' AS panel, strftime(month, '%Y-%m') AS label, sum(value)::DOUBLE AS amount
    FROM order_rows GROUP BY month
    UNION ALL
    SELECT 'customers', strftime(month, '%Y-%m'), count(DISTINCT customer_id) FROM order_rows GROUP BY month
    UNION ALL SELECT 'delivery', order_status, {mean("days", 1)} FROM order_rows GROUP BY order_status
    UNION ALL SELECT 'segments', segment, count(*) FROM accounts GROUP BY segment
    UNION ALL SELECT 'kpi', 'total_orders', count(DISTINCT order_id) FROM order_rows
    UNION ALL SELECT 'kpi', 'avg_order_value', {mean("value", 2)} FROM order_rows
    UNION ALL SELECT 'kpi', 'avg_delivery_days', {mean("days", 1)} FROM order_rows
    UNION ALL (
        SELECT 'categories', product_category_name, revenue FROM ({CATEGORY_PERFORMANCE_SQL})
        ORDER BY revenue DESC NULLS FIRST, product_category_name LIMIT 10
    )
"""

UPSERT_ORDERS_SQL = """
    WITH winners AS (
        SELECT * FROM order_updates WHERE order_id NOTNULL
        QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC)
    )
    SELECT *, NULL::BIGINT AS last_update_id FROM raw_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at), update_id AS last_update_id
    FROM winners WHERE NOT is_deleted
"""

INCREMENTAL_MONTHLY_REVENUE_SQL = f"""
    SELECT date_trunc('month', purchase_ts)::TIMESTAMP AS month, sum(price)::DOUBLE AS revenue,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT (order_id, customer_id, order_status, purchase_ts)) AS total_orders
    FROM (SELECT *, {timestamp_sql("order_purchase_timestamp")} AS purchase_ts FROM ({UPSERT_ORDERS_SQL}))
    JOIN raw_order_items USING (order_id)
    GROUP BY month
"""
