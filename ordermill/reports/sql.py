"""What the reports must return, stated plainly in DuckDB SQL over the source tables. Tests compare the two."""

from ordermill.models.sql import (
    ORDER_STATUSES_SQL,
    MODEL_CTES,
    mean,
    ratio_sql,
    segment_sql,
    timestamp_sql,
)

KPI_SUMMARY_SQL = f"""{MODEL_CTES}
    SELECT count(DISTINCT order_id) AS total_orders, {mean("value", 2)} AS avg_order_value,
           {mean("days", 1)} AS avg_delivery_days
    FROM order_rows
"""

MONTHLY_PERFORMANCE_SQL = f"""{MODEL_CTES}
    SELECT month, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           sum(value)::DOUBLE AS revenue, {mean("value", 2)} AS avg_order_value,
           {mean("days", 1)} AS avg_delivery_days
    FROM order_rows GROUP BY month ORDER BY month NULLS LAST
"""

DELIVERY_QUALITY_SQL = f"""{MODEL_CTES}
    SELECT order_status, count(*) AS orders, {mean("days", 1)} AS avg_delivery_days,
           {mean("value", 2)} AS avg_order_value,
           {ratio_sql("100 * count(*)", "SELECT count(*) FROM order_rows", 1)} AS pct_of_total
    FROM order_rows GROUP BY order_status ORDER BY orders DESC
"""

CUSTOMER_SEGMENTS_SQL = f"""{MODEL_CTES}
    SELECT segment AS customer_segment, count(*) AS customers, {mean("lifetime", 2)} AS avg_ltv,
           {mean("orders", 1)} AS avg_orders, {mean("mean_days", 1)} AS avg_delivery_days
    FROM accounts GROUP BY segment
"""

DATA_QUALITY_SUMMARY_SQL = f"""
    SELECT 'orders' AS table_name, count(*) AS total_rows,
           count(*) FILTER (copy > 1 AND order_id NOTNULL) AS duplicate_ids,
           sum((customer_id ISNULL)::INT)::BIGINT AS null_customer_ids,
           sum((order_purchase_timestamp ISNULL)::INT)::BIGINT AS null_timestamps,
           sum(if(order_status NOT IN {ORDER_STATUSES_SQL}, 1, 0))::BIGINT AS invalid_statuses
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS copy FROM raw_orders)
"""

CATEGORY_PERFORMANCE_SQL = f"""
    WITH sales AS (
        SELECT * FROM raw_order_items JOIN raw_products USING (product_id) WHERE product_category_name NOTNULL
    )
    SELECT product_category_name, count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS revenue,
           {mean("price", 2)} AS avg_price,
           {ratio_sql("100 * sum(price)", "SELECT sum(price) FROM sales", 2)} AS revenue_share_pct
    FROM sales GROUP BY product_category_name ORDER BY revenue DESC NULLS FIRST, product_category_name LIMIT 15
"""

CUSTOMER_GROWTH_SQL = f"""{MODEL_CTES},
    firsts AS (SELECT customer_id, min(month) AS first_month FROM order_rows GROUP BY ALL),
    months AS (
        SELECT month, sum(value) AS amount,
               count(DISTINCT customer_id) FILTER (first_month = month) AS new_customers,
               count(DISTINCT customer_id) FILTER (first_month < month) AS returning_customers
        FROM order_rows LEFT JOIN firsts USING (customer_id) WHERE month NOTNULL GROUP BY month
    )
    SELECT this.month, this.amount::DOUBLE AS revenue,
           {ratio_sql("100 * (this.amount - earlier.amount)", "earlier.amount", 1)} AS revenue_growth_pct,
           this.new_customers, this.returning_customers,
           (SELECT count(customer_id) FROM firsts WHERE first_month <= this.month) AS cumulative_customers
    FROM months this LEFT JOIN months earlier ON earlier.month = this.month - INTERVAL 1 MONTH
"""

PERSON_LIFETIME_VALUE_SQL = f"""{MODEL_CTES}
    SELECT person AS customer_unique_id, count(DISTINCT customer_id) AS accounts, count(*) AS total_orders,
           sum(value)::DOUBLE AS lifetime_value, {segment_sql("sum(value)")} AS customer_segment
    FROM order_rows
    LEFT JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM raw_customers GROUP BY ALL)
    USING (customer_id)
    GROUP BY person
"""

COHORT_REVENUE_SQL = f"""{MODEL_CTES},
    known AS (
        SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM order_rows WHERE customer_id NOTNULL AND month NOTNULL
    ),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM known GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(*) AS total_orders,
           sum(value)::DOUBLE AS revenue, active_customers / any_value(members) AS retention
    FROM known JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since
"""

SEGMENT_MIGRATION_SQL = f"""{MODEL_CTES},
    standings AS (
        SELECT DISTINCT customer_id, month,
               {segment_sql("sum(value) OVER (PARTITION BY customer_id ORDER BY month)")} AS to_segment
        FROM order_rows WHERE customer_id NOTNULL AND month NOTNULL
    ),
    moves AS (
        SELECT *, lag(to_segment, 1, 'new') OVER (PARTITION BY customer_id ORDER BY month) AS from_segment
        FROM standings
    )
    SELECT month, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL
"""

LIFETIME_VALUE_DECILES_SQL = f"""{MODEL_CTES},
    ranked AS (
        SELECT lifetime,
               (1 + 10 * (row_number() OVER (ORDER BY lifetime DESC) - 1) // count(*) OVER ())::INT AS decile
        FROM accounts WHERE customer_id NOTNULL AND lifetime NOTNULL
    )
    SELECT decile, count(*) AS customers, min(lifetime)::DOUBLE AS min_value,
           max(lifetime)::DOUBLE AS max_value, sum(lifetime)::DOUBLE AS total_value,
           sum(sum(lifetime)) OVER (ORDER BY decile) / nullif(sum(sum(lifetime)) OVER (), 0) AS cumulative_share
    FROM ranked GROUP BY decile
"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{MODEL_CTES},
    visits AS (
        SELECT customer_id, purchase_ts::DATE AS visited FROM timed_orders
        WHERE customer_id NOTNULL AND purchase_ts NOTNULL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS day FROM visits
    )
    SELECT day, count(DISTINCT customer_id) FILTER (visited = day) AS day_customers,
           count(DISTINCT customer_id) AS active_customers
    FROM calendar LEFT JOIN visits ON visited BETWEEN day - 29 AND day GROUP BY day
"""

TOP_CATEGORIES_BY_MONTH_SQL = f"""{MODEL_CTES},
    months AS (
        SELECT month, category, count(DISTINCT order_id) AS orders, sum(price) AS amount,
               sum(amount) OVER (PARTITION BY month) AS total
        FROM categorised_items JOIN order_places USING (order_id)
        WHERE month NOTNULL AND category NOTNULL AND price NOTNULL GROUP BY month, category
    )
    SELECT month, category AS product_category_name,
           (row_number() OVER (PARTITION BY month ORDER BY amount DESC, category))::INT AS category_rank,
           orders, amount::DOUBLE AS revenue, {ratio_sql("100 * amount", "total", 2)} AS revenue_share_pct
    FROM months QUALIFY category_rank <= 10
"""

DASHBOARD_CUBE_SQL = f"""{MODEL_CTES}
    SELECT grouping(month, state, category)::INT AS rolled_up, month, state AS customer_state,
           category AS product_category_name, count(*) AS line_count, count(DISTINCT order_id) AS orders,
           sum(price)::DOUBLE AS revenue
    FROM categorised_items LEFT JOIN order_places USING (order_id)
    WHERE order_id NOTNULL AND price >= 0
    GROUP BY CUBE (month, state, category) HAVING count(*) > 0
"""

FREQUENT_CATEGORY_SETS_SQL = f"""{MODEL_CTES},
    contents AS (SELECT DISTINCT order_id, category FROM categorised_items WHERE order_id NOTNULL AND category NOTNULL),
    total AS (SELECT count(DISTINCT order_id) AS n FROM contents),
    shared AS (SELECT *, count(*) OVER (PARTITION BY category) / (SELECT n FROM total) AS share FROM contents),
    subsets(order_id, members, chance) AS (
        SELECT order_id, [category], share FROM shared
        UNION ALL
        SELECT order_id, list_append(members, category), chance * share
        FROM (
            SELECT * FROM subsets
            QUALIFY count(*) OVER (PARTITION BY members) >= (SELECT greatest(10, n / 500) FROM total)
        )
        JOIN shared USING (order_id) WHERE category > members[-1]
    )
    SELECT array_to_string(members, '|') AS categories, len(members)::INT AS set_size, count(*) AS baskets,
           baskets / (SELECT n FROM total) / min(chance) AS lift
    FROM subsets WHERE len(members) > 1
    GROUP BY members HAVING count(*) >= 10 AND 500 * count(*) >= (SELECT n FROM total)
"""

DELIVERY_BY_STATE_SQL = f"""{MODEL_CTES}
    SELECT state AS customer_state, count(*) AS deliveries, {mean("days", 1)} AS avg_days,
           list(days ORDER BY days)[(deliveries + 1) // 2] AS median_days,
           list(days ORDER BY days)[(9 * deliveries + 9) // 10] AS p90_days,
           {ratio_sql("100 * count(*) FILTER (delivered_ts::DATE > promised_ts::DATE)", "count(promised_ts)", 1)}
               AS late_pct
    FROM located_orders WHERE order_status = 'delivered' AND days NOTNULL GROUP BY state
"""

SELLER_SCORECARD_SQL = f"""{MODEL_CTES},
    sales AS (
        SELECT seller_id, order_id, count(*) AS lines, sum(price) AS amount,
               (SELECT max(days) FROM timed_orders o WHERE o.order_id = i.order_id) AS days,
               (SELECT min(review_score) FROM raw_reviews r
                WHERE r.order_id = i.order_id AND review_score BETWEEN 1 AND 5) AS score
        FROM raw_order_items i
        WHERE order_id NOTNULL AND seller_id NOTNULL AND price >= 0 GROUP BY seller_id, order_id
    )
    SELECT seller_id,
           (SELECT min(seller_state) FROM raw_sellers s WHERE s.seller_id = sales.seller_id) AS seller_state,
           sum(lines)::BIGINT AS line_count, sum(amount)::DOUBLE AS revenue, count(*) AS orders,
           {mean("days", 1)} AS avg_delivery_days, {mean("score", 2)} AS avg_review_score
    FROM sales GROUP BY seller_id
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""{MODEL_CTES},
    delays AS (
        SELECT order_id, max(delivered_ts::DATE - promised_ts::DATE)::INT AS delay_days
        FROM timed_orders GROUP BY order_id
    )
    SELECT delay_days, count(*) AS reviews, {mean("review_score", 2)} AS avg_score,
           count(*) FILTER (review_score = 1) AS one_star
    FROM (SELECT DISTINCT * FROM raw_reviews) LEFT JOIN delays USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY delay_days
"""

STATUS_TRANSITIONS_SQL = f"""
    WITH changes AS (
        SELECT DISTINCT order_id, changed_at, update_id, is_deleted, if(is_deleted, NULL, order_status) AS status
        FROM order_updates WHERE order_id NOTNULL
    ),
    starts AS (
        SELECT *, lag(is_deleted) OVER life AS is_restored FROM changes
        WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, update_id)
        QUALIFY NOT is_deleted AND (is_restored IS NOT FALSE OR status IS DISTINCT FROM lag(status) OVER life)
    ),
    steps AS (
        SELECT lag(status) OVER life AS from_status, status AS to_status, is_restored,
               date_sub('second', lag(changed_at) OVER life, changed_at) AS seconds
        FROM starts
        WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, update_id)
        QUALIFY row_number() OVER life > 1
    )
    SELECT from_status, to_status,
           CASE WHEN is_restored THEN 'restored'
                WHEN (from_status IN {ORDER_STATUSES_SQL} AND to_status IN {ORDER_STATUSES_SQL}) IS NOT TRUE THEN 'unknown_status'
                WHEN from_status IN ('delivered', 'canceled', 'unavailable') THEN 'reopened'
                WHEN list_position(list_value{ORDER_STATUSES_SQL}, to_status)
                     < list_position(list_value{ORDER_STATUSES_SQL}, from_status) THEN 'backward'
                ELSE 'forward' END AS verdict,
           count(*) AS transitions,
           {ratio_sql("sum(seconds)", "3600 * count(*)", 1)} AS avg_hours, {ratio_sql("max(seconds)", "3600", 1)} AS max_hours
    FROM steps GROUP BY from_status, to_status, verdict
"""

PAYMENT_MIX_SQL = f"""{MODEL_CTES}
    SELECT month, payment_method, count(DISTINCT order_id) AS orders, count(*) AS payments,
           sum(payment_value)::DOUBLE AS paid, {mean("installments", 1)} AS avg_installments,
           {ratio_sql("100 * sum(payment_value)", "sum(sum(payment_value)) OVER (PARTITION BY month)", 2)} AS paid_share_pct
    FROM raw_payments LEFT JOIN order_places USING (order_id)
    GROUP BY month, payment_method
"""

SELLER_SHIPPING_COMPLIANCE_SQL = f"""
    WITH shipments AS (
        SELECT seller_id, date_sub('second', min({timestamp_sql("shipping_limit_date")}), min(changed_at)) AS overrun
        FROM raw_order_items JOIN order_updates USING (order_id)
        WHERE order_status = 'shipped' AND NOT is_deleted AND seller_id NOTNULL
        GROUP BY seller_id, order_id
    )
    SELECT seller_id, count(*) AS shipped_orders, count(*) FILTER (overrun > 0) AS late_orders,
           {ratio_sql("100 * late_orders", "shipped_orders", 1)} AS late_pct,
           {ratio_sql("sum(overrun) FILTER (overrun > 0)", "3600 * late_orders", 1)} AS avg_hours_late
    FROM shipments WHERE overrun NOTNULL GROUP BY seller_id
"""
