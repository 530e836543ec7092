"""Forecasting daily orders per customer state."""

from datetime import date

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.times import day_of
from ordermill.models.dimensions import with_customer_state
from ordermill.models.orders import purchase_time
from ordermill.sources.scratch import materialize

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 56
# Outlier detection compares each day with the same weekday up to this many weeks before and after it.
NEIGHBOURING_WEEKS = 4


def forecast_daily_orders(
    orders: DataFrame, customers: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return daily `forecast_orders` and `actual_orders` per state for `days` days starting at `cutoff`.

    Most states have too few daily orders to show a trend or weekly seasonality, so both are fitted on the total,
    which is then allocated by each state's share. All history is used, with exponentially decaying weights.
    """
    purchases = orders.select(
        "order_id", "customer_id", day_of(purchase_time()).alias("day")
    )
    daily_orders = materialize(
        with_customer_state(purchases.dropna(subset=["order_id", "day"]), customers)
        .groupBy("customer_state", datediff("day", lit(cutoff)).alias("offset"))
        .agg(count_distinct("order_id").alias("orders"))
    )
    offset = col("offset")
    totals = dict(
        daily_orders.filter(offset < 0).groupBy(offset).agg(F.sum("orders")).collect()
    )
    latest_offset = max(totals, default=0)
    weighted_orders = sum_or_zero(
        when(offset < 0, col("orders") * _decay_weight(offset - latest_offset))
    )
    share = weighted_orders / max(
        sum(
            count * _decay_weight(day - latest_offset) for day, count in totals.items()
        ),
        1,
    )
    actuals = map_from_entries(
        collect_list(when(offset.between(0, days - 1), struct(offset, "orders")))
    )
    return (
        daily_orders.groupBy("customer_state")
        .agg(
            F.min(offset).alias("first_offset"),
            share.alias("share"),
            actuals.alias("actuals"),
        )
        .filter(col("first_offset") < 0)
        .select(
            "*",
            posexplode(lit(extrapolate_series(totals, days))).alias("offset", "total"),
        )
        .select(
            "customer_state",
            date_add(lit(cutoff), offset).alias("day"),
            zeroifnull(try_element_at("actuals", offset)).alias("actual_orders"),
            (col("share") * col("total")).alias("forecast_orders"),
        )
    )


def extrapolate_series(totals: dict[int, int], days: int) -> list[float]:
    """Extrapolate daily totals, keyed by negative day offsets, as a linear trend times a weekday factor.

    Outliers such as sales and outages are excluded from the fit, based on the rolling median for their weekday.
    Seasonality and trend are shrunk according to the noise level, so a short history gives a nearly flat forecast.
    """
    past, future = np.arange(min(totals, default=-1), 0), np.arange(days)
    counts = np.array([totals.get(day, 0) for day in past], dtype=float)
    radius = 7 * NEIGHBOURING_WEEKS
    windows = sliding_window_view(
        np.pad(counts, radius, constant_values=np.nan), 2 * radius + 1
    )[:, ::7]
    medians = np.sort(windows)[
        np.arange(len(past)), np.isfinite(windows).sum(axis=1) // 2
    ]
    is_inlier = np.abs(counts - medians) <= np.maximum(
        medians / 2, 4 * np.sqrt(medians + 1)
    )
    past, counts, weights = (
        past[is_inlier],
        counts[is_inlier],
        _decay_weight(past[is_inlier]),
    )
    mean = np.average(counts, weights=weights)
    if mean == 0:
        return [0.0] * days

    weekday = past % 7
    weekday_weights = np.bincount(past % 7, weights, 7)
    deviations = np.bincount(weekday, weights * (counts - mean), 7) / np.where(
        weekday_weights > 0, weekday_weights, 1
    )
    seasonality = 1 + deviations / mean * _shrinkage_factor(
        counts - mean, deviations[weekday], weights, parameters=6
    )

    level = mean * seasonality[weekday]
    centre = np.average(past, weights=weights * seasonality[weekday] ** 2)
    regressor = level * (past - centre)
    slope = weights @ (regressor * (counts - level)) / (weights @ regressor**2 or 1)
    trend = (
        slope
        * _shrinkage_factor(counts - level, slope * regressor, weights, parameters=1)
        * (future - centre)
    )
    # Damp a downward trend so the forecast never goes negative.
    return (
        mean * seasonality[future % 7] * (1 + np.abs(trend)) ** np.sign(trend)
    ).tolist()


def _decay_weight(offset):
    """Return the exponential decay weight for a day offset, which may be a scalar, an array or a Column."""
    return 2.0 ** (offset / HALF_LIFE_DAYS)


def _shrinkage_factor(
    observed: np.ndarray, fitted: np.ndarray, weights: np.ndarray, parameters: int
) -> float:
    """Return the James-Stein shrinkage factor, max(1 - 1/F, 0). One week is too short to estimate noise and gives 0."""
    signal = (
        max(weights.sum() ** 2 / (weights @ weights) - 7, 0)
        * (weights @ fitted**2)
        / parameters
    )
    noise = weights @ (observed - fitted) ** 2
    return 1 - noise / signal if signal > noise else 0.0
