"""Business definitions shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

# Valid order statuses, in lifecycle order.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
FINAL_STATUSES = ("delivered", "canceled", "unavailable")


@dataclass(frozen=True)
class SegmentThresholds:
    """Exclusive lower bounds on lifetime value for the mid-value and high-value customer segments."""

    mid_above: int = 100
    high_above: int = 500

    def of(self, lifetime_value: Column) -> Column:
        """Return the segment for a lifetime value. Null maps to `low_value`."""
        return (
            when(lifetime_value > self.high_above, "high_value")
            .when(lifetime_value > self.mid_above, "mid_value")
            .otherwise("low_value")
        )


DEFAULT_SEGMENT_THRESHOLDS = SegmentThresholds()
