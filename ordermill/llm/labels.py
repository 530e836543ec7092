"""Aggregation of manually annotated binary document labels, and size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

_SAMPLE_HASH_RANGE = 1 << 40


def get_majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per doc_id with a boolean `label` chosen by majority vote.

    Null ids, values other than 0 and 1, and documents with tied votes are dropped.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    votes = valid_labels.groupBy("doc_id").agg(avg(label_col).alias("share"))
    return votes.filter(col("share") != 0.5).select(
        "doc_id", (col("share") > 0.5).alias("label")
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of doc_id, so the result does not depend on partitioning."""
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so that the limit receives on the order of `max_rows` rows in total rather than per task.
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(id_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
