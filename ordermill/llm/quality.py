"""Filter low-quality documents by text statistics: two fixed rules, then isolation forests with calibrated thresholds.

Each feature group (characters, words, repetition) has its own forest, trained on documents labelled good. Outliers
are not necessarily low quality, so a group rejects documents only at or above an anomaly score threshold that reduces
classification errors on the labelled data. A group with no such threshold rejects nothing.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from ordermill.llm import arrays
from ordermill.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from ordermill.llm.execution import (
    Columns,
    Store,
    map_batches,
    make_text_udf,
    workspace,
)
from ordermill.llm.isolation_forest import IsolationForest
from ordermill.llm.labels import sample_by_hash, get_majority_labels
from ordermill.llm.words import WordBatch, factorize_windows, window_starts
from ordermill.operators.lookup import can_broadcast, lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"

# Ratio features for each group, as (numerator, denominator) column pairs.
FEATURE_GROUPS = {
    "characters": (
        ("n_symbols", "word_chars"),
        ("n_symbol_words", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
    ),
    "words": (
        ("n_words", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_lines", "n_words"),
    ),
    "repetition": (
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_distinct_words", "n_words"),
    ),
}
STATISTIC_COLUMNS = tuple(
    dict.fromkeys(
        name
        for features in FEATURE_GROUPS.values()
        for ratio in features
        for name in ratio
    )
)

_BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode().translate(None, SYMBOLS),
    "continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_STATISTICS_SCHEMA = (
    ", ".join(f"{name} long" for name in STATISTIC_COLUMNS) + ", base_failed boolean"
)
_VERDICT_SCHEMA = (
    f"{_STATISTICS_SCHEMA}, anomaly_score double, rejected_for string, kept boolean"
)
# Number of equal-width anomaly score buckets used in the threshold search.
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest per feature group, with rejection thresholds for the groups that have one."""

    forests: dict[str, IsolationForest]
    thresholds: dict[str, float]

    def anomaly_scores(
        self, statistics: Columns | pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        """Return the anomaly score of each row of rule statistics, keyed by feature group."""
        return {
            group: forest.anomaly_scores(_build_feature_matrix(statistics, group))
            for group, forest in self.forests.items()
        }

    def judge(self, texts: pa.Array) -> Columns:
        """Classify a batch of texts, returning the rule statistics along with the predictions."""
        statistics = _compute_statistics(texts)
        scores = self.anomaly_scores(statistics)
        reject_masks = {"base_rules": statistics["base_failed"]}
        reject_masks |= {
            group: scores[group] >= threshold
            for group, threshold in self.thresholds.items()
        }
        reject_matrix = np.array(list(reject_masks.values()))
        keep_mask = ~reject_matrix.any(axis=0)
        return {
            **statistics,
            "anomaly_score": np.max([np.zeros(len(texts)), *scores.values()], axis=0),
            "rejected_for": pa.array(list(reject_masks)).take(
                pa.array(reject_matrix.argmax(axis=0), mask=keep_mask)
            ),
            "kept": keep_mask,
        }


def add_rule_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the STATISTIC_COLUMNS counts and `base_failed`, computed over each row's full `text`.

    Words are split on ASCII whitespace and lines on line feeds; lines without words are ignored. n_dup_lines counts
    lines that duplicate an earlier line, and n_repeat_words counts words covered by a trigram that occurs more than
    once in the text. A text fails the base rules if it has fewer than MIN_WORDS words or more than
    MAX_REPEAT_PERCENT percent repeated words. Null text is treated as empty.
    """
    return with_struct_fields(
        documents,
        make_text_udf(documents.sparkSession, _compute_statistics, _STATISTICS_SCHEMA)(
            sanitize_text()
        ),
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 25_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents that pass the base rules, using `labels` (doc_id, quality: 1 good, 0 bad).

    The forests are trained on at most `max_training_rows` good documents; the thresholds are calibrated on all
    labelled ones. Null labels are ignored and duplicate labels are resolved by majority vote. Unless the training
    data has both good and bad documents, the model applies only the base rules.
    """
    with workspace(documents.sparkSession) as store:
        majority_labels, texts = store(
            get_majority_labels(labels, "quality")
        ), documents.select("doc_id", "text")
        # Prefilter if the labels can be broadcast. Otherwise, computing all statistics is cheaper than shuffling texts.
        if can_broadcast(majority_labels):
            texts = lookup_join(texts, majority_labels, "doc_id", "left_semi")
        statistics = store(
            add_rule_statistics(texts).filter("NOT base_failed").drop("text")
        )
        labelled = store(lookup_join(statistics, majority_labels, "doc_id", "inner"))
        good_sample = sample_by_hash(
            labelled.filter("label"), max_training_rows
        ).toArrow()
        if not len(good_sample):
            return QualityModel({}, {})
        model = QualityModel(
            {
                group: IsolationForest.grow(
                    _build_feature_matrix(good_sample, group), seed
                )
                for group in FEATURE_GROUPS
            },
            {},
        )
        return replace(model, thresholds=_calibrate_thresholds(model, labelled, store))


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the rule statistics, anomaly_score (max across groups), rejected_for (null if kept) and kept.

    See `add_rule_statistics` for the statistics. Rows are classified independently, so ids, duplicates and other
    columns are preserved, and empty input gives empty output. Null and empty texts fail the base rules. Thresholds
    are inclusive: a row whose score equals one is rejected.
    """
    return with_struct_fields(
        documents,
        make_text_udf(documents.sparkSession, model.judge, _VERDICT_SCHEMA)(
            sanitize_text()
        ),
    )


def remove_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `classify_quality` marks as kept, preserving the input schema."""
    prediction_col = temp_column_name()
    classify_udf = make_text_udf(documents.sparkSession, model.judge, "kept boolean")
    return (
        documents.withColumn(prediction_col, classify_udf(sanitize_text()))
        .filter(col(prediction_col)["kept"])
        .drop(prediction_col)
    )


def _calibrate_thresholds(
    model: QualityModel, labelled: DataFrame, store: Store
) -> dict[str, float]:
    """Greedily pick the feature group and threshold that reduce errors most, then repeat on the remaining documents."""
    schema = ", ".join(
        ["label boolean", *(f"{group} double" for group in FEATURE_GROUPS)]
    )
    scored = map_batches(
        labelled,
        lambda batches: (
            {"label": batch["label"], **model.anomaly_scores(batch)}
            for batch in batches
        ),
        schema,
    )
    remaining, thresholds = store(scored), {}
    while groups := [group for group in FEATURE_GROUPS if group not in thresholds]:
        histogram = (
            remaining.unpivot("label", groups, "aspect", "score")
            .groupBy("aspect", floor(col("score") * _SCORE_STEPS).alias("step"))
            .agg(F.sum(when(col("label"), -1).otherwise(1)).alias("gain"))
        )
        gains = np.zeros((len(groups), _SCORE_STEPS + 1), np.int64)
        for group, step, gain in histogram.collect():
            gains[groups.index(group), step] = gain
        cumulative_gains = gains[:, ::-1].cumsum(axis=1)[:, ::-1]
        best_idx = cumulative_gains.max(axis=1).argmax()
        if cumulative_gains[best_idx].max() <= 0:
            break
        # Break ties with the middle step to leave an equal margin for good and bad documents.
        best_steps = np.flatnonzero(
            cumulative_gains[best_idx] == cumulative_gains[best_idx].max()
        )
        thresholds[groups[best_idx]] = threshold = (
            int(best_steps[len(best_steps) // 2]) / _SCORE_STEPS
        )
        remaining = remaining.filter(col(groups[best_idx]) < threshold)
    return thresholds


def _build_feature_matrix(
    statistics: Columns | pa.Table | pa.RecordBatch, group: str
) -> np.ndarray:
    return np.column_stack(
        [
            np.asarray(statistics[count]) / np.maximum(statistics[total], 1)
            for count, total in FEATURE_GROUPS[group]
        ]
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    counts = {
        "n_words": words.counts,
        **_count_characters(words),
        **_count_lines(words),
        **_count_repeats(words),
    }
    too_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    return {**counts, "base_failed": (words.counts < MIN_WORDS) | too_repetitive}


def _count_characters(words: WordBatch) -> Columns:
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    special_idx = np.flatnonzero(classes > 0)
    class_positions = {
        name: special_idx[classes[special_idx] == class_id]
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    counts = {
        name: np.diff(np.searchsorted(positions, words.byte_offsets))
        for name, positions in class_positions.items()
    }
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    symbol_word_idx = np.searchsorted(
        words.ends, class_positions["n_symbols"], side="right"
    )
    return {
        **counts,
        "word_chars": word_bytes - counts["continuation_bytes"],
        "n_symbol_words": np.diff(
            np.searchsorted(
                symbol_word_idx[arrays.find_runs(symbol_word_idx)[0]], words.offsets
            )
        ),
    }


def _count_lines(words: WordBatch) -> Columns:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_word_idx = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(first_word_idx))
    line_codes, _ = arrays.factorize(
        arrays.binary_array(words.data, line_offsets).take(nonblank_lines)
    )
    text_idx = words.text_of(first_word_idx[nonblank_lines])
    line_counts = np.bincount(text_idx, minlength=len(words.counts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _count_distinct(line_codes, text_idx, len(line_counts)),
    }


def _count_repeats(words: WordBatch) -> Columns:
    word_codes, _ = arrays.factorize(words.strings)
    text_idx = arrays.segment_ids(words.counts)
    starts = window_starts(words.counts, REPEAT_WINDOW_WORDS)
    ngram_codes, _ = factorize_windows(
        word_codes, starts, REPEAT_WINDOW_WORDS, within=text_idx[starts]
    )
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return {
        "n_repeat_words": arrays.segment_sums(is_covered, words.offsets),
        "n_distinct_words": _count_distinct(word_codes, text_idx, len(words.counts)),
    }


def _count_distinct(codes: np.ndarray, text_idx: np.ndarray, texts: int) -> np.ndarray:
    pairs = np.sort(text_idx << 32 | codes)
    return np.bincount(pairs[arrays.find_runs(pairs)[0]] >> 32, minlength=texts)
