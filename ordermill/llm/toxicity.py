"""Score toxicity with a weighted lexicon, normalised by text length.

A lexicon can be written by hand or learned from labelled documents in any language. Training weights each word and
stem by its relative frequency in toxic versus clean documents, then calibrates the score on out-of-fold
predictions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expm1,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
)

from ordermill.llm import arrays
from ordermill.llm.columns import sanitize_text, with_struct_fields
from ordermill.llm.execution import (
    Columns,
    Store,
    map_batches,
    make_text_udf,
    slice_text_batch,
    workspace,
)
from ordermill.llm.labels import sample_by_hash, get_majority_labels
from ordermill.llm.lexicon import (
    STEM_WILDCARD,
    LexiconMatcher,
    normalize_texts,
    fold_term,
)
from ordermill.llm.words import WordBatch, shingles, window_hashes
from ordermill.operators.ordering import top_n_per_group
from ordermill.sources.tables import create_small_df

# Common English insults that seed the lexicon. Labelled data can extend or override them.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fuck you",
    "idiot",
    "imbecile",
    "jerk",
    "kill yourself",
    "loser",
    "moron",
    "piece of shit",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
)
# Harmless phrases that contain an insult.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)
# Candidate values of `smoothing_words` for the calibration grid search.
SMOOTHING_GRID = (125, 250, 500, 1000)
STEM_LENGTHS = range(3, 9)
NUM_FOLDS = 5
# Minimum toxic-to-clean rate ratio and G statistic required to include a term.
MIN_RATE_RATIO, MIN_EVIDENCE = 8.0, 22.0
# Pseudocount added to each seed term's toxic document frequency.
SEED_DOCUMENTS = 20

_COUNTING_SLICE_BYTES = 4 << 20
_NUM_MINHASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Positive `weights` for words, phrases and stems (`idiot*`). Matches inside `exceptions` phrases are ignored.

    A text's density is its total weight divided by (1 + words / smoothing_words), so a single word does not dominate
    a short text. Its score is sigmoid(intercept + slope * ln(1 + density)).
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 4.0
    smoothing_words: int = SMOOTHING_GRID[0]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `toxic_terms` (all matches, normalised) based on each row's full `text`.

    Null and empty texts get the minimum score, the same as a text with no matches. Rows are scored independently, so
    identical texts score the same. Ids, duplicate rows and other columns are preserved. Empty input gives empty output.
    """
    sorted_weights = sorted(model.weights.items(), key=lambda entry: entry[1])
    weights = {fold_term(term): weight for term, weight in sorted_weights}
    matcher = LexiconMatcher(
        list(weights), [fold_term(phrase) for phrase in model.exceptions]
    )
    weight_matrix = np.array(list(weights.values()), float)[:, None]
    lexicon = documents.sparkSession.sparkContext.broadcast(
        (matcher, pa.array(list(weights), pa.string()), weight_matrix)
    )
    intercept = model.intercept
    slope = model.slope
    smoothing_words = model.smoothing_words

    def score_batch(texts: pa.Array) -> Columns:
        matcher, terms, weight_matrix = lexicon.value
        matches = matcher.weigh(texts, weight_matrix, np.zeros(len(texts), int))
        log_density = _log_density(
            matches["total_weight"], matches["n_words"], smoothing_words
        )
        return {
            "score": _sigmoid(intercept + slope * log_density),
            "toxic_terms": arrays.list_array(
                terms.take(matches["terms"]),
                arrays.lengths_to_offsets(matches["n_matches"]),
            ),
        }

    score_udf = make_text_udf(
        documents.sparkSession, score_batch, "score double, toxic_terms array<string>"
    )
    return with_struct_fields(documents, score_udf(sanitize_text()))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    max_terms: int = 100_000,
    seed_terms: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> ToxicityModel:
    """Learn a lexicon of up to `max_terms` terms from up to `max_training_rows` of `labels` (doc_id, toxic: 0 or 1).

    Null labels are ignored and duplicates are resolved by majority vote. Near-duplicate texts count once; otherwise
    all their words would appear toxic. With no labels, the lexicon contains only the seed terms.
    """
    with workspace(documents.sparkSession) as store:
        training_set = _build_training_set(documents, labels, max_training_rows, store)
        terms, weights = _learn_weights(training_set, seed_terms, max_terms, store)
        lexicon = documents.sparkSession.sparkContext.broadcast(
            (
                LexiconMatcher(terms, [fold_term(phrase) for phrase in exceptions]),
                weights,
            )
        )

        def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> Columns:
            matcher, weight_matrix = lexicon.value
            return matcher.weigh(texts, weight_matrix, folds.to_numpy())

        score_udf = make_text_udf(
            documents.sparkSession,
            score_out_of_fold,
            "total_weight double, n_words long",
        )
        # Log-scale binning limits the collected histogram to a few thousand bins.
        bin_cols = [
            expm1(F.round(log1p(name), 1)) for name in ("total_weight", "n_words")
        ]
        histogram = (
            with_struct_fields(training_set, score_udf("text", "fold"))
            .groupBy(*bin_cols, "label")
            .count()
            .collect()
        )
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights[:, NUM_FOLDS].tolist())
        if weight > 0
    }
    return ToxicityModel(
        term_weights,
        tuple(exceptions),
        *_calibrate(*np.array(sorted(histogram), float).reshape(-1, 4).T),
    )


def _build_training_set(
    documents: DataFrame, labels: DataFrame, max_rows: int, store: Store
) -> DataFrame:
    """Return normalised text, label and fold for sampled documents, deduplicating rows that share a label and any MinHash."""
    minhash_cols = [f"least_{i}" for i in range(_NUM_MINHASHES)]

    def preprocess(texts: pa.Array) -> Columns:
        normalized = pa.array(normalize_texts(texts.to_pylist()), pa.string())
        return {
            "text": normalized,
            **dict(zip(minhash_cols, _compute_minhashes(WordBatch(normalized)))),
        }

    schema = ", ".join(["text string", *(f"{name} long" for name in minhash_cols)])
    sampled_labels = sample_by_hash(
        store(get_majority_labels(labels, "toxic")), max_rows
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    preprocessed = with_struct_fields(
        sampled_docs,
        make_text_udf(labels.sparkSession, preprocess, schema)(sanitize_text()),
    )
    texts = store(preprocessed.withColumn("row", monotonically_increasing_id()))
    deduplicated = texts.drop("text")
    for key in ("doc_id", *minhash_cols):
        deduplicated = top_n_per_group(
            deduplicated, [key, "label"], ["doc_id", *minhash_cols], 1, "rank"
        )
    # Safe to broadcast: at most one row per sampled doc_id remains.
    selected_docs = texts.join(broadcast(store(deduplicated.select("row"))), "row")
    return selected_docs.select(
        "text", "label", pmod(minhash_cols[0], lit(NUM_FOLDS)).alias("fold")
    )


def _compute_minhashes(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield each text's MinHash over 5-word shingles, one array per hash function. Near-duplicates share most values."""
    padded, starts, counts = shingles(words, words.hashes, 5)
    hashes = window_hashes(padded, 5)[starts]
    text_indices = arrays.segment_ids(counts)
    for _ in range(_NUM_MINHASHES):
        hashes = arrays.mix64(hashes)
        minhashes = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, text_indices, hashes.view(np.int64))
        yield minhashes


def _learn_weights(
    training_set: DataFrame, seed_terms: Sequence[str], max_terms: int, store: Store
) -> tuple[list[str], np.ndarray]:
    """Return terms and their weight matrix. Column f is fitted with fold f held out; the last column uses all folds."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_text_batch(batch["text"], _COUNTING_SLICE_BYTES)
        ):
            words = WordBatch(chunk["text"])
            dict_encoded = pc.dictionary_encode(words.strings)
            word_doc_keys = np.sort(
                dict_encoded.indices.to_numpy().astype(np.int64) * len(chunk)
                + arrays.segment_ids(words.counts)
            )
            word_indices, doc_indices = np.divmod(
                word_doc_keys[arrays.find_runs(word_doc_keys)[0]], len(chunk)
            )
            col_indices = (
                chunk["label"].to_numpy(zero_copy_only=False) * NUM_FOLDS
                + chunk["fold"].to_numpy()
            )
            vocab_size = len(dict_encoded.dictionary)
            counts = np.bincount(
                col_indices[doc_indices] * vocab_size + word_indices,
                minlength=len(count_cols) * vocab_size,
            ).reshape(len(count_cols), vocab_size)
            yield {"term": dict_encoded.dictionary, **dict(zip(count_cols, counts))}

    schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    word_counts = store(
        map_batches(training_set, count_document_frequencies, schema)
        .groupBy("term")
        .agg(*sum_exprs)
    )
    totals = np.array(
        [total or 0 for total in word_counts.agg(*sum_exprs).first()], float
    ).reshape(2, NUM_FOLDS)

    word = col("term")
    stems = [
        when(
            F.length(word) >= length, concat(word.substr(1, length), lit(STEM_WILDCARD))
        )
        for length in STEM_LENGTHS
    ]
    seed_rows = [(fold_term(term), SEED_DOCUMENTS) for term in seed_terms]
    term_counts = (
        word_counts.select(
            explode(array_compact(array(word, *stems))).alias("term"), *count_cols
        )
        .unionByName(
            create_small_df(
                training_set.sparkSession, seed_rows, "term string, seed int"
            ),
            allowMissingColumns=True,
        )
        .groupBy("term")
        .agg(*sum_exprs, F.max("seed").alias("seed"))
        .fillna(0)
    )

    def compute_fold_weight(held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            sum(col(f"{label}_{fold}") for fold in train_folds)
            for label in ("clean", "toxic")
        )
        clean_total, toxic_total = totals[:, train_folds].sum(axis=1) + 1
        return _term_weight(
            toxic_count + col("seed"),
            clean_count,
            float(toxic_total / (toxic_total + clean_total)),
        )

    term_weights = term_counts.select(
        "term", array(*map(compute_fold_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    top_terms = (
        term_weights.filter(array_max("weights") > 0)
        .orderBy(desc(array_max("weights")), "term")
        .take(max_terms)
    )
    return [row.term for row in top_terms], np.array(
        [row.weights for row in top_terms], float
    ).reshape(-1, NUM_FOLDS + 1)


def _term_weight(
    toxic_count: Column, clean_count: Column, toxic_share: float
) -> Column:
    """Return a term's log toxic-to-clean rate ratio, or 0 unless the ratio and G statistic both meet their thresholds."""
    rate_ratio = toxic_count / (clean_count + 1) * (1 - toxic_share) / toxic_share

    def compute_g_component(count: Column, expected_share: float) -> Column:
        return when(
            count > 0,
            count
            * log(try_divide(count, (toxic_count + clean_count) * expected_share)),
        ).otherwise(0)

    g_statistic = 2 * (
        compute_g_component(toxic_count, toxic_share)
        + compute_g_component(clean_count, 1 - toxic_share)
    )
    return when(
        (rate_ratio >= MIN_RATE_RATIO) & (g_statistic >= MIN_EVIDENCE), log(rate_ratio)
    ).otherwise(0.0)


def _calibrate(
    total_weight: np.ndarray,
    n_words: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, float, int]:
    """Return the intercept, slope and smoothing that minimise log loss on a histogram of labelled documents."""
    # Exclude toxic documents with no matches: they carry no signal about the weight threshold and would flatten the curve.
    counts = np.where((labels == 1) & (total_weight == 0), 0, counts)
    fits = []
    for smoothing_words in SMOOTHING_GRID:
        log_density = _log_density(total_weight, n_words, smoothing_words)
        intercept, slope = _fit_logistic(log_density, labels, counts)
        loss = counts @ np.logaddexp(
            0, (1 - 2 * labels) * (intercept + slope * log_density)
        )
        fits.append((loss, intercept, slope, smoothing_words))
    return min(fits)[1:]


def _fit_logistic(
    log_density: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit intercept and slope by damped Newton steps, with a weak L2 penalty toward the defaults (returned if no data)."""
    prior = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    l2_penalty = 0.1
    features = np.column_stack([np.ones(len(log_density)), log_density])
    coefficients = prior.copy()
    for _ in range(200):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (predicted - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.abs(step).max())
    return coefficients.tolist()


def _log_density(
    total_weight: np.ndarray, n_words: np.ndarray, smoothing_words: int
) -> np.ndarray:
    return np.log1p(total_weight / (1 + n_words / smoothing_words))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
