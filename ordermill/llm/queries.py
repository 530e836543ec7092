"""Queries that run each corpus operator over a data directory, reporting checksums instead of texts and token ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from ordermill.llm import packing, quality, sharding, token_store, toxicity
from ordermill.llm.columns import sanitize_text
from ordermill.llm.decontamination import find_contamination
from ordermill.llm.minhash import MinHash
from ordermill.llm.near_duplicates import find_near_duplicate_groups
from ordermill.llm.pii import find_pii
from ordermill.llm.substrings import remove_repeated_passages
from ordermill.llm.tokenizing import DocumentTokenizer
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS = 8
TOXIC_FROM_SCORE = 0.7
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return packing.pack_pieces(
        pieces_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Run `tokenize_and_split` with the standard vocabulary and add `ids_crc32` so readers can verify each piece."""
    pieces = packing.tokenize_and_split(
        documents, DocumentTokenizer.named(VOCABULARY_FILE, end_id=0)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and isolation forests."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    prediction_cols = ("base_failed", "kept", "anomaly_score", "rejected_for")
    return quality.classify_quality(documents, model).select(
        "doc_id", *count_cols, *prediction_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one third of the labels held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_FROM_SCORE).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, similarity=0.85),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards, and its shard after a ninth is added."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = sharding.shard_of(col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(metadata, SHARDS).withColumn("grown_shard", new_shard)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a grammar-compressed token store and return the rows with checksummed ids."""
    path = new_scratch_path(spark, "tokens")
    tokenizer = DocumentTokenizer.named(VOCABULARY_FILE, end_id=2)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer
    )
    return (
        token_store.read_token_store(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams that occur in an earlier document, and return word counts and a hash of the remaining text."""
    normalized_text = trim(regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]+", " "))
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )
