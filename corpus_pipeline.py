"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Every stage takes (spark, docs, sf_dir), where `docs` is the full output of the previous stage and `sf_dir` is the
data directory containing the `labels` and `benchmark` tables. All stages except the last preserve their input
columns, including any extra ones. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordermill.llm.decontamination import remove_contaminated_documents
from ordermill.llm.near_duplicates import remove_near_duplicates
from ordermill.llm.packing import assemble_sequences, pack_pieces
from ordermill.llm.pii import mask_pii
from ordermill.llm.quality import fit_quality_model, remove_low_quality
from ordermill.llm.queries import pieces_with_checksums
from ordermill.session import build_session
from ordermill.sources.scratch import materialize, removing_intermediates
from ordermill.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or isolation forests, including those with null or empty text.

    Duplicate rows get the same result.
    """
    return remove_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest doc_id, per near-duplicate cluster (five-word shingles, similarity >= 0.8).

    Rows with no words or a null doc_id are never clustered with other rows.
    """
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null text are kept.
    """
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute n_chars. Both columns are null for null text."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of all rows, including duplicates, into 2,048-token sequences. Null text is one EOS token."""
    return pack_pieces(pieces_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences, one per row")
    args = parser.parse_args()
    spark = build_session()
    with removing_intermediates(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
