"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sources.tables import create_small_df
from tests.support import read_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket bytes chunk component component_id count end fingerprint fold formatted group ids item kept key label
    length n_hit n_removed n_shingles n_words offset origin part piece pii pivot rank row score shard size slot spans
    start text_key weight
""".split()
_SYLLABLES = "ba de fo gu ha ke mo nu pa re so tu wa ze".split()


def generate_words(seed, n_words):
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    """Generate synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in generate_words(seed, n_words)
    )


def replace_random_words(words, seed, n_edits):
    """Replace `n_edits` randomly chosen words with unique tokens and return the joined text."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"x{seed}y{index}"
    return " ".join(edited_words)


def make_edge_case_documents():
    """Return (doc_id, text) rows with nulls, empty and long texts, special characters, ties and duplicate rows/IDs."""
    passage = " ".join(generate_words("passage", 60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, "one"),
        (6, "two\u00a0words\u2003only \x00 \x1c\x85 nul"),
        (
            7,
            "ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301x 😀 日本語 <|endoftext|> it's ~ a~ \ufeffmark",
        ),
        (8, generate_prose(8, 30_000)),
        (9, "z" * 50_000),
        (10, "ha " * 5_000),
        (11, f"{generate_prose(11, 70)} {passage}\n{generate_prose(12, 30)}"),
        (
            12,
            f"{passage.upper()}\r\n{passage}\r\n\r\n{passage}\r\n{generate_prose(13, 200)}",
        ),
        (-5, generate_prose(14, 120)),
        (1 << 62, generate_prose(14, 120)),
        (13, generate_prose(15, 90)),
        (13, generate_prose(15, 90)),
        (14, generate_prose(16, 80) + passage),
        (14, generate_prose(17, 85)),
        (None, generate_prose(14, 120)),
        (None, None),
        (
            15,
            f"😀 mail ada@example.org or +44 20 7946 0000, host 192.0.2.1 {generate_prose(18, 60)} card 4111 1111 1111 1111",
        ),
    ]


def make_edge_case_benchmark():
    passage = generate_words("passage", 60)
    items = [
        (2, " ".join(passage[5:30])),
        (10, "; ".join(passage[20:45]).upper()),
        (3, "ONE!"),
        (None, "ha ha"),
    ]
    return [*items, items[0], (4, None), (5, ""), (6, "?!")]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def table(spark, name, rows):
    return create_small_df(spark, rows, SCHEMAS[name])


def with_conflicting_columns(df, *names):
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.name")))


def write_corpus(folder, extra_columns=(), **tables):
    """Write row tuples as Parquet tables in `folder`. Missing values are null, and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, ())], schema
        )
        for column_name in extra_columns:
            arrow_table = arrow_table.append_column(
                column_name, pa.array(["extra"] * len(arrow_table))
            )
        pq.write_table(arrow_table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_documents(folder):
    return [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
