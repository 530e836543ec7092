"""Tests for jump consistent hashing and contiguous slot assignment within shards."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from ordermill.llm import queries
from ordermill.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from ordermill.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan


def assert_contiguous_in_key_order(rows):
    keys_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(keys_by_shard[row.shard])
        keys_by_shard[row.shard].append((row.doc_id is not None, row.doc_id or 0))
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 9, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = create_small_df(spark, zip(keys), "key long").select(
        "key", jump_hash(col("key"), shards)
    )
    assert_rows(hashed_df, [(key, brute_force.jump_hash(key, shards)) for key in keys])


def test_assigns_each_document_one_shard_and_slot(spark, corpus_dir):
    assignments_df = queries.shard_assignment(spark, corpus_dir)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in read_documents(corpus_dir)
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert_rows(assignments_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert assignments_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    assert_contiguous_in_key_order(assignments_df.collect())
    assert all(
        0 <= row.shard < 8 and row.grown_shard in (row.shard, 8)
        for row in assignments_df.collect()
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(assignments_df))


def test_adding_shard_moves_rows_evenly_from_existing_shards(spark):
    move_counts = Counter(
        (row.shard, row.new_shard)
        for row in rows_to_move(spark.range(36_000), 8, 9, "id").collect()
    )
    assert set(move_counts) == {(shard, 8) for shard in range(8)}
    assert all(400 < count < 600 for count in move_counts.values())


def test_hot_key_gets_contiguous_slots_across_blocks(spark, as_if_large):
    skewed_df = spark.range(0, 3000, 1, 12).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id")
    )
    assert_contiguous_in_key_order(assign_shards(skewed_df, 2).collect())


def test_write_shards_preserves_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(n, str(n)) for n in range(40)]),
        "shard",
        "SLOT",
        "block",
        "key",
    )
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written_df.select("text", "block", "key"),
        [(str(n), "extra", "extra") for n in range(40)],
    )
    assert_contiguous_in_key_order(written_df.collect())
