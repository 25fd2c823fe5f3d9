"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from snapfold.llm.queries import hashed_shards
from snapfold.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from snapfold.operators import joins
from tests.brute_force import group_rows
from tests.helpers import bag, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

RNG = random.Random(2)
SIZES = {doc_id: RNG.choice([0, 5, 40, 300, 700, 1500]) for doc_id in range(400)}


def reference_split(
    sizes: dict[int, int], max_bytes: int, bucket: int = 1
) -> list[tuple]:
    depth = bucket.bit_length() - 1
    total_bytes = sum(sizes.values())
    if total_bytes <= max_bytes or len(sizes) == 1:
        return [(doc_id, bucket, depth, total_bytes) for doc_id in sizes]
    children = {}, {}
    for doc_id, size in sizes.items():
        id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        children[id_hash >> (63 - depth) & 1][doc_id] = size
    return [
        row
        for bit in (0, 1)
        for row in reference_split(children[bit], max_bytes, 2 * bucket + bit)
    ]


def make_sized_documents(spark, sizes):
    return documents(spark, [(doc_id, "x" * size) for doc_id, size in sizes.items()])


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    sharded_df = assign_shards(make_sized_documents(spark, SIZES), limit)
    assert bag(sharded_df.select("doc_id", *SHARD_COLUMNS)) == bag(
        reference_split(SIZES, limit)
    )
    assert "Exchange hashpartitioning" not in physical_plan(sharded_df)


def test_shards_match_reference_when_directory_is_not_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sharded_df = assign_shards(make_sized_documents(spark, SIZES), 20_000)
    assert bag(sharded_df.select("doc_id", *SHARD_COLUMNS)) == bag(
        reference_split(SIZES, 20_000)
    )


def test_respects_size_limit_with_edge_case_rows_and_hot_key(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(7, "é" * 100)] * 200])
    )
    sharded_df = assign_shards(docs, 3000)
    assert bag(sharded_df.drop(*SHARD_COLUMNS)) == bag(docs.drop("shard_id"))
    for rows in group_rows(sharded_df.collect(), "shard_id").values():
        total_bytes = sum(len((row.text or "").encode()) for row in rows)
        assert {row.shard_bytes for row in rows} == {total_bytes}
        assert total_bytes <= 3000 or len(rows) == 1


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, [])).isEmpty()


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    write_shards(
        assign_shards(make_sized_documents(spark, SIZES), 30_000),
        str(tmp_path / "shards"),
    )
    partition_dirs = [file.parent.name for file in tmp_path.rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard_id={r[1]}" for r in reference_split(SIZES, 30_000)}
    )


def test_query_preserves_all_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_df = hashed_shards(spark, sample_dir)
    assert bag(sharded_df.drop(*SHARD_COLUMNS)) == bag(docs)
    assert (
        sharded_df.first().shard_bytes
        == docs.agg(F.sum(F.octet_length("text"))).first()[0]
    )
