from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.sharding import assign_shards

LAYOUT = "id bigint, key string, size bigint, shard string"


@pytest.mark.parametrize("hot", [0, 1500])
def test_shards_are_even_gapless_and_keep_keys_together(spark, hot):
    rows = [(k, f"key {k % 900}", 50 + k * 37 % 400, "own") for k in range(3000)] + [(10_000 + k, "hot", 300, "own") for k in range(hot)]
    found = assign_shards(spark.createDataFrame(rows, LAYOUT), 8, "key", "size", "id").collect()
    assert sorted(row["id"] for row in found) == [row[0] for row in rows]
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shards[row["key"]].add(row["shard"])
    fair = sum(row[2] for row in rows) / 8
    assert len(sizes) == 8 and max(abs(size - fair) for size in sizes.values()) < 0.02 * fair
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert all(len(where) == 1 for key, where in shards.items() if key != "hot")


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, "a", 5, None), (1, "a", 5, None)]
    records = spark.createDataFrame(rows, LAYOUT)
    found = assign_shards(records, 2, "key", "size", "id").collect()
    places = {(row["shard"], row["slot"]) for row in found}
    assert len(found) == len(places) == 4
    assert assign_shards(records.limit(0), 2, "key", "size", "id").count() == 0


def test_a_key_of_many_empty_rows_is_ranked_by_several_tasks(spark):
    rows = [(k, f"key {k}", 100, None) for k in range(8000)] + [(10_000 + k, "empty", 0, None) for k in range(8000)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        placed = assign_shards(spark.createDataFrame(rows, LAYOUT), 4, "key", "size", "id")
        found = placed.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    empty = [row for row in found if row["key"] == "empty"]
    assert len(empty) == 8000 and len({row["shard"] for row in empty}) == 1
    assert max(Counter(row["task"] for row in empty).values()) <= 4000
    slots = sorted(row["slot"] for row in found if row["shard"] == empty[0]["shard"])
    assert slots == list(range(len(slots)))


def test_equal_records_of_a_small_table_stay_together(spark):
    rows = [(k, f"key {k}", 100 + k % 1900, None) for k in range(1800)] + [(10_000 + k, "empty", 1, None) for k in range(200)]
    found = assign_shards(spark.createDataFrame(rows, LAYOUT), 8, "key", "size", "id").collect()
    assert len({row["shard"] for row in found if row["key"] == "empty"}) == 1
