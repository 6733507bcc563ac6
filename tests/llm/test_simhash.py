from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[k : k + 3] for k in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_anchors_meet_for_every_close_pair(bits):
    draw = random.Random(bits)
    values = [draw.getrandbits(63) for _ in range(200)]
    close = [value ^ sum(1 << b for b in draw.sample(range(63), bits)) for value in values]
    home = simhash.nearest_anchors(np.array(values, np.int64))
    row, anchor = simhash.anchors(np.array(close, np.int64), bits)
    copies = set(zip(row.tolist(), anchor.tolist()))
    assert all((k, int(number)) in copies for k, number in enumerate(home))


def test_links_are_those_of_a_full_comparison(spark):
    draw = random.Random(5)
    values = {0, -1}
    for _ in range(40):
        value = draw.getrandbits(64) - (1 << 63)
        values |= {value, *(value ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(6))}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    mask = (1 << 64) - 1
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 2}
    assert {tuple(row) for row in found} == wanted
    assert len(found) == len(wanted)


def test_copies_are_never_gathered_for_a_broadcast(spark, capsys):
    found = simhash.links(spark.range(2000).selectExpr("xxhash64(id) fingerprint").distinct())
    found.collect()
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    links = chain + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(1).shuffle(links)
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    linked = [node for a, b in links if a != b for node in (a, b)]
    assert found == plain_groups([(a, b) for a, b in links if a != b], linked)


def test_groups_match_a_full_comparison(spark):
    long = prose(7, 3000)
    texts = odd_texts() + [long, long + " tail", long.upper(), prose(8, 50)]
    found = {row["id"]: row for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(text) for text in texts]
    assert [found[k]["fingerprint"] % (1 << 64) for k in range(len(texts))] == prints
    near = [(a, b) for a in found for b in found if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {k: row["component"] for k, row in found.items()} == plain_groups(near, list(found))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(9, 80), prose(9, 80), prose(10, 80)])
    nameless = docs.limit(1).selectExpr("cast(null as bigint) doc_id", "text", "lang", "shard", "n_words")
    kept = simhash.keep_one_of_each(docs.union(docs).union(nameless))
    assert kept.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["0", "2", "None"]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_different_documents(spark):
    first, second, third = (prose(seed, 80) for seed in (20, 21, 22))
    rows = [(1, first), (5, first), (5, second), (5, third), (5, third), (7, second), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((tuple(row) for row in simhash.keep_one_of_each(docs).collect()), key=str)
    assert kept == sorted([(1, first), (5, second), (5, third), (7, None)], key=str)
