from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import vector_codes

LAYOUT = "vec_id bigint, embedding array<float>, code string, error string"


def plain_assign(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict[int, tuple], np.ndarray]:
    """Lloyd's rounds by full comparison, over (id, vector) rows."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    values = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * scale).astype(np.int64).reshape(len(kept), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for part in range(parts):
            near = plain_assign(values[:, part], books[part])
            for entry in set(near.tolist()):
                own = values[near == entry, part]
                books[part][entry] = own.sum(axis=0) // len(own)
    codes = np.stack([plain_assign(values[:, part], books[part]) for part in range(parts)], axis=1)
    near = np.stack([books[part][codes[:, part]] for part in range(parts)], axis=1)
    errors = ((values - near) ** 2).sum(axis=(1, 2))
    return {i: (bytes(code.astype(np.uint8)), int(error)) for (i, _), code, error in zip(kept, codes, errors)}, books


@pytest.mark.parametrize("spread", [0, 3, 40, 5000])
@pytest.mark.parametrize("count, entries", [(1, 1), (5, 7), (700, 64), (3000, 13)])
def test_trees_find_the_first_nearest_entry(spread, count, entries):
    draw = np.random.default_rng(count + spread)
    points, books = (draw.integers(-spread, spread + 1, (n, 3)) for n in (count, entries))
    found = vector_codes.assign(points, books)
    wanted = plain_assign(points, books)
    assert found.codes.tolist() == wanted.tolist()
    assert found.counts.tolist() == np.bincount(wanted, minlength=entries).tolist()
    assert found.sums.tolist() == [points[wanted == k].sum(axis=0).tolist() for k in range(entries)]


def test_codes_are_those_of_a_full_comparison(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 8))
    rows = [(k, (centres[k % 9] + draw.normal(size=8) / 5).tolist()) for k in range(900)]
    rows += [(k, rows[5][1]) for k in range(900, 1200)]
    rows += [(-3, None), (-2, [None] * 8), (-1, [float("nan")] + [0.0] * 7), (1300, [float("inf")] * 8)]
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], LAYOUT).repartition(5)
    found, books = vector_codes.compress(table, parts=4, entries=16)
    wanted, wanted_books = plain_codes(rows, 4, 16, vector_codes.ROUNDS, vector_codes.SCALE)
    got = found.collect()
    assert len(got) == len(wanted)
    assert {row["id"]: (bytes(row["code"]), row["error"]) for row in got} == wanted
    assert books.tolist() == wanted_books.tolist()
    restored = {row["id"]: row["vector"] for row in vector_codes.decompress(found, books).collect()}
    off = [np.square(np.array(restored[i]) - np.array(v)).mean() for i, v in rows if i in restored]
    assert np.mean(off) < 0.05


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "", ""), (1, [0.5, 1.0], "", ""), (2, [1.0], "", ""), (3, [1e30, 0.0], "", ""), (4, [], "", "")], LAYOUT)
    found, _ = vector_codes.compress(table, parts=2)
    assert [(row["id"], row["error"]) for row in found.collect()] == [(1, 0), (1, 0)]
    nothing, books = vector_codes.compress(table.limit(0))
    assert nothing.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=3)
