"""Linked vectors equal those that comparing all pairs finds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinscope.llm import vectors


def by_hand(rows: list[tuple], least: float) -> set[tuple]:
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    good = [i for i, (_, v) in enumerate(rows) if usable(v)]
    near = {i: set() for i in range(len(rows))}
    for length in {len(rows[i][1]) for i in good}:
        mine = [i for i in good if len(rows[i][1]) == length]
        units = np.array([rows[i][1] for i in mine], float)
        units /= np.linalg.norm(units, axis=1)[:, None]
        for a, b in np.argwhere(units @ units.T >= least - 1e-12).tolist():
            if a != b:
                near[mine[a]].add(mine[b])
    out, seen = set(), {}
    for i in range(len(rows)):
        if i not in seen:
            group, todo = {i}, [i]
            while todo:
                todo += (new := near[todo.pop()] - group)
                group |= new
            seen |= dict.fromkeys(group, min(rows[j][0] for j in group))
        out.add((rows[i][0], len(near[i]), seen[i], rows[i][0] == seen[i]))
    return out


def test_equals_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert {tuple(r) for r in vectors.link_vectors(table).collect()} == by_hand(rows, 0.9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 4.1]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (10, [None, 1.0]), (11, [1.0, 2.0, 0.0]), (12, [-1.0, -2.0]), (13, [1e300, 2e300]), (14, [-0.0, 1.0]), (15, [0.0, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, node int")
    scaled = [(k, [x / 1e300 for x in v] if k == 13 else v) for k, v in rows]
    assert {tuple(r) for r in vectors.link_vectors(table).collect()} == by_hand(scaled, 0.9)
    assert vectors.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("shelf,tile", [(16_384, 65_536), (300, 500)])
def test_many_lists_find_links_at_the_threshold(spark, monkeypatch, shelf, tile):
    """Pairs whose cosine is just above the threshold are the furthest apart, so the easiest to miss."""
    monkeypatch.setattr(vectors, "LIST", 32)
    monkeypatch.setattr(vectors, "SHELF", shelf)
    monkeypatch.setattr(vectors, "TILE", tile)
    random = np.random.default_rng(5)
    base = random.normal(size=(1500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    side = random.normal(size=base.shape)
    side -= (side * base).sum(axis=1)[:, None] * base
    side /= np.linalg.norm(side, axis=1)[:, None]
    family = base[0] + random.normal(size=(700, 32)) * 0.02  # one large group of near copies
    every = np.concatenate([base, 0.902 * base + math.sqrt(1 - 0.902**2) * side, family])
    rows = list(enumerate(every.tolist()))
    found = {tuple(r) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    wanted = by_hand(rows, 0.9)
    assert sum(r[1] for r in found) >= 0.99 * sum(r[1] for r in wanted)
    assert len(found & wanted) >= 0.99 * len(wanted)
