"""Distances and ranks in the co-star network against direct solutions on made-up lines."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from petrolens.operators import network

# A chain, a pair of its own, a performer alone, repeated lines and tokens, and lines without performers.
LINES = ["a b", "b  c ", "c d e", "c d e", "x y y", "z", "", "  ", None, "e f"]


def members():
    return [sorted(set((line or "").split())) for line in LINES]


def test_distances_follow_the_shortest_chain(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.performer: r.distance for r in network.distances(df, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 3, "f": 4, "x": None, "y": None, "z": None}
    assert {r.distance for r in network.distances(df, "nobody").collect()} == {None}


@pytest.mark.parametrize("extra", [[], [" ".join(f"p{i}" for i in range(30)), "p1 a", "p2 p3"]])
def test_ranks_solve_the_equations(spark, extra):
    rows = members() + [sorted(set(line.split())) for line in extra]
    names = sorted({m for row in rows for m in row})
    w = np.zeros((len(names), len(names)))
    for row in rows:
        for p in row:
            for q in row:
                if p != q:
                    w[names.index(p), names.index(q)] += 1
    links = w.sum(0)
    passed = np.where(links > 0, w / np.maximum(links, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    df = spark.createDataFrame([(line,) for line in LINES + extra], "line string")
    got = {r.performer: r.score for r in network.ranks(df).collect()}
    assert sorted(got) == names
    assert np.allclose([got[n] for n in names], exact, rtol=2e-5, atol=0)


def test_ranks_add_up_over_stretches_of_lines(spark, monkeypatch):
    df = spark.createDataFrame([(line,) for line in LINES * 3], "line string").coalesce(1)
    whole = {r.performer: r.score for r in network.ranks(df).collect()}
    monkeypatch.setattr(network, "STRETCH", 2)
    apart = {r.performer: r.score for r in network.ranks(df).collect()}
    assert apart == pytest.approx(whole, rel=1e-9)


def test_ranks_without_links_or_lines(spark):
    df = spark.createDataFrame([("a",), ("b b",)], "line string")
    assert {r.performer: round(r.score, 9) for r in network.ranks(df).collect()} == {"a": 0.5, "b": 0.5}
    assert network.ranks(df.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.15, 0.2, 0.5])
def test_teams_are_all_frequent_sets(spark, share):
    lines = LINES + ["c d e b a", "a b c d e f", "b a  c", "a a b", "B a c", "é a b", "é b a c"]
    found = Counter()
    for line in lines:
        team = sorted(set((line or "").split()), key=str.encode)
        found.update(c for n in range(3, len(team) + 1) for c in combinations(team, n))
    expected = {(" ".join(t), len(t), n) for t, n in found.items() if n >= share * len(lines)}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert sorted(map(tuple, network.teams(df, share).collect())) == sorted(expected)


def test_no_lines_have_no_teams(spark):
    assert network.teams(spark.createDataFrame([], "line string"), 0.02).count() == 0
