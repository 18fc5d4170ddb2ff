"""Connected components against a plain search, and how much is written for them."""

from __future__ import annotations

import random

from rivalry.llm import components


def plain(edges):
    """The least node of every node's component."""
    near = {}
    for u, v in edges:
        if None not in (u, v) and u != v:
            near.setdefault(u, set()).add(v)
            near.setdefault(v, set()).add(u)
    found = {}
    for least in sorted(near):
        todo = [least] if least not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = least
                todo.extend(near[node])
    return found


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    path = [(k, k + 1) for k in range(1000, 1040)]
    shuffled = rng.sample(range(2000, 2040), 40)
    edges = path + [*zip(shuffled, shuffled[1:])] + [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(3050, k) for k in range(3000, 3100)] + [(-5, 3), (7, 7), (5000, 5000), (None, 4), (6000, None)] + path[:5]
    rows = components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain(edges)


def test_no_edges_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "u long, v long")).count() == 0


def test_stars_are_known_without_another_step(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, write=components.materialize: written.append(1) or write(df))
    stars = [(10 * k, 10 * k + i) for k in range(5) for i in range(1, 8)]
    rows = components.connected_components(spark.createDataFrame(stars, "u long, v long")).collect()
    assert {r.node: r.component for r in rows} == plain(stars)
    assert len(written) == 2  # the edges and the least node around each node
