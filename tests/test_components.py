"""Connected components against a plain search."""

from __future__ import annotations

import random

from fieldwork.operators.components import connected_components


def plain(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        found = [start] if start not in out else []
        while found:
            node = found.pop()
            if node not in out:
                out[node] = start
                found += near[node]
    return out


def test_chains_stars_and_odd_links(spark):
    rng = random.Random(4)
    chain = [f"c{i:04d}" for i in range(300)]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("hub", f"s{i}") for i in range(200)]
    links += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)]
    links += [("x", "x"), (None, "y"), ("z", None), ("hub", "s1"), ("s1", "hub")]
    found = connected_components(spark.createDataFrame(links, "old string, new string")).collect()
    assert {r.node: r.component for r in found} == plain(links) and len(found) == len(plain(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
