"""SimHash groups against a plain comparison of all fingerprints."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from fieldwork.llm import simhash

DOCS = "doc_id bigint, text string, lang string, print string"


def plain_fingerprint(text: str | None) -> int:
    words = [w.lower() for w in (text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict) -> dict:
    """The smallest id reachable over links of four bits or fewer."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_every_error_pattern_has_a_plan():
    for errors in itertools.product(range(5), repeat=6):
        if sum(errors) <= 4:
            assert any(
                sum(e for e, use in zip(errors, plan) if use == "E") == 0
                and sum(e for e, use in zip(errors, plan) if use == "W") <= 2
                for plan in simhash.PLANS
            )


def test_words_two_bits_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 300)
    own = simhash.codewords(words)
    for i, j in itertools.combinations_with_replacement(range(23), 2):
        other = simhash.codewords(words ^ (1 << i) ^ (1 << j if i != j else 0))
        assert (own[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_fingerprints():
    for text in (None, "", " \n", "one", "One two", "a b c d e a b c d", "Tab\tand\x0bmore of É it"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    long = " ".join(str(i * i % 977) for i in range(70_000))
    assert simhash.fingerprint(long) == plain_fingerprint(long)


def test_groups_match_plain_comparison(spark):
    base = [" ".join(f"w{(i * 7 + j * j) % 50}" for j in range(60)) for i in range(40)]
    rows = [(i, t, "en", "x") for i, t in enumerate(base)]
    rows += [(100 + i, t.replace("w3 ", f"v{i} ", 1), None, None) for i, t in enumerate(base)]
    rows += [(200 + i, base[0], "en", None) for i in range(20)]
    rows += [(300, None, None, None), (301, "", None, None), (302, " \t", None, None), (303, "one", None, None)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {k: v.print % (1 << 64) for k, v in got.items()} == prints
    assert {k: v.component_id for k, v in got.items()} == plain_groups(prints)


@pytest.mark.parametrize("block", [2, 16, 4096])
def test_links_of_random_prints(spark, tmp_path, block):
    """Chains and dense clouds of fingerprints, with blocks small enough to split their keys."""
    rng = np.random.default_rng(7)
    prints = {0}
    for _ in range(12):
        start = int(rng.integers(0, 1 << 63))
        for _ in range(15):
            prints.add(start)
            for bit in rng.choice(64, 4 if rng.random() < 0.7 else 5, replace=False):
                start ^= 1 << int(bit)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.link_prints(spark.createDataFrame(signed, "print bigint"), str(tmp_path), block=block).collect()
    group = {p: p for (p,) in signed}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        group[max(root(a), root(b))] = min(root(a), root(b))
    unsigned = plain_groups({p: p % (1 << 64) for (p,) in signed})
    assert {p: root(p) for (p,) in signed} == unsigned


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "en", "x"), (3, "a b c d e f", "de", "y"), (3, "a b c d e f", "de", "y"), (9, "other words here now", None, None), (None, "a b c d e f", None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "print"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 3, 9]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
