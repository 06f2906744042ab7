import random

import numpy as np
import xxhash

from sitetally.llm import simhash
from sitetally.operators.components import connected_components


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(pairs):
    smallest = {x: x for p in pairs for x in p}
    for _ in smallest:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_code_covers_single_errors():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    tried = simhash.codewords(words)
    for bit in range(23):
        assert (simhash.codewords(words ^ 1 << bit)[:, :1] == tried).any(axis=1).all()


def test_all_links_are_found(spark):
    r = random.Random(2)
    base = [r.getrandbits(64) for _ in range(300)]
    prints = {x ^ sum(1 << b for b in r.sample(range(64), k)) for x in base for k in (0, 1, 2, 3, 4)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    got = {(x.a, x.b) for x in simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "print long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_groups_match_brute_force(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices("abcdefghij", k=400)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.upper() + " x") for i, t in enumerate(texts)] + [(7, texts[7])]
    rows += [(200, None), (201, " \t"), (202, "one"), (203, "One")]
    prints = {i: _fingerprint(t) for i, t in rows}
    groups = _groups([(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3])
    docs = spark.createDataFrame([(*x, "z") for x in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {x.doc_id: (x.fingerprint, x.component_id) for x in got} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert {x.doc_id for x in simhash.without_near_duplicates(docs).collect()} == set(groups.values())
    assert simhash.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(300, 299), (5, 5)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {x.node: x.component for x in got} == _groups(pairs) and len(got) == len(_groups(pairs))


def test_one_row_stays_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{x}{i * i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c)]
    left = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(x.text for x in left) == [a, b, c] and {(x.doc_id, x.text) for x in left} == {(1, a), (2, b), (None, c)}
