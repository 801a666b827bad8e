"""SimHash near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from cartflow.llm.common import components
from cartflow.llm.simhash import link_fingerprints, near_duplicates, near_pairs


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=3):
    """doc_id -> smallest reachable doc_id, by comparing all pairs."""
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if bin(values[i] ^ values[j]).count("1") <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "Straße", "K"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:20]] + [texts[0].upper(), texts[1].replace(" ", "\n\t")]
    texts += [None, "", " \x0b ", "one", "one two", "a\x1cb c", "long " * 20000 + "end"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows + rows[:2], "doc_id long, text string, fingerprint string")).collect()
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == plain_components(want)


def test_every_link_within_the_radius_is_found(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(15)]
    values = {x for b in base for k in range(6) for x in [b ^ sum(1 << i for i in rng.sample(range(64), k))]}
    values = dict(enumerate(sorted(values)))
    rows = [(v - 2**64 if v >> 63 else v, i) for i, v in values.items()]
    edges = link_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"))
    found = {r.node: r.component for r in components(edges).collect()}
    assert {i: found.get(i, i) for i in values} == plain_components(values)


def test_bit_planes_match_bit_counts():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**10, 200).astype(np.uint64) << np.uint64(30)
    group = np.sort(rng.integers(0, 9, 200))
    for radius in (0, 1, 3, 4):
        got = set(zip(*map(np.ndarray.tolist, near_pairs(values, group, radius))))
        want = {(i, j) for i in range(200) for j in range(i + 1, 200) if group[i] == group[j] and bin(int(values[i] ^ values[j])).count("1") <= radius}
        assert got == want


def test_long_chains_and_stars_form_one_component(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
