import numpy as np
from pyspark.sql import functions as F

from carelake.llm import simhash
from carelake.llm.components import connected_components


def _classes(prints, max_bits=3):
    values = np.unique(np.array(prints, np.int64))
    parent = {int(v): int(v) for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if int(np.bitwise_count(np.uint64(a.view(np.uint64) ^ b.view(np.uint64)))) <= max_bits:
                parent[max(find(int(a)), find(int(b)))] = min(find(int(a)), find(int(b)))
    return {int(v): find(int(v)) for v in values}


def _spread(seed, centres, flips):
    """Fingerprints made up for the test: random centres with a few bits flipped."""
    rng = np.random.default_rng(seed)
    out = []
    for centre in rng.integers(-2**63, 2**63 - 1, centres):
        for _ in range(flips):
            value = int(centre) & (2**64 - 1)
            for bit in rng.choice(64, rng.integers(0, 5), replace=False):
                value ^= 1 << int(bit)
            out.append(value - (1 << 64) if value >> 63 else value)
    return out


def test_links_connect_what_brute_force_connects(spark):
    prints = _spread(3, 30, 12) + [0, 7, 15, -1]
    want = _classes(prints)
    table = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    for tile in (2048, 4):
        roots = {r.node: r.root for r in connected_components(simhash.near_links(table, tile=tile)).collect()}
        assert {p: roots.get(p, p) for p in want} == want


def test_fingerprint_by_definition(spark):
    text = "The Cat  sat\ton THE mat É the cat sat"
    words = text.replace("T", "t").replace("C", "c").replace("H", "h").replace("E", "e").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (2**64 - 1) == want
    assert simhash.fingerprint(" \n") == 0 and simhash.fingerprint("One") == simhash.fingerprint(" one ")


def test_classes_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(5000))
    rows = [(5, long, 1), (3, long + " extra", 1), (8, None, 1), (7, "", 1), (7, "", 1), (None, long, 1), (9, "another text altogether", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_classes(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (8, 7), (7, 7), (7, 7), (None, 3), (9, 9)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "9"]
    assert simhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
