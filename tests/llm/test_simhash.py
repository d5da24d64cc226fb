import random

import numpy as np
import xxhash

from ledgerscope.llm import simhash
from ledgerscope.llm.components import connected_components
from tests.llm.rows import documents, texts


def plain_fingerprint(text):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    """prints: id to fingerprint."""
    root = dict.fromkeys(prints)
    for i in sorted(prints):
        if root[i] is None:
            root[i], todo = i, [i]
            while todo:
                a = todo.pop()
                for b in prints:
                    if root[b] is None and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                        root[b] = i
                        todo.append(b)
    return root


def test_documents_match_brute_force(spark):
    made = texts()
    base = " ".join(f"w{i}" for i in range(400))
    made += [base, base.replace("w7 ", "w8 "), base + " tail"]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(made)}
    root = plain_components(prints)
    out = simhash.near_duplicates(documents(spark, made)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def near_patterns(seed, count):
    """Bit patterns in chains and clusters, so that many lie just within or beyond the limit."""
    rng = random.Random(seed)
    made = {0, (1 << 64) - 1}
    while len(made) < count:
        base = rng.choice(sorted(made)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(0, 6)):
            base ^= 1 << rng.randrange(64)
        made.add(base)
    return sorted(made)


def linked(spark, patterns):
    signed = np.array(patterns, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "bits long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    sets = {}
    for i, p in enumerate(signed):
        sets.setdefault(roots.get(p, p), set()).add(i)
    return set(map(frozenset, sets.values()))


def plainly_linked(patterns):
    sets = {}
    for i, root in plain_components(dict(enumerate(patterns))).items():
        sets.setdefault(root, set()).add(i)
    return set(map(frozenset, sets.values()))


def test_links_join_what_brute_force_joins(spark):
    patterns = near_patterns(1, 700)
    assert linked(spark, patterns) == plainly_linked(patterns)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    monkeypatch.setattr(simhash, "FRONTIER", 64)
    patterns = near_patterns(2, 500)
    assert linked(spark, patterns) == plainly_linked(patterns)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
