import random

from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.simhash import close_pairs, near_duplicates, simhash


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_close_pairs_connect_the_same_groups_as_brute_force(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(12)}
    for start in sorted(prints):
        for bits in (range(64), range(16), range(48, 64)):  # also differences within one block
            value = start
            for b in rng.sample(bits, rng.randint(1, 4)):
                value ^= 1 << b
            prints.add(value)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()}
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(distance(a, b) <= 3 for a, b in pairs)
    assert _groups(signed, lambda a, b: (a, b) in pairs) == _groups(signed, lambda a, b: distance(a, b) <= 3)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 140)}}


def test_odd_documents(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs.unionByName(odd_docs.where("doc_id = 3"))).collect()}
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert found[5].component_id == found[6].component_id == 5
    assert near_duplicates(no_docs).count() == 0


def test_case_and_white_space_do_not_count():
    assert simhash("A b  C d") == simhash("a B\nc d") != simhash("a b c e")
