import random

import numpy as np
import xxhash

from tests.llm.frames import documents, with_odd_rows
from tickpulse.llm import components, simhash
from tickpulse.llm.texts import table


def groups_of(links, nodes):
    """Least member of each node's component, by a plain union-find."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_all_comparisons(spark, data_root):
    data = f"{data_root}/sf0.01"
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in table(spark, data, "documents").collect()}
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    group = groups_of(links, ids)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(spark, data).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def test_no_link_is_missed_at_any_distance(spark):
    chance = random.Random(4)
    for distance in (0, 1, 2, 3, 5):
        values = {chance.getrandbits(64) for _ in range(40)}
        for value in list(values):
            for flips in range(1, 8):
                near = value
                for bit in chance.sample(range(64), flips):
                    near ^= 1 << bit
                values.add(near)
        signed = [int(np.uint64(v).astype(np.int64)) for v in values]
        rows = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), distance).collect()
        near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        assert groups_of([(r["a"], r["b"]) for r in rows], signed) == groups_of(near, signed)


def test_crowded_anchors_are_split_without_losing_links(spark):
    """A large family of fingerprints around one value, far more than are compared in one go."""
    chance = random.Random(8)
    centre = chance.getrandbits(64)
    values = {centre ^ sum(1 << bit for bit in chance.sample(range(64), flips)) for flips in (2, 4, 6) for _ in range(250)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = simhash.near_links(prints, crowd=40).collect()
    assert groups_of([(r["a"], r["b"]) for r in found], signed) == groups_of(near, signed)

    visits = prints.select("print").mapInArrow(simhash._spread(3), "part int, anchor long, home boolean, print long")
    largest = lambda rows, *keys: rows.groupBy(*keys).count().agg({"count": "max"}).first()[0]
    assert largest(visits, "part", "anchor") > 160
    assert largest(simhash.in_pairs(visits, 40), "part", "anchor", "pair") < 80


def test_components_of_chains_and_stars(spark):
    chance = random.Random(6)
    links = [(i, i + 1) for i in range(0, 70)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299)]
    links += [(chance.randrange(400, 500), chance.randrange(400, 500)) for _ in range(70)]
    got = {r["a"]: r["b"] for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = groups_of(links, {n for link in links for n in link})
    assert got == {n: least for n, least in wanted.items() if n != least}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(random.Random(2).choice("abcdefgh") for _ in range(500))
    for piece in (1, 7, 498, 50_000):
        monkeypatch.setattr(simhash, "PIECE", piece)
        assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == plain_fingerprint(text)


def test_one_of_each_group_stays(spark):
    docs = with_odd_rows(spark, documents(spark, ["some words that are said twice"] * 3 + [None, "", "else entirely"]))
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == [0, 3, 5, 7_002]
    assert left.where("doc_id is null").count() == 0
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_one_row_stays_of_copies_without_an_own_id(spark):
    # Made-up texts; the last two share an id but not a text.
    rows = [(None, "copies that nobody numbered")] * 4 + [(None, "Copies that nobody NUMBERED")]
    rows += [(None, "one of these has a number"), (9, "one of these has a number"), (9, "one of these has a number")]
    rows += [(4, "first text under this number"), (4, "quite another story")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = [(r["doc_id"], r["text"].lower()) for r in simhash.one_of_each(docs).collect()]
    assert sorted(left, key=str) == sorted({
        (None, "copies that nobody numbered"), (9, "one of these has a number"),
        (4, "first text under this number"), (4, "quite another story")}, key=str)
