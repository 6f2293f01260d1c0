import hashlib
import string
from zlib import crc32

import pytest

from tickpulse.llm.manifest import document_manifest
from tests.llm.frames import documents, with_odd_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
                       for name in ("doc_id", "source", "lang", "n_chars", "text")))


def climb(nodes):
    """Root over all nodes, and for each of them the runs on its way, one tree at a time."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for way, place in zip(ways, places):
            way.append((runs[place // 16], place % 16))
        places = [place // 16 for place in places]
        nodes = [sha("".join(run)) for run in runs]
    return (nodes or [None])[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    for rows in groups.values():
        rows.sort(key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    trees = [climb([leaf(row) for row in groups[source]]) for source in order]
    root, upper = climb([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, ways), above in zip(order, trees, upper):
        for row, way in zip(groups[source], ways):
            way = way + above
            proof = sha("".join("".join(run[:at] + run[at + 1:]) for run, at in way))
            tampered = row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"]
            node = leaf({**row, "text": row["text"].translate(LOWER)} if tampered else row)
            for run, at in way:
                node = sha("".join(run[:at] + [node] + run[at + 1:]))
            found.append((row["doc_id"], leaf(row), subroot, root, proof, node, node == root))
    return found


def key(row):
    return str(row)


@pytest.mark.parametrize("block_levels", [1, 3])
def test_every_proof_equals_the_plain_tree(spark, scratch, block_levels):
    texts = [f"Text {i} Ärger" if i % 3 else f"text {i}" for i in range(5_000)]
    sources = ["big" if i % 10 else f"s{i % 370}" for i in range(5_000)]
    docs = with_odd_rows(spark, documents(spark, texts, sources))
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = document_manifest(spark, scratch, block_levels)  # small blocks need more rounds of exchange
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    want = expected([row.asDict() for row in docs.collect()])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert {row[-1] for row in want} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 2, 17, 273])
def test_small_trees(spark, scratch, count):
    docs = documents(spark, [f"T{i}" for i in range(count)] or ["none"]).limit(count)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = document_manifest(spark, scratch, 1).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected([row.asDict() for row in docs.collect()]), key=key)
