import hashlib
import random

import numpy as np

from tickpulse.llm import containment
from tickpulse.llm.containment import contained, document_fingerprints, fingerprint, merged, parsed, printed
from tickpulse.llm.texts import pieces
from tests.llm.frames import documents, with_odd_rows


def words(rng, count):
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(count))


def test_estimates_containment_of_very_unequal_documents():
    rng = random.Random(1)
    small, rest = words(rng, 1_000), words(rng, 60_000)
    large = fingerprint(f"{rest} {small} {rest}".encode())
    assert contained(fingerprint(small.encode()), large) > 0.97
    half = fingerprint(f"{small[:len(small) // 2]} {words(rng, 500)}".encode())
    assert abs(contained(half, large) - 0.5) < 0.15
    assert contained(fingerprint(words(rng, 1_000).encode()), large) < 0.02


def test_fingerprints_merge_to_that_of_all_shingles():
    rng = random.Random(2)
    for size in (2, 5, 9, 300):
        one, other = (fingerprint(words(rng, size).encode()) for _ in range(2))
        both = np.unique(np.concatenate([one, other]))
        below = both[both < (1 << containment.BITS) // containment.SCALE]
        assert merged(one, other).tolist() == (below if len(below) else both[:1]).tolist()
        assert parsed(printed(one)).tolist() == one.tolist()


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = words(random.Random(3), 3_000).encode()
    whole = fingerprint(text)
    for size in (1, 40, 3_000):
        monkeypatch.setattr(containment, "pieces", lambda text: pieces(text, size))
        assert fingerprint(text).tolist() == whole.tolist()
        assert len(fingerprint(b"only three words")) == 1
    monkeypatch.undo()
    long = fingerprint(text * 2_000)  # tens of megabytes
    assert contained(whole, long) == 1


def expected(rows):
    """Edited texts by the rule, over rows ordered by descending id."""
    found = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        found[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), printed(fingerprint(text.encode())),
                         printed(fingerprint(edited.encode())))
    return found


def test_every_document_meets_its_successor(spark, scratch):
    rng = random.Random(4)
    texts = [words(rng, rng.choice((0, 1, 4, 30, 400))) for _ in range(200)] + ["Füße  Ääß 東京" * 9, "", None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = document_fingerprints(spark, scratch).collect()
    want = expected([(i, texts[i] or "") for i in reversed(range(len(texts)))])
    assert {row.doc_id: tuple(row[1:5]) for row in got} == want and len(got) == len(want)
    long = [row for row in got if row.n_chars > 1_500]
    assert all(0.4 < row.near_edited < 0.95 and row.near_next < 0.1 for row in long)


def test_odd_rows_and_small_tables(spark, scratch):
    docs = documents(spark, ["one two three four five six seven"])
    with_odd_rows(spark, docs).write.parquet(f"{scratch}/a/documents.parquet")
    rows = document_fingerprints(spark, f"{scratch}/a").collect()
    assert len(rows) == 6 and sum(row.doc_id is None for row in rows) == 1
    twice = [row for row in rows if row.doc_id == 7_002]
    assert twice[0].fingerprint == twice[1].fingerprint and 1.0 in [row.near_next for row in twice]
    docs.write.parquet(f"{scratch}/b/documents.parquet")
    assert [row.near_next for row in document_fingerprints(spark, f"{scratch}/b").collect()] == [1.0]
    docs.limit(0).write.parquet(f"{scratch}/c/documents.parquet")
    assert document_fingerprints(spark, f"{scratch}/c").count() == 0
