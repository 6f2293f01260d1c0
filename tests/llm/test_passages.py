import hashlib
import random
from collections import Counter

from tests.llm.frames import documents, with_odd_rows
from tickpulse.llm import passages
from tickpulse.llm.texts import table


def repeated_bytes(texts, length):
    """Places of the bytes to remove from each text, by counting every string of ``length`` bytes."""
    raw = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(hash(text[i:i + length]) for text in raw.values() for i in range(len(text) - length + 1))
    result = {}
    for doc, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[hash(text[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        result[doc] = {i for i, g in enumerate(gone) if g}
    return result


def expected(texts, length):
    """Sizes, removed bytes, removed spans and a digest of what is left of each text."""
    result = {}
    for doc, gone in repeated_bytes(texts, length).items():
        text = (texts[doc] or "").encode()
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        result[doc] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    return result


def test_removed_bytes_match_a_full_count(spark, data_root):
    data = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: r["text"] for r in table(spark, data, "documents").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.repeated_passages(spark, data).collect()}
    assert got == expected(texts, 400)


def edited_copies():
    """Made-up texts: parts of one base text with an edit each, and some odd ones."""
    chance = random.Random(9)
    word = lambda: "".join(chance.choice("abcdé ") for _ in range(chance.randrange(1, 9)))
    base = " ".join(word() for _ in range(800))
    texts = [base, base, "x" * 900, "ab" * 300 + "c" * 450, base[:399], base[100:520], "", None]
    for _ in range(40):  # edited copies, each with its own surroundings
        start = chance.randrange(2000)
        part = base[start:start + chance.randrange(300, 900)]
        at = chance.randrange(len(part))
        texts.append(word() + part[:at] + chance.choice(["", "#", "é"]) + part[at:] + word())
    return texts


def test_edits_overlaps_and_runs_of_one_letter(spark, monkeypatch, tmp_path):
    texts = edited_copies()
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for piece in (1 << 19, 150):
        monkeypatch.setattr(passages, "PIECE", piece)
        got = {r["doc_id"]: tuple(r)[1:] for r in passages.repeated_passages(spark, str(tmp_path)).collect()}
        assert got == expected(dict(enumerate(texts)), 400)


def test_crowded_anchors_give_the_same_spans(spark):
    texts = dict(enumerate(edited_copies()))
    docs = documents(spark, list(texts.values()))
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "2")
    try:
        found = {crowd: passages.repeated_spans(docs, crowd=crowd).collect() for crowd in (1, 6)}
    finally:
        spark.conf.set(batch_rows, usual)
    for rows in found.values():
        removed = {row["doc_id"]: {at for s in row["spans"] for at in range(s["start"], s["end"])} for row in rows}
        assert removed == {doc: at for doc, at in repeated_bytes(texts, 400).items() if at}


def test_odd_rows(spark):
    docs = with_odd_rows(spark, documents(spark, ["one passage " * 50] * 2))
    left = {r["doc_id"]: r["left"]["kept"] for r in passages.without_repeats(docs).collect()}
    assert left[0] == left[1] == b"" and left[7_002] == b"twice" and left[None] == b""
    assert passages.without_repeats(docs).count() == docs.count()
    assert passages.without_repeats(docs.limit(0)).count() == 0
