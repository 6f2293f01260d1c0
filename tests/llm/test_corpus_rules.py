import gc
import hashlib
import random
import re
import weakref

from tests.llm.frames import documents, with_odd_rows
from tickpulse.llm import decontamination, license_scan, quality_rules, source_mix
from tickpulse.llm.texts import table, word_count

FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return FOLDED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def as_tables(spark, folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_phrases_are_found_at_every_place(spark, data_root):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    data = f"{data_root}/sf0.01"
    got = {r["doc_id"]: r for r in license_scan.license_labels(spark, data).collect()}
    texts = table(spark, data, "documents").collect()
    assert len(got) == len(texts)
    for row in texts:
        words, found = folded(row["text"]), []
        for phrase, label in phrases.items():
            wanted = phrase.split()
            found += [(i, label) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
        mine = got[row["doc_id"]]
        assert (mine["n_words"], mine["n_base"]) == (len(words), len(found))
        assert mine["first_word"] == min((i for i, _ in found), default=None)
        assert mine["last_word"] == max((i for i, _ in found), default=None)
        assert mine["base_labels"] == ",".join(sorted({label for _, label in found}))


def test_notices_match_by_containment(spark):
    docs = documents(spark, ["Foo.\nLicensed under Apache License\nversion 2.0 bar", "apache license", None, "", "MIT",
                             "CC  BY-NC cc-by", "the mit license was released\nunder 4 eyes"])
    found = docs.select("doc_id", license_scan.license_blocks(docs).alias("m")).select("doc_id", "m.*")
    got = {r["doc_id"]: r for r in found.collect()}
    assert [got[i]["labels"] for i in range(7)] == [["apache-2.0"], [], [], [], [], ["cc-by"], ["mit"]]
    assert got[5]["n_base"] == 2 and got[2]["score"] == 0.0 and got[0]["score"] == 7 / 8


def brute_windows(words, items, width=13):
    hit, found = set(), set()
    for item, text in items:
        own = folded(text)
        size = min(width, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(hit), found


def test_benchmark_windows_match_a_plain_search(spark, tmp_path):
    chance = random.Random(5)
    word = lambda: chance.choice("a b c d".split())
    items = [(i, " ".join(word() for _ in range(size))) for i, size in enumerate([0, 1, 3, 5, 12, 13, 14, 40, 60])]
    items += [(20, None), (21, items[7][1]), (22, "Ä-b C d ä")]
    texts = [" ".join(word() for _ in range(chance.randrange(60))) for _ in range(60)]
    texts += ["x " * 300 + items[7][1], items[8][1][10:90].upper(), None, "", "e ä b c d Ä e"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    data = as_tables(spark, tmp_path, documents=docs, benchmark=benchmark)
    got = {r["doc_id"]: r for r in decontamination.benchmark_overlap(spark, str(data)).collect()}
    for i, text in enumerate(texts):
        words = folded(text)
        n_hit, found = brute_windows(words, items)
        listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i])[1:] == (len(words), n_hit, len(found), listed, n_hit > 0 and 20 * n_hit >= len(words))
    whole = decontamination.benchmark_hits(docs, benchmark).select("doc_id", decontamination.n_hit(), "found.items")
    parts = decontamination.benchmark_hits(docs, benchmark, automaton_words=50).select(
        "doc_id", decontamination.n_hit(), "found.items")
    plain = lambda rows: sorted((r[0], r[1], sorted(r[2])) for r in rows.collect())
    assert plain(whole) == plain(parts)


def test_one_part_of_the_benchmark_is_held_at_a_time(spark, monkeypatch):
    alive, before, build = weakref.WeakSet(), [], decontamination.SuffixAutomaton.__init__

    def counted(self, *args):
        gc.collect()
        before.append(len(alive))
        alive.add(self)
        build(self, *args)

    monkeypatch.setattr(decontamination.SuffixAutomaton, "__init__", counted)
    benchmark = spark.createDataFrame([(i, f"item {i} has words") for i in range(20)], "item_id long, text string")
    found = decontamination.benchmark_hits(documents(spark, ["see item 7 has words"]), benchmark, automaton_words=20)
    assert found.first()["found"]["items"] == ["7"]
    assert len(before) == 4 and not any(before)


def test_passages_are_cut_from_texts(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, passage), (2, "short item")], "item_id long, text string")
    filler = "äh, Other words! " * 200
    texts = [f"{filler}<{passage.upper()}>\n{filler}", f"{filler}short item.", "A short, item é", None, filler]
    docs = with_odd_rows(spark, documents(spark, texts))
    left = decontamination.without_passages(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count()
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in left.collect()}
    # A long passage always goes, a short one only where passages cover much of the text.
    wanted = [f"{filler}<>\n{filler}", texts[1], "A  é", None, filler]
    assert [got[i] for i in range(5)] == [(text, len(text or "")) for text in wanted]


def test_mix_meets_its_targets(spark, data_root):
    rows = source_mix.source_mix(spark, f"{data_root}/sf0.1").collect()
    again = source_mix.source_mix(spark, f"{data_root}/sf0.1").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    by_source = {}
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        own = by_source.setdefault((row["source_size"], row["target"]), [0, 0])
        own[0] += row["taken"]
        own[1] = max(own[1], row["size"])
    for (size, target), (taken, longest) in by_source.items():
        assert target <= 2 * size and abs(taken - target) <= longest
    total = sum(size for size, _ in by_source)
    assert abs(sum(target for _, target in by_source) - 1.5 * total) < 1


def test_mix_is_in_order_of_virtual_time(spark):
    joins_small_partitions = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins_small_partitions, "false")
    docs = documents(spark, ["some words " * (1 + i % 7) for i in range(300)], sources=["a", "b", "b"] * 100)
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    times = {r["doc_id"]: r["times"] for r in source_mix.fair_mix(sized).collect()}
    wanted = [i for _, i in sorted((time, i) for i, taken in times.items() for time in taken)]
    try:
        assert [r["doc_id"] for r in source_mix.mixed_documents(docs).collect()] == wanted
    finally:
        spark.conf.unset(joins_small_partitions)


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 500), ("d", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, d 5, null 2 share 2415 words: a, b, d and null fill up, c takes the rest.
    assert got == {"a": 20, "b": 200, "c": 2415 - 20 - 200 - 1000, "d": 0, None: 1000}


def test_repeated_words_match_a_plain_count():
    chance = random.Random(1)
    for _ in range(300):
        words = [chance.choice([b"a", b"b", b"c"]) for _ in range(chance.randrange(40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_statistics_and_verdicts(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(spark, data).collect()}
    for row in table(spark, data, "documents").collect():
        text, mine = row["text"] or "", got[row["doc_id"]]
        words, seen, repeated = SPACED.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(SPACED.search(line)) and line in seen
            seen.add(line)
        assert mine["n_words"] == len(words) and mine["word_chars"] == sum(map(len, words))
        assert mine["n_symbols"] == len(re.findall("[#*$%&|<>]", text)) and mine["n_dup_lines"] == repeated
        assert mine["base_failed"] == (len(words) < 10 or 100 * mine["n_repeat_words"] > 20 * len(words))
        assert not (mine["base_failed"] and mine["kept"])
    quality = {r["doc_id"]: r["quality"] for r in table(spark, data, "labels").collect()}
    kept = [got[i]["kept"] for i, good in quality.items() if good and not got[i]["base_failed"]]
    dropped = [not got[i]["kept"] for i, good in quality.items() if not good]
    assert sum(kept) > 0.97 * len(kept) and sum(dropped) > 0.6 * len(dropped)


def test_odd_rows_pass_through(spark):
    docs = with_odd_rows(spark, documents(spark, ["a b c " * 30, "one two three"], sources=["a", "b"]))
    benchmark = spark.createDataFrame([(1, "one two three"), (None, "twice"), (2, None)], "item_id long, text string")
    clean = decontamination.decontaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in clean.collect()) == [-1, 0, 7_000, 7_001]
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= {0, 1, 7_002}
    assert quality_rules.quality_verdicts(docs).count() == docs.count()
    assert docs.select(license_scan.license_blocks(docs)).count() == docs.count()
    nothing = docs.limit(0)
    assert decontamination.decontaminated(nothing, benchmark.limit(0)).count() == 0
    assert source_mix.mixed_documents(nothing).count() == 0
    assert quality_rules.quality_verdicts(nothing).count() == 0
    assert nothing.select(license_scan.license_blocks(nothing)).count() == 0
    assert nothing.select(word_count()).count() == 0


def test_limits_do_not_jump_with_the_size_of_a_group(spark):
    sizes = (1, 98, 99, 100, 101, 3_000)
    rows = [(size,) for size in sizes for _ in range(size)]
    values = {rule: "0.2 + rand(5) * 0.01" for rule in quality_rules.RULES}
    other = {rule: "rand(7) * 0.5" for rule in quality_rules.RULES}
    groups = spark.createDataFrame(rows, "size long")
    common = spark.range(2_000).selectExpr("'en' as lang", "'other' as source", *(f"{v} as {k}" for k, v in other.items()))
    measured = groups.selectExpr("'en' as lang", "cast(size as string) as source", *(f"{v} as {k}" for k, v in values.items()))
    found = {row.source: row for row in quality_rules.adaptive_bounds(measured.unionAll(common)).collect()}
    for rule in quality_rules.RULES:
        bounds = [found[str(size)][f"{rule}_bound"] for size in sizes]
        near = bounds[1:5]
        assert max(near) - min(near) < 0.05 * max(near)
        assert found["other"][f"{rule}_bound"] > bounds[-1]
