import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickpulse.llm.phrases import _added_up, _counter, collocations, tile_counts
from tests.llm.frames import documents, with_odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_dense_and_sparse_tiles_give_the_same_counts():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 400_000), 9_000) - 1 for _ in range(2))
    codes, counts = tile_counts(left, right, 9_000)
    want = np.unique(left * 9_000 + right, return_counts=True)
    assert (codes == want[0]).all() and (counts == want[1]).all()


def test_rare_phrases_travel_packed_and_add_up():
    texts = pa.record_batch([["en"] * 2, [" ".join(map(str, range(5_000))), "1 2 1 2"]], ["lang", "text"])
    passed_on = pa.Table.from_batches(_counter(2, np.full(1 << 20, 2 ** 64 - 1, np.uint64), 4_000, 4)(iter([texts])))
    assert passed_on.num_rows <= 12
    found = [_added_up(2, least)((pa.scalar("en"),), passed_on)["a"].to_pylist() for least in (1, 2)]
    assert sum(found[0]) == 4_999 + 3 and found[1] == [3]


def expected(rows, least, longest, reported):
    """The rule, word for word, over all phrases held in memory."""
    found, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            found.update((lang or "und", words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in found.items() if a >= least and len(key[1]) > 1}
    kept = defaultdict(list)
    for (lang, words), a in candidates.items():
        around = (b for (other, longer), b in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if not any(100 * b >= 50 * a for b in around):
            cuts = ((found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words)))
            score, _, l, r = min((10 ** 6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            kept[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, rows in kept.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:reported], 1)]


@pytest.mark.parametrize("longest, held_words, reported", [(3, 50, 2_000), (3, 2_000_000, 20), (4, 1_000, 2_000)])
def test_equals_a_plain_count(spark, longest, held_words, reported):
    rng = random.Random(longest)
    vocabulary = ["of", "The", "new", "york", "ÄB", "東京", "a b", "x\x1cy", "\x00", "long" * 30, *map(str, range(30))]

    def text():
        signs = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", " - "]
        return "".join(rng.choice(vocabulary[:rng.choice((4, 40))]) + rng.choice(signs) for _ in range(rng.choice((0, 3, 60, 900))))

    texts = [text() for _ in range(60)] + ["new york new york " * 40, "a a a a a " * 9, "only once"]
    langs = [rng.choice(("en", "en", "fr", None, "und")) for _ in texts]
    docs = with_odd_rows(spark, documents(spark, texts, langs=langs)).drop("score").selectExpr("*", "'extra' as n", "1 as a")
    got = collocations(docs, 10, longest, reported, held_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = expected([(row.lang, row.text) for row in docs.collect()], 10, longest, reported)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 40


def test_one_very_long_text_and_an_empty_table(spark):
    docs = documents(spark, ["to be or not " * 400_000])
    best = collocations(docs).orderBy("rank").first()
    assert (best.a, best.n) == (400_000, 1_600_000) and best.score == 1_000_000
    assert collocations(docs.limit(0)).count() == 0
