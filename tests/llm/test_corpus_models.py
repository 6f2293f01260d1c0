import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.frames import documents, with_odd_rows
from tickpulse.llm import language, quality_model, toxicity
from tickpulse.llm.texts import table


def share_right(predictions, spark, data, answer, label, **where):
    """Share of held-out rows whose prediction equals the label."""
    labels = table(spark, data, label)
    rows = predictions.where("held_out").join(labels, "doc_id").where(F.col(answer[1]).isNotNull())
    return rows.agg(F.avg((F.col(answer[0]) == F.col(answer[1])).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = quality_model.quality_scores(spark, data)
    assert share_right(scored, spark, data, ("predicted", "quality"), "labels") > 0.97
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = toxicity.toxicity_scores(spark, data)
    assert share_right(scored, spark, data, ("predicted", "toxic"), "labels") > 0.95
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_language_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    found = language.language_predictions(spark, data)
    assert share_right(found, spark, data, ("lang_pred", "lang"), "documents") > 0.98


def test_language_samples_come_from_anywhere_in_a_text(spark):
    opening = "same opening " * 10
    docs = documents(spark, [opening + f"own{chr(97 + i)} " * 300 for i in range(20)])
    sample = language.language_samples(docs, characters=len(opening))["en"].split()
    assert sample.count(b"opening") < 50 and len({word for word in sample if word.startswith(b"own")}) > 15


def test_language_samples_count_copies_once(spark):
    docs = documents(spark, ["copied"] * 50 + [f"text{i}" for i in range(9)])
    assert sorted(language.language_samples(docs, documents=10)["en"].split()) == sorted(
        [b"copied", *(b"text%d" % i for i in range(9))])


def test_texts_of_all_lengths_are_measured_alike():
    # Made-up samples.
    classifier = language.CompressionClassifier({"en": b"the cat sat on the mat " * 9, "de": b"die katze sass auf der matte " * 9})
    text = b"the old cat and the grey mouse sat on a mat near the door " * 6
    sizes = [classifier.sizes(text[:length])["en"] for length in range(50, 340)]
    assert max(abs(after - before) for before, after in zip(sizes, sizes[1:])) <= 6


def test_every_toxic_word_is_known(spark):
    # Made-up words in ever new orders, so that each has many neighbours.
    rng = np.random.default_rng(3)
    rows = [(" ".join(f"{kind}{i}" for i in rng.permutation(1_200)), label)
            for label, kind in enumerate(("plain", "toxic")) for _ in range(20)]
    assert sorted(toxicity.toxic_words(spark.createDataFrame(rows, "text string, label int"))) == sorted(
        f"toxic{i}" for i in range(1_200))


def test_marginals_match_all_labelings():
    field = toxicity.ToxicityField(["bad", "worse"])
    field.weights, field.moves = np.array([-2.0, 1.5, 3.0]), np.array([[0.3, -1.0], [-0.5, 0.8]])
    numbers = [0, 1, 0, 0, 2, 1, 0]
    chance, total = np.zeros(len(numbers)), 0.0
    for states in itertools.product((0, 1), repeat=len(numbers)):
        path = (0, *states, 0)
        weight = np.exp(sum(field.moves[a, b] for a, b in zip(path, path[1:])) +
                        sum(field.weights[n] for n, s in zip(numbers, states) if s))
        total += weight
        chance += weight * np.array(states)
    got = dict(field.marginals(numbers))
    assert got == pytest.approx({i: chance[i] / total for i, n in enumerate(numbers) if n})


def test_pair_term_matches_all_pairs():
    machine = quality_model.FactorisationMachine(20, 4)
    machine.factors = np.random.default_rng(0).normal(size=(20, 4))
    machine.weights, machine.bias = np.linspace(-1, 1, 20), 0.2
    index, value = np.array([1, 5, 9, 17]), np.array([1.0, 0.5, 2.0, 0.1])
    pairs = sum(machine.factors[i] @ machine.factors[j] * x * y
                for (i, x), (j, y) in itertools.combinations(zip(index, value), 2))
    logit = machine.bias + machine.weights[index] @ value + pairs
    assert machine.score(index, value) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_toxic_words_get_offsets():
    field = toxicity.ToxicityField(["rotten"])
    field.weights = np.array([-6.0, 6.0])
    score, spans = field.judge("Ähm, you ROTTEN (rotten) apple".encode())
    assert score > 0.9 and spans == [(9, 15), (17, 23)]


def test_models_take_odd_rows(spark):
    # Made-up labels and texts.
    texts = [f"fine plain words number {i} about nothing at all" for i in range(30)]
    texts += [f"you {i} rotten {i + 1} fool !!! ### ***" for i in range(30)]
    docs = with_odd_rows(spark, documents(spark, texts, langs=["en"] * 30 + [None] * 30))
    labels = spark.createDataFrame([(i, int(i < 30), int(i >= 30)) for i in range(60)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    kept = quality_model.well_formed(docs, labels)
    assert kept.columns == docs.columns and {*range(30)} <= {r["doc_id"] for r in kept.collect()}
    field = toxicity.fit_toxicity(docs, labels)
    assert docs.select(toxicity.toxicity(field).alias("t")).where("t.score is null").count() == 0
    samples = language.language_samples(docs)
    got = {r[0]: r[1] for r in docs.select("doc_id", language.language_of(samples)["lang"]).collect()}
    assert got[0] == "en" and got[None] == got[7_000] == got[7_001] == "und"
    for nothing in (docs.limit(0), docs):
        empty = labels.limit(0)
        assert nothing.select(quality_model.quality_score(quality_model.fit_quality(nothing, empty))).count() == nothing.count()
        assert nothing.select(toxicity.toxicity(toxicity.fit_toxicity(nothing, empty))).count() == nothing.count()
    assert language.language_samples(docs.limit(0)) == {}
