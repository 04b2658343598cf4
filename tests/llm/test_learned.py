"""Learned models by their accuracy on texts they did not see. All texts are made up for the tests."""

import random
import zlib

import numpy as np

from reelstats.llm import language, quality

SYLLABLES = {"en": ["the", "ing", "tion", "er", "and", "sh"], "de": ["ein", "sch", "ung", "lich", "ä", "pf"],
             "es": ["ción", "ez", "los", "ñ", "que", "ar"]}
ODD = [(None, None, None), (9001, None, "en"), (9002, "", "en"), (9003, "12 34 !?", "de"), (9004, "w" * 200_000, None),
       (9005, "the shing", None), (9005, "the shing", None)]


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def unseen(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_language_of_unseen_texts(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, words(rng, lang, rng.randint(5, 60)), lang) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = language.document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + len(ODD)
    truth = {i: lang for i, _, lang in rows}
    test = [r for r in got if r.held_out and r.doc_id in truth]
    assert all(r.held_out == unseen(r.doc_id) for r in got)
    assert sum(truth[r.doc_id] == r.lang_pred for r in test) >= 0.97 * len(test)
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got if r.doc_id in (None, 9001, 9002, 9003)] == ["und"] * 4


def test_language_without_examples(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.fit(docs) is None and language.fit(docs.limit(0)) is None
    assert docs.select(language.language(docs.text, None).alias("x")).first().x.lang == "und"


def test_quality_of_unseen_texts(spark, tmp_path):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        text, bad = words(rng, "en", rng.randint(40, 400)), rng.random() < 0.3
        if bad:  # one shouted passage within an ordinary text
            text = f"{text} {words(rng, 'en', 150).upper()} {text}"
        rows.append((i, text, "x"))
        labels.append((i, int(not bad)))
    labels += [(None, 1), (9001, None), (3, labels[3][1])]
    spark.createDataFrame(rows + ODD, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + len(ODD)
    truth = dict(labels)
    test = [r for r in got if unseen(r.doc_id) and r.doc_id < 500]
    assert sum(truth[r.doc_id] == r.predicted for r in test) >= 0.95 * len(test)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)


def test_quality_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.acceptable(docs, labels).count() == 2
    assert quality.acceptable(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_gradient_matches_differences():
    rng = np.random.default_rng(3)
    texts = [rng.normal(size=(n, quality.FEATURES)) for n in (1, 4, 7)]
    label, start, passages = np.array([0.0, 1.0, 1.0]), np.array([0, 1, 5]), np.concatenate(texts)
    model = quality.train(texts, label, steps=3)

    def loss():
        score = model.forward(passages, start)["score"]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, slope in model.gradient(passages, start, label, 0.0).items():
        weight = model.weights[name].reshape(-1)
        for at in rng.integers(0, len(weight), 3):
            kept = weight[at]
            weight[at] = kept + 1e-5
            high = loss()
            weight[at] = kept - 1e-5
            assert abs((high - loss()) / 2e-5 - slope.reshape(-1)[at]) < 1e-6
            weight[at] = kept
