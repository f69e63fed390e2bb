import numpy as np
import pytest
from pyspark.sql import functions as F

from aeriform.llm import langid, quality, toxicity

#: Made-up syllables; each language of the tests has its own.
SYLLABLES = {"xa": ["tan", "ro", "mel", "ki", "su"], "yb": ["schu", "grö", "pfe", "zwi", "ach"]}


def prose(rng, language, words):
    word = lambda: "".join(rng.choice(SYLLABLES[language], rng.integers(1, 4)))
    return " ".join(word() + (". " if rng.random() < 0.1 else "") for _ in range(words)).capitalize()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(2, 4, 256), (2, 4, 2), (2, 3, 2), (3, 1)]
    weights = [rng.normal(0, 0.5, s).astype(np.float32) for s in shapes]
    windows, labels = rng.integers(97, 101, (5, langid.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 0, 1])

    def loss():
        model = langid.ByteTagger(["a", "b", "c"], *weights)
        p = langid.position_probabilities(model, langid.read_states(model, windows))
        return -np.log(p[:, labels, np.arange(5)].astype(np.float64)).mean()

    for w, g in zip(weights, langid.gradients(langid.ByteTagger(["a", "b", "c"], *weights), windows, labels), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 0.01
        up = loss()
        w[at] -= 0.02
        down = loss()
        w[at] += 0.01
        assert (up - down) / 0.02 == pytest.approx(g[at], rel=0.05, abs=1e-4)


def test_languages_of_unseen_texts(spark, docs):
    rng = np.random.default_rng(1)
    rows = [(i, prose(rng, lang, int(rng.integers(2, 200))), lang) for i in range(60) for lang in SYLLABLES]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(table.where("doc_id < 40"))
    found = table.where("doc_id >= 40").select("lang", langid.language_of(model, F.col("text")).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found]) >= 0.95
    odd = {r["doc_id"]: r["p"] for r in docs.select("doc_id", F.coalesce(langid.language_of(model, F.col("text"))["lang"], F.lit("und")).alias("p")).collect()}
    assert {odd[k] for k in (3, 9, 20)} == {"und"} and odd[7] in SYLLABLES
    assert langid.train(docs.limit(0)) is None


def test_a_text_is_labelled_the_same_in_any_company():
    rng = np.random.default_rng(2)
    texts = [prose(rng, lang, 60) for lang in SYLLABLES for _ in range(8)]
    model = langid.fit(texts, [lang for lang in SYLLABLES for _ in range(8)], steps=20)
    long = " ".join(texts * 30)
    together = list(langid.label_texts(model, iter([texts[0], "", long, texts[1]])))
    for text, found in zip([texts[0], "", long, texts[1]], together, strict=True):
        assert np.allclose(next(langid.label_texts(model, iter([text]))), found, atol=1e-5)
    assert len(together) == 4


def test_quality_tells_prose_from_symbols(spark, docs):
    rng = np.random.default_rng(3)
    good = [(i, prose(rng, "xa", int(rng.integers(20, 300))), 1) for i in range(80)]
    bad = [(100 + i, " | ".join(prose(rng, "xa", 2) for _ in range(rng.integers(10, 90))) + "!!", 0) for i in range(40)]
    measured = spark.createDataFrame(good + bad, "doc_id long, text string, label int").withColumn("statistics", quality.statistics("text"))
    model = quality.fit(measured.where("doc_id % 4 != 0"))
    found = measured.where("doc_id % 4 = 0").select("label", quality.quality_of(model, F.col("statistics")).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in found]) >= 0.95
    scores = docs.select(quality.quality_of(model, quality.statistics("text")).alias("score")).collect()
    assert len(scores) == 8 and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.fit(measured.limit(0)) is None


def test_toxicity_finds_stretched_and_split_insults(spark, docs):
    # "blorgface" and "zanuk" are made-up insults.
    rng = np.random.default_rng(4)
    clean = [prose(rng, "xa", int(rng.integers(20, 200))) for _ in range(120)]
    toxic = [f"{prose(rng, 'xa', 30)} you {rng.choice(['blorgface', 'zanuk'])} {prose(rng, 'xa', 30)}" for _ in range(60)]
    machine = toxicity.fit(toxic[:40], clean[:80])
    assert (machine.probabilities(clean[80:]) < 0.5).mean() >= 0.97
    assert (machine.probabilities(toxic[40:]) >= 0.5).all()
    assert (machine.probabilities([f"{clean[90]} {w} {clean[91]}" for w in ("blorrgface", "blo-rgface", "zannuk")]) >= 0.5).all()
    scores = docs.select(toxicity.toxicity_of(machine, F.col("text")).alias("score")).collect()
    assert len(scores) == 8 and all(0 <= r["score"] < 0.5 for r in scores)
    assert toxicity.fit([], clean) is None


def test_toxicity_sample_holds_whole_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "bad text", "x"), (2, "good text", "x"), (3, None, "x"), (4, "unlabelled", "x")], "doc_id long, text string, label string")
    marks = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (9, 0)], "doc_id long, label int")
    assert toxicity.training_sample(docs, marks) == (["bad text"], ["good text"])
    assert toxicity.training_sample(docs, marks.where("false")) == ([], [])


def test_words_shared_by_chance_or_by_copies_are_not_typical():
    # Made-up texts: every one holds a name of its own, two toxic ones share a rare word, and one is copied four times.
    text = lambda k, extra: f"{extra} name{chr(97 + k % 26)}{chr(97 + k // 26)}"
    toxic = [text(k, "blockhead" if k % 2 else "nitwit") + (" chanceword" if k < 2 else "") for k in range(40)]
    toxic += ["copied letters stay beside others always blockhead"] * 12
    clean = [text(k + 50, "pleasant") for k in range(200)]
    assert set(toxicity.typical_words(toxic, clean, 80)[0]) == {"blockhead", "nitwit"}
