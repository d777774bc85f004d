"""Classifiers, personal data and source mixing. All insults, addresses and numbers here are made up for the tests."""

import random

import numpy as np
import pytest

from barwise.llm import mixing, personal_data, quality, toxicity
from barwise.llm.labelled import held_out

DOCS = "doc_id long, text string, source string, score string"
LABELS = "doc_id long, quality int, toxic int"


def sentence(n):
    return " ".join("".join(random.choices(["ta", "ko", "mi", "re", "su", "lan"], k=random.randint(1, 4))) for _ in range(n)) + "."


def labelled_documents(spark, n=900):
    random.seed(7)
    docs, labels = [], []
    for i in range(n):
        text, poor, toxic = sentence(random.randint(5, 120)), i % 5 == 0, i % 4 == 0
        if toxic:
            words = text.split()
            words.insert(len(words) // 2, random.choice(["grumblefuss", "nitwottle"]))
            text = " ".join(words)
        if poor:
            text = [text.upper() + "!!", " | ".join(text.split()), " ".join(w for w in text.split() for _ in range(5))][i % 3]
        docs.append((i, text, "s", "x"))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(5000, None, None, "x"), (5001, "", "s", "x"), (None, "word", "s", "x"), (0, docs[0][1], "s", "x")]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def held_out_accuracy(scored, labels, label, cut):
    rows = scored.join(labels, "doc_id").where("held_out").select(label, "score").toPandas()
    return ((rows["score"] >= cut) == (rows[label] == 1)).mean()


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled_documents(spark)
    ranking = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score("text", ranking).alias("score"))
    assert held_out_accuracy(scored, labels, "quality", 0.5) > 0.95
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 600 < kept.count() < 800
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_quality_is_learnt_from_all_pairs(spark):
    x = np.random.default_rng(2).random((300, len(quality.FEATURES)))
    good = x[:, 0] + x[:, 1] / 2 + np.random.default_rng(3).normal(0, 0.3, 300) < 0.9
    differences = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        doubt = 1 / (1 + np.exp(differences @ weights))
        bend = (differences * (doubt * (1 - doubt))[:, None]).T @ differences / len(doubt) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(bend, differences.T @ doubt / len(doubt) - 1e-3 * weights)
    texts = spark.createDataFrame([(row.tolist(), int(label)) for row, label in zip(x, good)], "x array<double>, label int")
    ranking = quality.fit_ranking(texts)
    assert ranking.weights == pytest.approx(weights, abs=2e-3)
    assert (x @ ranking.weights <= ranking.threshold).sum() == (~good).sum()


def test_toxicity_on_held_out_documents_and_disguised_words(spark):
    docs, labels = labelled_documents(spark)
    model = toxicity.letter_model(docs)
    markers = toxicity.learn_markers(docs, labels, model)
    score = toxicity.toxicity_score(spark, docs["text"], model, markers)
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    assert scored.where("score is null").count() == 0
    assert held_out_accuracy(scored, labels, "toxic", 0.7) > 0.95
    hidden = spark.createDataFrame([(f"ta ko {word} mi",) for word in (
        "gr4mblef4ss", "GRUMBLEFUSS!", "n1tw0ttle", "grrrrumblefusss", "n.i.t.w.o.t.t.l.e", "n i t w o t t l e")], "text string")
    found = hidden.select(toxicity.toxicity_score(spark, hidden["text"], model, markers).alias("s")).toPandas()["s"]
    assert (found >= 0.7).sum() >= 5
    assert toxicity.learn_markers(docs, labels.limit(0), model) == {}


def test_doubled_letters_signs_alone_and_spaced_words_are_seen_through(spark):
    # Disguised insults made up for the test.
    docs, labels = labelled_documents(spark)
    model = toxicity.letter_model(docs)
    markers = toxicity.learn_markers(docs, labels, model)
    texts = ["ta nittwottle mi", "ta nniittwwoottllee mi", "ta a n i t w o t t l e mi", "ta n i t w o t t l e y mi"]
    plain = ["ta ko mi", "ta 1200 a b c d e mi", "sulann koo"]
    rows = spark.createDataFrame([(text,) for text in texts + plain], "text string")
    scores = rows.select(toxicity.toxicity_score(spark, rows["text"], model, markers).alias("s")).toPandas()["s"]
    assert (scores >= 0.7).tolist() == [True] * 4 + [False] * 3
    table = toxicity.letter_model(spark.createDataFrame([("zeta loiter " * 50,)], "text string")).tolist()
    assert toxicity.word_marks("2374", table) == ("~zeta.",)


def test_rare_sure_marker_is_learned_from_many_labels(spark):
    # Made up for the test: one insult in most toxic texts and another, rare one in under a hundredth of them.
    random.seed(5)
    docs, labels = [], []
    for i in range(9_000):
        toxic = i % 2
        insult = ("nitwottle" if i % 301 < 2 else "grumblefuss") if toxic else "ko"
        docs.append((i, f"{sentence(12)} {insult} {sentence(3)}", "s", "x"))
        labels.append((i, 1, toxic))
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    markers = toxicity.learn_markers(docs, labels, toxicity.letter_model(docs))
    assert any(mark.startswith("nitw") for mark in markers) and any(mark.startswith("grum") for mark in markers)
    assert all(mark.strip("~")[:3] in ("nit", "gru") for mark in markers)
    assert toxicity.fewest_texts(10_000, 10_000, 0.12) == toxicity.fewest_texts(1_000, 1_000, 0.12) == 17


def test_restored_words_follow_the_letter_model(spark):
    model = toxicity.letter_model(spark.createDataFrame([("nitwottle grumble " * 50,)], "text string")).tolist()
    assert toxicity.restore("n1tw0ttle", model) == "nitwottle"
    assert toxicity.restore("gruuuumble", model) == "grumble"
    assert toxicity.restore("g-r-u-m-b-l-e", model) == "grumble"


def test_pattern_spans():
    text = "a@b.c_d@e.f x 1.2.3.4 300.1.1.1 4539 1488 0343 6467 4539148803436468 +1 (555) 123-4567 +12 mail@ @x.y"
    found = [(personal_data.KINDS[kind], text[a:b]) for kind, a, b in personal_data.pattern_spans(text)[0]]
    assert found == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 123-4567")]
    card = "pay 4539 1488 0343 6467, now"
    assert personal_data.pattern_spans(card)[0] == [(2, 4, 23)]


def test_random_field_recovers_numbers_that_run_together(spark):
    random.seed(3)
    cards = ["4539148803436467", "4556737586899855", "4916338506082832", "4024007198964305"]
    rows = []
    for i in range(240):
        fact = [random.choice(cards), f"+1 ({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}",
                ".".join(str(random.randint(1, 255)) for _ in range(4)), f"{random.choice('abc')}x.{i}@mail.example"][i % 4]
        rows.append((i, f"{sentence(5)} {fact} {sentence(5)}", "s", "x"))
    joined = "ta +1 (555) 123-4567 4539148803436467 ko"
    docs = spark.createDataFrame(rows + [(900, joined, "s", "x"), (901, None, "s", "x"), (902, "", "s", "x"),
                                         (903, "version 2.0 of 1999 " * 9_000, "s", "x")], DOCS)
    got = {row.doc_id: row for row in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert len(got) == 244
    assert personal_data.pattern_spans(joined)[0] == []
    assert got[900].spans == "card:21:37,phone:3:20" and (got[900].n_card, got[900].n_phone) == (1, 1)
    assert got[901].spans == got[902].spans == got[903].spans == ""
    assert all(sum(got[i][f"n_{kind}"] for kind in personal_data.KINDS) == 1 for i in range(240))
    assert personal_data.train(docs.limit(0)) is None
    assert personal_data.find_personal_data(docs.limit(0), None).count() == 0


def test_document_counts_are_those_of_the_patterns(spark, tmp_path):
    # Made-up numbers: the random field adds a phone and a card number that run together.
    random.seed(3)
    rows = [(i, f"{sentence(5)} {['4539148803436467', f'+1 (555) 123-{1000 + i}'][i % 2]} {sentence(5)}", "s", "x") for i in range(240)]
    rows.append((900, "ta +1 (555) 123-4567 4539148803436467 ko", "s", "x"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert got[900].spans == "card:21:37,phone:3:20" and (got[900].n_card, got[900].n_phone) == (0, 0)
    assert (got[0].n_card, got[0].n_phone, got[1].n_card, got[1].n_phone) == (1, 0, 0, 1)


def filled_targets(sizes, weights, most):
    """Shares by weight, capped one source after another."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[name] for name in full)
        share = {name: most * sizes[name] if name in full else
                 rest * weight[name] / sum(weight[n] for n in names if n not in full) for name in names}
        over = {name for name in names if share[name] > most * sizes[name] + 1e-9}
        if not over:
            return share
        full |= over


def test_sources_reach_their_targets(spark):
    random.seed(11)
    sizes = {"a": 40, "b": 400, "c": 900, "d": 30, None: 120, "é": 5}
    docs = [(i, sentence(random.randint(1, 40)), source, "x") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs += [(9000, None, "a", "x"), (9001, "", "z", "x"), (None, "one two", "b", "x")]
    table = spark.createDataFrame(docs, DOCS)
    got = mixing.mix(table).toPandas()
    assert len(got) == len(docs) and (got["taken"] <= 3 * got["size"]).all()
    got["source"] = [s if isinstance(s, str) else "(none)" for s in got["source"]]
    by_source = got.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    words = {None if name == "(none)" else name: int(n) for name, n in by_source["size"].items()}
    for name, target in filled_targets(words, mixing.WEIGHTS, 3).items():
        row = by_source.loc[name or "(none)"]
        assert row["target"] == pytest.approx(target)
        assert abs(row["taken"] - target) <= 2 * 41
    assert got["taken"].sum() <= got["size"].sum()
    again = mixing.mix(table.repartition(5)).toPandas()
    assert again.groupby("doc_id")["taken"].sum().equals(got.groupby("doc_id")["taken"].sum())
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() == got["copies"].sum()
    assert mixing.mix(table.limit(0)).count() == 0


def test_running_total_over_many_partitions(spark):
    rows = spark.range(2000).selectExpr("id", "(id * 7919) % 2000 as place", "id % 5 as n")
    got = mixing.running_total(rows, ["place"], "n", "total").orderBy("place").toPandas()
    assert (got["total"].to_numpy() == np.cumsum(got["n"].to_numpy())).all()


def test_frequent_toxic_words_are_all_kept_though_they_occur_together():
    # Word marks made up for the test: two insults side by side, a stem of one of them, a rare insult and a bystander.
    texts = [{"fool.", "foo", "clot."}] * 9 + [{"fool.", "foo"}, {"clot."}] + [{"dolt."}] * 3 + [{"fool.", "foo", "near."}] * 3
    chances = {"fool.": 0.99, "clot.": 0.985, "foo": 0.985, "dolt.": 0.9, "near.": 0.9}
    assert toxicity.explaining_marks(texts, chances, 3) == {"fool.": 0.99, "clot.": 0.985, "dolt.": 0.9}
    assert toxicity.explaining_marks([], chances, 3) == {} == toxicity.explaining_marks([set()], chances, 3)


def test_labels_are_the_best_of_all_paths(monkeypatch):
    from itertools import product

    random.seed(4)
    words = ["call", "+49", "030", "1.2.3.4", "me", "at", "a@b", "77"]
    passages = [random.choices(words, k=random.randint(1, 5)) for _ in range(40)]
    known = [[random.choice([0, 0, 1, 2, 4]) for _ in passage] for passage in passages]
    model = personal_data.WordLabeller.train(passages, known, 20)

    def score(passage, labels):
        places = [[model.features.get(name, 0) for name in names] for names in personal_data.word_features(passage)]
        return (sum(model.emission[at, label].sum() for at, label in zip(places, labels))
                + sum(model.transition[a, b] for a, b in zip(labels, labels[1:])))

    for batch in (1 << 14, 3):
        monkeypatch.setattr(personal_data, "BATCH_WORDS", batch)
        for passage, labels in zip(passages, model.label(passages)):
            best = max(score(passage, path) for path in product(range(5), repeat=len(passage)))
            assert score(passage, labels) == pytest.approx(best)
    assert model.label([[], ["77"]])[0] == []


def test_very_long_words_and_passages_are_read_in_pieces():
    model = np.log(np.random.default_rng(1).dirichlet(np.ones(28), (28, 28))).tolist()
    reading = toxicity.restore("n1tw0ttle" * 40_000, model)
    assert 9 * 40_000 >= len(reading) > 7 * 40_000
    labeller = personal_data.WordLabeller.train([["call", "77"]], [[0, 4]], 5)
    assert list(map(len, labeller.label([["77"] * 50_000, ["call"]]))) == [50_000, 1]
