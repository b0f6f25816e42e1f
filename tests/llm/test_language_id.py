"""Language identification: held-out accuracy, trigram windows, odd rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.llm import language_id, words


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    learn = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = language_id.train(docs.where(learn))
    got = language_id.identify(docs.where(~learn), model).select("lang", "lang_pred", "score").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_windows_do_not_change_the_trigrams(monkeypatch):
    texts = ["The cat, the DOG!", "", "é", "12 .", "a--b  c", "x" * 50]
    def all_slots():
        parts = list(language_id.trigram_slots(texts))
        return np.concatenate([np.stack(p) for p in parts], axis=1).tolist()
    whole = all_slots()
    for window in (3, 7, 16):
        monkeypatch.setattr(language_id, "WINDOW", window)
        assert all_slots() == whole
    assert {1, 3} & set(whole[1]) == set()
    assert words.WINDOW == 1 << 20


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1.0), (2, "le chat et le chien", "fr", 1.0), (3, None, "fr", 1.0),
            (4, "the the", None, 1.0), (5, "12 !", "en", 1.0), (6, "the cat " * 200_000, "en", 1.0), (6, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.train(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert sorted(got) == [(1, "en"), (2, "fr"), (3, "und"), (4, "en"), (5, "und"), (6, "en"), (6, "und")]
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6]
    assert [r.doc_id for r in language_id.keep_identified(docs, model, languages=["fr"]).collect()] == [2]
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_texts_in_other_languages_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train(docs)
    other = ["Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
             "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
             "qzxv kjwq pfgh zzxq wvbn mqpl xkcd jhgf trwq plmk vbxz qqwj kkzx"]  # the last is made up of random letters
    known = ["la", "The", "Pfff", "All human beings are born free and equal in dignity and rights.",
             "We hold these truths to be self-evident, that all men are created equal.",
             "Yesterday I bought two tickets for the concert but my friend got sick so we stayed home and watched a movie",
             "To install the package, run the setup script and check that your variables point to the right directory.",
             "Alle Menschen sind frei und gleich an Würde und Rechten geboren.",
             "Gestern habe ich zwei Karten für das Konzert gekauft, aber mein Freund wurde krank, also blieben wir zu Hause",
             "Tous les êtres humains naissent libres et égaux en dignité et en droits.",
             "Hier, j'ai acheté deux billets pour le concert, mais mon ami est tombé malade et nous sommes restés à la maison",
             "Todos los seres humanos nacen libres e iguales en dignidad y derechos.",
             "Ayer compré dos entradas para el concierto, pero mi amigo se enfermó y nos quedamos en casa viendo una película"]
    for repeat in (1, 50):
        known = [t for t in known if repeat == 1 or t != "Pfff"]  # one word is too little to tell, fifty are not
        rows = spark.createDataFrame(list(enumerate(" ".join([t] * repeat) for t in other + known)), "doc_id long, text string")
        kept = {r.doc_id for r in language_id.keep_identified(rows, model).collect()}
        assert kept == set(range(len(other), len(other + known)))
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    assert language_id.keep_identified(docs, model).count() == lettered.count()


def test_scores_equal_a_plain_computation(spark):
    learnt = [("the cat sat on the mat", "en"), ("le chat est sur le tapis", "fr"), ("die Katze", "de")]
    texts = ["the chat", "Le mat est die"]
    trigrams = lambda t: [w[i:i + 3] for w in [f" {t.lower()} "] for i in range(len(w) - 2) if w[i + 1] != " "]
    counts = {lang: Counter(trigrams(t)) for t, lang in learnt}
    got = language_id.identify(spark.createDataFrame([(t,) for t in texts], "text string"),
                               language_id.train(spark.createDataFrame(learnt, "text string, lang string"))).collect()
    for t, r in zip(texts, got):
        logs = {k: sum(math.log((c[g] + 0.5) / (c.total() + 0.5 * language_id.SLOTS)) for g in trigrams(t)) for k, c in counts.items()}
        best = max(logs, key=logs.get)
        fit = sum(math.log(0.5 + 0.5 * 26**3 * counts[best][g] / counts[best].total()) for g in trigrams(t))
        assert r.lang_pred == best and r.score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-4)
        assert r.fit == pytest.approx(fit, rel=1e-4)


def test_copies_of_a_text_count_once(spark):
    rows = [(f"word{chr(97 + i % 26)} number {chr(97 + i // 26)}", "en") for i in range(300)] + [("le chat", "fr")]
    once = spark.createDataFrame(rows, "text string, lang string")
    copied = spark.createDataFrame(rows + rows[:3] * 500, "text string, lang string")
    for limit in (100, 20_000):
        a, b = (language_id.train(d, rows_per_language=limit) for d in (once, copied))
        assert np.array_equal(a.weights, b.weights)
