import random

import numpy as np
import pytest

from quarry.llm import languages, toxicity
from quarry.llm.languages import LanguageModel, identify, subwords, train
from quarry.llm.toxicity import ToxicityModel, learn, plain, score_toxicity
from quarry.tables import read_table

# All texts here are made up for the tests.
WORDS = {"en": "the house with thing that running water shall overcome", "de": "das haus schöne straße nicht würde ich gehe",
         "fr": "la maison être français où élève garçon nous sommes"}


def texts(lang, n, rng):
    return [" ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(3, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    rows = [(t, lang) for lang in WORDS for t in texts(lang, 60, rng)]
    return train([t for t, _ in rows], [lang for _, lang in rows])


def test_language_of_unseen_texts(model):
    rng = random.Random(2)
    for lang in WORDS:
        found = [model.predict(t) for t in texts(lang, 30, rng)]
        assert sum(f[0] == lang for f in found) >= 29
        assert not any(f[2] for f in found) and all(0 <= f[1] <= 1 for f in found)


def test_other_alphabets_and_texts_without_letters_are_rejected(model):
    assert model.predict("Это совсем другой язык и алфавит")[2]
    for text in (None, "", "12 345 !!"):
        assert model.predict(text) == ("und", 0.0, True)


def test_blocks_of_a_long_text_give_all_subwords(monkeypatch):
    text = "abc de " * 2000
    whole = np.concatenate([*subwords(text)])
    monkeypatch.setattr(languages, "BLOCK", 7 * 100)
    assert sorted(np.concatenate([*subwords(text)])) == sorted(whole)


def test_model_without_labels_knows_no_language():
    assert train([], []).predict("some text") == ("und", 0.0, True)
    assert isinstance(train(["123"], ["en"]), LanguageModel)


def test_identify_keeps_rows_and_columns(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "das haus nicht", "y"), (2, "das haus nicht", "y")],
                                 "doc_id long, text string, score string")
    rows = identify(docs, model).orderBy("doc.doc_id").collect()
    assert [r.language for r in rows] == ["und", "de", "de"] and rows[1].doc.score == "y"
    assert identify(docs.limit(0), model).count() == 0


def test_held_out_language_accuracy(spark, sf001):
    found = languages.document_languages(spark, sf001).where("held_out")
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.rejected for r in rows]) < 0.01


def test_folding():
    assert plain("IdІ0t") == plain("idiot") == " idiot "  # the second capital I is Cyrillic
    assert plain("c1öwn$$$!") .split() == plain("clown").split()
    assert plain(None).split() == [] and plain("5 100%").split() == ["5", "100"]


@pytest.fixture(scope="module")
def toxic():
    rng = random.Random(4)
    calm = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows = []
    for i in range(600):
        words = [rng.choice(calm) for _ in range(rng.randint(20, 300))]
        if i % 6 == 0:
            for _ in range(3 + len(words) // 50):
                words.insert(rng.randrange(len(words)), rng.choice(["nasty", "vile", "grubba" + rng.choice("xyz")]))
        elif i % 6 == 1:
            words[5:5] = ["nasty", "weather"]
        rows.append((" ".join(words), int(i % 6 == 0)))
    return learn([t for t, _ in rows], [y for _, y in rows])


def test_lexicon_has_words_stems_and_exceptions(toxic):
    assert any(e.startswith(" gru") for e in toxic.entries) and " viie " in toxic.entries
    assert " nasty weather " in toxic.exceptions
    calm = "waa wbb wcc wdd " * 10
    assert toxic.score(calm + "v1le grubbaz n@sty") > 0.3
    assert toxic.score(calm + "nasty weather") < 0.3
    assert toxic.score(calm * 500 + "vile") < toxic.score(calm + "vile")


def test_signs_at_the_end_of_a_word_may_be_letters():
    """Made-up spellings of insults."""
    model = ToxicityModel({plain(w): 2.0 for w in ("idiot", "hate", "ass")})
    assert all(model.density(w) == 2.0 for w in ("idio7", "hat3", "a55", "A$$", "idiot!", "hate"))
    assert all(model.density(w) == 0 for w in ("$$$", "455", "covid 19", "has 5", "hat", "a"))


def test_scores_of_odd_rows(spark, toxic):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "vile " * 40_000, 0), (3, "vile " * 40_000, 0)],
                                 "doc_id long, text string, score int")
    rows = score_toxicity(docs, toxic).orderBy("doc.doc_id").collect()
    assert rows[0].score == rows[1].score < 0.3 < rows[2].score == rows[3].score <= 1
    assert score_toxicity(docs.limit(0), toxic).count() == 0
    assert learn([], []).score("vile") == ToxicityModel().score(None) < 0.3


def test_held_out_toxicity(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    found = toxicity.document_toxicity(spark, tables).where("held_out")
    rows = found.join(read_table(spark, tables, "labels"), "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.9
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.01
