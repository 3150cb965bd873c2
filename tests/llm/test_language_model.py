import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_model
from quarry.llm.language_model import document_scores, exchange, score_texts
from quarry.tables import read_table


def likelihood(bigrams, of, k):
    member = np.eye(k)[of]
    f = lambda x: (x * np.log(np.maximum(x, 1e-12))).sum()
    pairs = member.T @ bigrams @ member
    return f(pairs) - f(member.T @ (bigrams.sum(axis=0) + bigrams.sum(axis=1)))


def test_exchange_finds_planted_classes_and_no_single_move_helps():
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 3, 45)
    follows = np.array([[1, 8, 1], [1, 1, 8], [8, 1, 1]])
    bigrams = rng.poisson(3 * follows[truth][:, truth]).astype(float)
    of = exchange(bigrams, 3)
    assert len({(a, b) for a, b in zip(truth, of)}) == 3
    best = likelihood(bigrams, of, 3)
    for w in range(0, 45, 5):
        for c in range(3):
            other = of.copy()
            other[w] = c
            assert likelihood(bigrams, other, 3) <= best + 1e-6


def plain_base(docs):
    split = lambda t: (t or "").translate({c: c + 32 for c in range(65, 91)}).encode().split() + [b"\n"]
    train = Counter(w for i, t in docs if zlib.crc32(str(i).encode()) % 10 for w in split(t))
    total, distinct = train.total(), len(train)
    return {i: (len(split(t)), sum(w in train for w in split(t)), total,
                sum(math.log10((train[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in split(t))) for i, t in docs}


def test_query_against_plain_counts(spark, sf001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    expected, rows = plain_base(docs), document_scores(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, known, total, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and abs(r.base_score - base) < 1e-6 * n
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_different_texts_do_not_exceed_one(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(rng.choice("abcdefgh") for _ in range(9))) for i in range(40)], "doc_id long, text string")
    starts = spark.createDataFrame([(i, w) for i, w in enumerate([*"abcdefgh", "unseen", ""])], "doc_id long, text string")
    both = docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text").union(starts)
    found = {r.doc_id: r for r in score_texts(both, F.col("doc_id") >= 1000, classes=3, frequent=5).collect()}
    # All texts of no or one word together are less likely than all texts.
    assert 0 < sum(10 ** found[i].score for i in range(10)) < 1 and all(r.score < 0 for r in found.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A a\x0bb"), (3, "A a\x0bb"), (4, "z " * 100_000), (None, "é x")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [3, 1, 1, 4, 4, 100_001] and all(math.isfinite(r.score) for r in rows)
    none = docs.limit(0)
    assert score_texts(none, F.lit(True)).count() == 0


def test_a_small_language_without_frequent_words_gets_classes(spark):
    """Articles and nouns alternate in both made-up languages; the most frequent words are all of the first."""
    rng = random.Random(5)
    texts = [" ".join(f"{kind}{rng.randrange(size)}" for _ in range(30) for kind in kinds)
             for kinds, size, n in ((("the", "dog"), 5, 300), (("el", "perro"), 20, 60)) for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") % 10 != 0, classes=6, frequent=10).where("doc_id >= 300 and doc_id % 10 = 0").collect()
    # One of twenty words is right each time, if the model knows which kind comes next.
    assert rows and all(r.perplexity < 25 for r in rows)


def test_one_repeated_word_more_than_the_frequent_ones_in_a_single_text(spark):
    docs = spark.createDataFrame([(1, "a a b b c c d")], "doc_id long, text string")
    row = score_texts(docs, F.lit(True), classes=2, frequent=2).first()
    assert (row.n_tokens, row.n_known) == (8, 8) and math.isfinite(row.score)


def test_score_against_a_plain_class_bigram_model(spark, monkeypatch):
    """Made-up texts; only the classes of words are taken from the model."""
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 2_000)
    models, learn_classes = [], language_model.word_classes

    def kept(*args):
        models.append(learn_classes(*args))
        return models[-1]

    monkeypatch.setattr(language_model, "word_classes", kept)
    rng = random.Random(11)
    docs = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40)))) for i in range(200)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 4 != 0, classes=5, frequent=12).collect()

    state, class_of = models[0][0], {}
    listed = spark.read.parquet(state.words).orderBy("block", "id").collect()
    assert len({r.block for r in listed}) > 1
    for block in {r.block for r in listed}:
        words = [r.word for r in listed if r.block == block]
        for word, kind in zip(words, state.of(block)[2][1:].tolist()):
            assert class_of.setdefault(word, kind) == kind
    assert len(set(class_of.values())) == state.count

    split = lambda text: [*text.split(), "\n"]
    train = [split(t) for i, t in docs if i % 4]
    n = Counter(w for words in train for w in words)
    kind = lambda word: class_of.get(word, 0)
    pairs = Counter((kind(a), kind(b)) for words in train for a, b in zip(["\n", *words], words))
    members, size = Counter(class_of.values()), Counter()
    for word, times in n.items():
        size[kind(word)] += times

    def chance(before, word):
        own = kind(word)
        share = (size[own] + 0.1) / (n.total() + 0.1 * state.count)
        step = (pairs[kind(before), own] + 5 * share) / (size[kind(before)] + 5)
        return step * (n[word] + 0.1) / (size[own] + 0.1 * (members[own] + (own == 0)))

    texts = dict(docs)
    for r in rows:
        words = split(texts[r.doc_id])
        assert abs(r.score - sum(math.log10(chance(a, b)) for a, b in zip(["\n", *words], words))) < 1e-6


def test_bigrams_of_a_block_are_kept_a_bounded_number_a_row(spark, monkeypatch):
    """A task looks up some bigrams at a time, however many a block has."""
    monkeypatch.setattr(language_model, "BIGRAMS", 50)
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(30)) for _ in range(60)]
    kept, learn_classes = [], language_model.word_classes

    def looked_up(counts, words, bigrams, *args):
        kept.append((words, bigrams.path))
        return learn_classes(counts, words, bigrams, *args)

    monkeypatch.setattr(language_model, "word_classes", looked_up)
    score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), F.lit(True), classes=3, frequent=10).count()

    words = [None, *(r.word for r in spark.read.parquet(kept[0][0]).orderBy("id").collect())]
    found, rows = Counter(), spark.read.parquet(kept[0][1]).collect()
    for r in rows:
        before, own, times = (np.frombuffer(x, dtype="<i4").tolist() for x in (r.before, r.own, r.times))
        assert len(own) <= 50
        found.update({(words[a], words[b]): n for a, b, n in zip(before, own, times)})
    assert len(rows) > 1
    assert found == Counter(pair for t in texts for pair in zip(["\n", *t.split()], [*t.split(), "\n"]))
