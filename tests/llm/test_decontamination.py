import random
import re

import pytest

from quarry.llm import decontamination
from quarry.llm.decontamination import drop_contaminated, mark_contaminated, phrase_matches
from quarry.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, size=13):
    """All windows against all positions of all documents."""
    grams = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            grams.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    found = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for length in {len(g) for g in grams}:
            for i in range(len(w) - length + 1):
                if (g := tuple(w[i:i + length])) in grams:
                    hit.update(range(i, i + length))
                    ids |= grams[g]
        found.append((doc, len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w)))
    return found


def ours(marked):
    return [(r.doc.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in marked.collect()]


order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up words: documents with copied, overlapping and almost copied windows."""
    rng = random.Random(7)
    text = lambda n: [rng.choice("the of and a b c d e f".split() + [f"w{i}" for i in range(60)]) for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([1, 5, 13, 14, 30])))) for i in range(20)]
    items += [(20, None), (21, " ?! "), (3, items[3][1]), (22, items[3][1].upper()), (23, "the the the the"),
              (24, "é x ÉCOLE"), (25, "solo")]
    docs = []
    for i in range(80):
        w = text(rng.randint(0, 200))
        for _ in range(rng.randint(0, 3)):
            source = (items[rng.randrange(20)][1]).split()
            a = rng.randrange(len(source))
            at = rng.randint(0, len(w))
            w[at:at] = source[a:a + rng.randint(1, 30)]
        docs.append((i, ", ".join(w)))
    docs += [(80, None), (81, ""), (82, "Solo!"), (82, "Solo!"), (82, "solo solo"), (None, "the the the the the"),
             (83, "x É x école"), (84, "x é x École"), (85, " ".join(text(60_000)))]
    return docs, items


def test_equals_brute_force(spark, tables):
    docs, items = tables
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item string")
    b = spark.createDataFrame(items, "item_id long, text string")
    found = ours(mark_contaminated(d, b))
    assert order(found) == order(plain(docs, items))
    assert 5 < sum(r[4] for r in found) < len(docs) - 5


def test_shuffled_lookup_gives_the_same_rows(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(decontamination, "FEW", 0)
    d, b = spark.createDataFrame(docs[:40], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert order(ours(mark_contaminated(d, b))) == order(plain(docs[:40], items))


def test_proximity_matches(spark):
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x alpha beta gamma delta x"), (2, "x alpha beta and gamma delta x"),
                                  (3, "alpha x x x x x beta gamma delta"), (4, "alpha beta")], "doc_id long, text string")
    keys = {r.doc: r.doc_id for r in docs.select("doc_id", decontamination._key("doc_id", "text").alias("doc")).collect()}
    near = phrase_matches(docs, item, slack=1).collect()
    assert {(keys[r.doc], r.exact) for r in near} == {(1, True), (2, False)}
    assert {keys[r.doc] for r in phrase_matches(docs, item).collect()} == {1}


def test_drop_and_empty_tables(spark, tables):
    docs, items = tables
    d, b = spark.createDataFrame(docs[:30], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    clean = {r[0] for r in plain(docs[:30], items) if not r[4]}
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns and {r.doc_id for r in kept.collect()} == clean
    assert drop_contaminated(d, b.limit(0)).count() == 30
    assert mark_contaminated(d.limit(0), b).count() == 0


def test_query_equals_brute_force(spark, sf0001):
    read = lambda name: [tuple(r) for r in read_table(spark, sf0001, name).select("doc_id" if name == "documents" else "item_id", "text").collect()]
    expected = [(r[0], r[1], r[2], len(r[3]), r[4]) for r in plain(read("documents"), read("benchmark"))]
    found = decontamination.benchmark_overlap(spark, sf0001).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found) == sorted(expected)


def test_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three")], "item_id long, text string")
    assert order(ours(mark_contaminated(docs, items))) == [(1, 3, 2, [], True), (2, 1, 0, [], False)]
