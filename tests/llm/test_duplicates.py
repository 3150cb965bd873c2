import random
import time

import numpy as np
import pytest
import xxhash

from quarry.llm import exact_duplicates, golay, near_duplicates
from quarry.llm.exact_duplicates import drop_exact_duplicates, mark_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates, simhash

# Texts made up for these tests.
ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (None, "a b"), (5, "A b"), (6, "a b "),
       (7, "é"), (8, "é"), (9, "x " * 50_000), (10, "x " * 50_000)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_equal_a_plain_grouping(spark, keep):
    docs = spark.createDataFrame([(i, t, "s") for i, t in ODD], "doc_id long, text string, hash string")
    rows = mark_duplicates(docs, keep=keep).select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept").collect()
    assert len(rows) == len(ODD)
    for text in {t or "" for _, t in ODD}:
        ids = [i for i, t in ODD if (t or "") == text]
        group = [r for r in rows if (r.text or "") == text]
        rank = lambda i: (i is not None, i or 0)
        expected = (max if keep == "largest" else min)(ids, key=rank)
        assert {r.keep_id for r in group} == {expected}
        assert {r.group_size for r in group} == {len(ids)}
        assert [r.doc_id for r in group if r.kept] == [expected]


def test_one_copy_stays_where_every_scan_has_another_order(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(400)], "doc_id long, text string").coalesce(1)
    shuffled = docs.mapInPandas(lambda batches: (b.sample(frac=1, random_state=time.time_ns() % 2**32) for b in batches), docs.schema)
    assert sorted(r.doc_id for r in drop_exact_duplicates(shuffled).collect()) == list(range(50))


def test_exact_drop_keeps_the_columns(spark):
    docs = spark.createDataFrame([(1, "a", 3), (2, "a", 4), (3, "b", 5)], "doc_id long, text string, keep_id int")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a", 3), (3, "b", 5)]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_exact_query_equals_its_sql(spark, sf0001):
    import duckdb

    ours = exact_duplicates.exact_duplicate_groups(spark, sf0001)
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    assert sorted(map(tuple, ours.collect())) == sorted(db.sql(exact_duplicates.EXACT_DUPLICATE_GROUPS_SQL).fetchall())


def test_words_one_bit_apart_share_a_golay_key():
    words = np.random.default_rng(1).integers(0, 1 << 23, 300).astype(np.uint32)
    at, keys = golay.nearby(words)
    for bit in range(23):
        other = golay.nearest(words ^ np.uint32(1 << bit))
        assert all(other[i] in keys[at == i] for i in range(0, 300, 7))


def plain_simhash(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in (None, "", " \n", "One", "one two", "Ein Übel und\x0bein Wort", "a b c d e f g", "x y " * 70_000):
        assert simhash(None if text is None else text.encode()) % (1 << 64) == plain_simhash(text)


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for _ in range(6):  # chains of up to four changed bits
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(p)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = near_duplicates.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {(r.a, r.b) for r in found.collect()} == expected and len(expected) > 100


def components(texts):
    prints = [plain_simhash(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(prints):
            for j, q in enumerate(prints):
                if (p ^ q).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "a", "A", "b c", "z " * 30_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(8):
            base[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(base))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    rows = mark_near_duplicates(docs).select("doc.doc_id", "component_id", "kept").collect()
    expected = components(texts)
    assert len(set(expected)) < len(texts) - 20
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
    assert {r.doc_id for r in rows if r.kept} == set(expected)


def test_near_drop_on_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (None, "")],
                                 "doc_id long, text string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
