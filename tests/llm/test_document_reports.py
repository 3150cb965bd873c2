"""Reports over small document tables, against plain computations.  All texts are made up."""

import hashlib
import random
import re

import xxhash

from quarry.llm.decontamination import benchmark_overlap
from quarry.llm.near_duplicates import near_duplicate_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, scratch):
    rng = random.Random(2)
    texts = [None, "", " \t", "One", "one", "É b"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "New"
    rng.shuffle(texts)
    docs = list(enumerate(texts, 5))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    prints = {i: fingerprint(t) for i, t in docs}
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(spark, scratch).collect()}
    assert found == {i: (f"{prints[i]:016x}", least[i]) for i in prints}


def test_overlap_names_items_in_order_of_their_text(spark, scratch):
    words = [f"w{chr(97 + i)}" for i in range(26)]
    items = [("9", " ".join(words[:13])), ("10", " ".join(words[1:14])), ("b", "Short item"), ("c", "absent words")]
    docs = [(1, "x " + " ".join(words[:14]) + " short, ITEM"), (2, "nothing here"), (3, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in benchmark_overlap(spark, scratch).collect()}
    assert found == {1: (17, 16, 3, digest("10,9,b"), True), 2: (2, 0, 0, digest(""), False), 3: (0, 0, 0, digest(""), False)}
