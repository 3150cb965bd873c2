import bz2
import math
import os
import re
from collections import Counter

from quarry.functions.fields import file_name
from quarry.plans.text import distinctive_words
from quarry.sources.corpus import decompress_text

# Made-up books; their names hold characters that paths and URLs spell differently.
BOOKS = {"b#1.txt": "The cat, the CAT!\nsat a1 caté", "a b?.txt": "the dog\nthe dog-dog", "50%25+é.txt": "the the", "empty.txt": ""}


def test_names_of_compressed_files(spark, scratch):
    for name, text in BOOKS.items():
        with bz2.open(os.path.join(scratch, f"{name}.bz2"), "wt", encoding="utf-8") as file:
            file.write(text)
    names = {r.file_name for r in decompress_text(spark, scratch).collect()}
    assert names == BOOKS.keys() - {"empty.txt"}


def test_name_of_a_web_address_has_no_query(spark):
    paths = spark.createDataFrame([("https://x.org/a/b.txt?v=1#top",), ("/a/b?c#d.txt",)], "p string")
    assert [r[0] for r in paths.select(file_name("p")).collect()] == ["b.txt", "b?c#d.txt"]


def test_distinctive_words_by_hand(spark, scratch):
    for name, text in BOOKS.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    words = {book: Counter(re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) for book, text in BOOKS.items()}
    expected = []
    for book, own in words.items():
        scored = []
        for word, n in own.items():
            found = sum(word in other for other in words.values())
            scored.append((-n / own.total() * math.log((len(words) + 1) / (found + 1)), word, n, found))
        expected += [(book, rank, word, n, found, round(-score, 9)) for rank, (score, word, n, found) in enumerate(sorted(scored)[:3], 1)]
    rows = distinctive_words(spark, scratch, k=3).collect()
    assert sorted((*r[:5], round(r.score, 9)) for r in rows) == sorted(expected)
