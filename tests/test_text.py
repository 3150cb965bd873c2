from pyspark.sql import functions as F

from quarry.functions.text import tokens_alnum, tokens_boundary, tokens_letters
from quarry.operators import text as ops


def _tokens(spark, fn, text):
    return spark.createDataFrame([(text,)], "text string").select(fn("text")).first()[0]


def test_three_tokenizers_disagree_as_specified(spark):
    s = "It's well-known: Café 42"
    assert _tokens(spark, tokens_alnum, s) == ["it", "s", "well", "known", "caf", "42"]
    assert _tokens(spark, tokens_letters, s) == ["its", "wellknown", "caf"]
    assert _tokens(spark, tokens_boundary, s) == ["It", "'", "s", "well", "-", "known", ":", "Café", "42"]


def test_boundary_tokens_equal_splitting_at_word_boundaries(spark):
    import itertools
    import re

    alphabet = ["a", "é", "1", "_", " ", ".", "\t"]
    samples = ["".join(p) for n in range(1, 5) for p in itertools.product(alphabet, repeat=n)]
    expected = [[t for t in re.split(r"\s*\b\s*", s) if t] for s in samples]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, text string")
    got = [r[0] for r in df.orderBy("i").select(tokens_boundary("text")).collect()]
    mismatches = [(s, g, e) for s, g, e in zip(samples, got, expected) if g != e]
    assert not mismatches[:5]


def _lines(spark, texts, book="b"):
    return spark.createDataFrame([(book, i + 1, t) for i, t in enumerate(texts)],
                                 "book string, line_no long, text string")


def test_word_counts_alnum_and_letters(spark):
    lines = _lines(spark, ["It's its 42"])
    alnum = {r.word: r.n for r in ops.word_counts(lines, "alnum").collect()}
    letters = {r.word: r.n for r in ops.word_counts(lines, "letters").collect()}
    assert alnum == {"42": 1, "it": 1, "its": 1, "s": 1}
    assert letters == {"its": 2}


def _opinions(spark, rows):
    return spark.createDataFrame(rows, "list string, line_no int, entry string")


def test_sentiment_negative_wins_and_hyphenated_entries_never_match(spark):
    lex = ops.sentiment_lexicon(_opinions(spark, [("positive", 1, "good"), ("positive", 2, "odd"),
                                                   ("positive", 3, "well-known"), ("negative", 1, "odd")]))
    got = {r.polarity: r.n for r in ops.sentiment_totals(_lines(spark, ["Good good odd well-known"]), lex).collect()}
    assert got == {"pos": 2, "neg": 1}
    none = {r.polarity: r.n for r in ops.sentiment_totals(_lines(spark, ["nothing here"]), lex).collect()}
    assert none == {"pos": 0, "neg": 0}


def test_sentiment_by_book_sums_to_totals(spark, sf0001):
    from quarry.tables import read_table
    lines = read_table(spark, sf0001, "book_lines")
    lex = ops.sentiment_lexicon(read_table(spark, sf0001, "opinion_words"))
    per_book = ops.sentiment_by_book(lines, lex).agg(F.sum("pos"), F.sum("neg")).first()
    totals = {r.polarity: r.n for r in ops.sentiment_totals(lines, lex).collect()}
    assert (per_book[0], per_book[1]) == (totals["pos"], totals["neg"])


def test_pos_profile_last_entry_wins_and_lookup_is_case_sensitive(spark):
    pos = spark.createDataFrame([(1, "level@V"), (2, "level@NV"), (3, "broken"), (4, "x@@")],
                                "line_no int, line string")
    entries = ops.pos_lexicon_entries(pos)
    assert {r.word: r.tags for r in entries.collect()} == {"level": "NV"}
    row = ops.pos_profile(_lines(spark, ["level Level ----- noon"]), entries).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.length, r.n_words, r.noun, r.others, r.n_palindromes) == (5, 3, 1, 2, 2)
    assert sum(r[c] for c in ("noun", "verb", "adjective", "adverb", "conjunction", "pronoun",
                              "preposition", "interjection", "others")) == r.n_words


def test_palindromes_agree_with_profile(spark, sf0001):
    from quarry.tables import read_table
    lines = read_table(spark, sf0001, "book_lines")
    entries = ops.pos_lexicon_entries(read_table(spark, sf0001, "pos_lexicon"))
    prof = {r.length: r.n_palindromes for r in ops.pos_profile(lines, entries).collect()}
    pal = ops.palindrome_counts(lines).groupBy("length").agg(F.sum("n").alias("n")).collect()
    assert all(prof[r.length] == r.n for r in pal)
    assert sum(prof.values()) == sum(r.n for r in pal)


def test_top_words_per_book_ranks_without_ties(spark):
    lines = _lines(spark, ["b a a c c", "d"]).unionByName(_lines(spark, ["z"], "other"))
    got = [tuple(r) for r in ops.top_words_per_book(lines, 2).orderBy("book", "rank").collect()]
    assert got == [("b", 1, "a", 2), ("b", 2, "c", 2), ("other", 1, "z", 1)]


def test_lexicon_files_load_like_the_tables(spark, sf0001, scratch):
    import os

    from quarry.sources.lexicons import read_opinion_words, read_pos_lexicon
    from quarry.tables import read_table

    words = read_table(spark, sf0001, "opinion_words")
    paths = {}
    for name in ("positive", "negative"):
        paths[name] = os.path.join(scratch, f"{name}.txt")
        rows = words.filter(F.col("list") == name).orderBy("line_no").collect()
        with open(paths[name], "w", encoding="utf-8") as out:
            out.write("".join(r.entry + "\n" for r in rows))
    loaded = read_opinion_words(spark, paths["positive"], paths["negative"])
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, words.select("list", "line_no", "entry").collect()))

    pos = read_table(spark, sf0001, "pos_lexicon").orderBy("line_no").collect()
    lex_path = os.path.join(scratch, "pos.txt")
    with open(lex_path, "w", encoding="utf-8") as out:
        out.write("".join(r.line + "\n" for r in pos))
    got = ops.pos_lexicon_entries(read_pos_lexicon(spark, lex_path)).collect()
    want = ops.pos_lexicon_entries(read_table(spark, sf0001, "pos_lexicon")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_lexicon_loaders_from_files(spark, scratch):
    import os

    from quarry.sources.lexicons import load_pos_lexicon, load_sentiment_lexicon

    pos, neg, tags = (os.path.join(scratch, n) for n in ("pos.txt", "neg.txt", "tags.txt"))
    open(pos, "w").write("good\nodd\n")
    open(neg, "w").write("odd\nbad\n")
    open(tags, "w").write("level@V\nlevel@NV\nbroken\n")
    assert {r.word: r.polarity for r in load_sentiment_lexicon(spark, pos, neg).collect()} == \
        {"good": "pos", "odd": "neg", "bad": "neg"}
    assert [tuple(r) for r in load_pos_lexicon(spark, tags).collect()] == [("level", "NV", "noun")]
