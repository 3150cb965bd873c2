"""Benchmark decontamination with a positional inverted index.

A benchmark item leaks into a document where a window of its words occurs there.
Windows are looked up from their rarest words: the corpus frequency of every
benchmark word is counted first, then the postings (document, position) of the
two rarest words of each window are stored, and their lists are intersected
after each position is reduced by the word's place in the item.  What is left
lies at the right distance in the right document; the words around the posting
then decide whether the whole window is there.

Only DataFrame operations are used.  Frequent words have no postings unless an
item consists of nothing else.  Benchmark words are sent to all tasks only if
they are few; otherwise the same rows come from a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii
from quarry.session import stored
from quarry.tables import read_table

#: What separates words: every ASCII character but digits and lower-case letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same in texts whose capitals are still there.
GAPS_BETWEEN_CAPITALS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Word lists of up to this many rows are sent to all tasks (tens of megabytes).
FEW = 500_000


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none if it is null."""
    return F.array_remove(F.split(lower_ascii(text), GAPS), "")


def _key(id_col: str, text_col: str) -> Column:
    """128 bits that tell rows apart; rows equal in id and text share results."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("-")), F.lit("\n"),
                                  F.coalesce(F.col(text_col), F.lit(""))).cast("binary")))


def _few(df: DataFrame) -> bool:
    return df.limit(FEW + 1).count() <= FEW


def benchmark_windows(items: DataFrame, item_id: str, text_col: str, size: int) -> DataFrame:
    """``ids`` of the items that consist of the same words, as ``item`` (hash of
    the words), with a row for each window: position ``at`` and ``window``."""
    return (
        items.select(F.col(item_id).cast("string").alias("id"), words_of(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0).groupBy("words").agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select("ids", F.md5(F.array_join("words", " ")).alias("item"), "words",
                F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))).alias("at"))
        .select("ids", "item", "at", F.slice("words", F.col("at") + 1, size).alias("window"))
    )


def phrase_matches(docs: DataFrame, items: DataFrame, size: int = 13, slack: int = 0,
                   id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where windows of ``size`` item words (the whole item if it is shorter)
    occur in documents: ``doc`` (see ``_key``), word position ``start``, ``length``,
    the ``item`` with its ``ids``, and ``exact``.

    With ``slack`` over 0, windows whose two rarest words are up to that many
    words off their distance and whose other words all lie within the window's
    length and ``slack`` around them are proximity matches, with ``exact`` false.
    """
    windows = stored(benchmark_windows(items, item_id, item_text, size), "benchmark-windows")
    terms = stored(windows.select(F.explode("window").alias("term")).distinct(), "benchmark-terms")
    send = F.broadcast if _few(terms) else (lambda df: df)
    rows = stored(docs.select(_key(id_col, text_col).alias("doc"), lower_ascii(F.col(text_col)).alias("text")), "texts").select(
        "doc", F.array_remove(F.split("text", GAPS), "").alias("words"))

    counts = rows.select(F.explode("words").alias("term")).join(send(terms), "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    by_window = Window.partitionBy("item", "at").orderBy(F.coalesce("n", F.lit(0)), "place")
    places = windows.select("item", "at", F.size("window").alias("length"), F.posexplode("window").alias("step", "term"))
    ranked = (
        places.join(counts, "term", "left").withColumn("place", F.col("at") + F.col("step"))
        .withColumn("rank", F.row_number().over(by_window)).where("rank <= 2")
        .groupBy("item", "at", "length").agg(F.sort_array(F.collect_list(F.struct("rank", "place", "term"))).alias("rare"))
        .select("item", "at", "length", F.col("rare")[0].alias("first"), F.element_at("rare", -1).alias("second"))
    )
    looked_up = stored(windows.join(ranked, ["item", "at"]).select(
        "item", "ids", "at", "window", "length", F.col("first.term").alias("first_term"),
        F.col("first.place").alias("first"), F.col("second.term").alias("second_term"),
        F.col("second.place").alias("second")), "window-terms")

    # How many words before and after a posting its windows need.
    reach = looked_up.groupBy(F.col("first_term").alias("term")).agg(
        F.max(F.col("first") - F.col("at")).alias("before"),
        F.max(F.col("at") + F.col("length") - F.col("first")).alias("after"))
    keys = reach.unionByName(looked_up.select(F.col("second_term").alias("term"), F.lit(0).alias("before"),
                                              F.lit(0).alias("after"))).groupBy("term").agg(
        (F.max("before") + slack).alias("before"), (F.max("after") + slack).alias("after"))
    found = rows.select("doc", "words", F.posexplode("words").alias("position", "term"))
    near = _around(F.col("before"), F.col("after"))
    if _few(terms):
        postings = found.join(F.broadcast(keys), "term").select("term", "doc", "position", "before", near.alias("around"))
    else:  # the words around a posting are cut out before it moves
        found = found.withColumns({"before": F.lit(size - 1 + slack), "after": F.lit(size + slack)})
        postings = found.select("term", "doc", "position", "before", near.alias("around")).join(
            keys.select("term"), "term", "left_semi")
    postings = stored(postings, "postings")

    firsts = looked_up.select(F.col("first_term").alias("term"), "item", "first", "second").distinct()
    seconds = looked_up.select(F.col("second_term").alias("term"), "item", "second").distinct()
    pairs = postings.join(firsts, "term").select(
        "doc", "item", "first", "second", "before", "around", (F.col("position") - F.col("first")).alias("shift"))
    others = postings.select("doc", "term", "position").join(seconds, "term").select(
        "doc", "item", "second", F.explode(F.sequence(F.col("position") - F.col("second") - slack,
                                                      F.col("position") - F.col("second") + slack)).alias("shift"))
    candidates = pairs.join(others, ["doc", "item", "second", "shift"], "left_semi")
    # ``around`` begins ``before`` words ahead of the posting, with nulls outside the document.
    begin = F.col("before") - F.col("first") + F.col("at") + 1
    exact = F.slice("around", begin, F.col("length")) == F.col("window")
    wide = F.slice("around", F.greatest(begin - slack, F.lit(1)), F.col("length") + 2 * slack)
    hit = exact if not slack else exact | (F.size(F.array_except("window", wide)) == 0)
    return (
        candidates.join(looked_up.select("item", "ids", "first", "second", "at", "length", "window"),
                        ["item", "first", "second"])
        .where(hit).select("doc", (F.col("shift") + F.col("at")).alias("start"), "length", "item", "ids",
                           exact.alias("exact")).distinct()
    )


def _around(before: Column, after: Column) -> Column:
    """The words from ``before`` words ahead of ``position`` to ``after`` words
    from it, itself included; null where the document has none."""
    first = F.col("position") - before
    missing = F.greatest(-first, F.lit(0))
    inside = F.slice("words", F.greatest(first, F.lit(0)) + 1, before + after - missing)
    return F.concat(F.array_repeat(F.lit(None).cast("string"), missing), inside)


def mark_contaminated(docs: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with ``n_words``, ``n_hit``
    (words inside an occurring window), ``item_ids`` (sorted as strings) and
    ``contaminated``: whether at least ``least_share`` of its words are hit.

    Missing texts have no words and are clean; items without words match
    nothing.  Repeated rows get equal results, items with equal words match
    together.  An empty table gives an empty result, an empty benchmark leaves
    all clean; other columns may have any name.
    """
    matches = stored(phrase_matches(docs, items, size, 0, id_col, text_col, item_id, item_text), "matches")
    earlier = Window.partitionBy("doc").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hits = (
        matches.select("doc", "start", "length").distinct()
        .withColumn("covered", F.coalesce(F.max(end).over(earlier), F.lit(0)))
        .groupBy("doc").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    )
    found = matches.select("doc", F.explode("ids").alias("id")).distinct().groupBy("doc").agg(
        F.sort_array(F.collect_list("id")).alias("item_ids"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       _key(id_col, text_col).alias("doc"), F.size(F.array_remove(F.split(F.coalesce(text_col, F.lit("")), GAPS_BETWEEN_CAPITALS), "")).alias("n_words"))
    results = hits.join(found, "doc", "left")  # items without an id hit words, too
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(F.broadcast(results.select("doc", "n_hit", "item_ids")) if _few(results) else results, "doc", "left").select(
        F.col("row").alias("doc"), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(str(least_share)).cast("decimal(10,8)") * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The clean rows of ``docs``, with their columns; see ``mark_contaminated``."""
    return mark_contaminated(docs, items, **settings).where("not contaminated").select("doc.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside windows of benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    items = read_table(spark, tables_dir, "benchmark").select("item_id", "text")
    return mark_contaminated(docs, items).select(
        "doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
