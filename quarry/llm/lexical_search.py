"""Ranked lexical search without an index of the documents.

The terms of all search items form one Aho-Corasick automaton.  Each term is
guarded by a space on both sides, and so is each word of a text, so a single
pass over a text counts how often every term occurs in it as a whole word.  The
counts give the statistics of the corpus, then the scores: each term's number
leads to the items that hold it.  Every task keeps the best documents of each
item; only those meet in a shuffle.

The automaton goes to all tasks, so items are searched in blocks of at most
``PAIRS`` pairs of item and term (or one item, if it alone has more), with a pass
over the documents for each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.llm.common import lower_ascii
from quarry.session import stored
from quarry.tables import read_table

#: Pairs of item and term that one pass over the documents looks for.
PAIRS = 1_000_000
#: Scores that a task holds at once.
SCORES = 2_000_000

#: Characters between terms: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for bytes of UTF-8: separators to spaces, A-Z to lower case.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass
class Terms:
    """The terms of a block of items; term ``t`` is in the items
    ``members[starts[t]:starts[t + 1]]``."""

    words: list[str]
    starts: np.ndarray
    members: np.ndarray
    n_items: int

    def automaton(self):
        """Guarded terms as strings with one character for each byte of UTF-8."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, word in enumerate(self.words):
            found.add_word(f" {word.encode().decode('latin-1')} ", number)
        if self.words:
            found.make_automaton()
        return found


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each different ``term`` of each ``item`` once."""
    words = F.split(lower_ascii(F.col(text_col)), SEPARATORS)
    return items.select(F.col(id_col).alias("item"), F.explode(words).alias("term")).where("term <> ''").distinct()


def _gather(pairs: pa.Table) -> tuple[pa.Array, Terms]:
    """The different items of a block, and its terms."""
    ids = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = pairs["term"].combine_chunks().dictionary_encode()
    items, terms = ids.indices.to_numpy(), words.indices.to_numpy()
    counts = np.bincount(terms, minlength=len(words.dictionary))
    return ids.dictionary, Terms(words.dictionary.to_pylist(), np.concatenate([[0], np.cumsum(counts)]),
                                 items[np.argsort(terms, kind="stable")], len(ids.dictionary))


def count_terms(docs: DataFrame, terms) -> DataFrame:
    """For each row of ``docs`` (``doc``, ``text`` as bytes): its number of
    words ``n``, and the numbers and counts of the searched terms in it."""
    numbers = ArrayType(IntegerType())
    schema = StructType([docs.schema["doc"], StructField("n", LongType()), StructField("terms", numbers),
                         StructField("counts", numbers)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = terms.value.automaton()
        for batch in batches:
            lengths, offsets, numbers, counts = [], [0], [], []
            for text in batch.column("text"):
                folded = b" %b " % text.as_py().translate(_FOLD)
                lengths.append(len(folded.split()))
                hits = Counter(map(itemgetter(1), automaton.iter(folded.decode("latin-1")))) if len(automaton) else {}
                numbers.extend(hits.keys())
                counts.extend(hits.values())
                offsets.append(len(numbers))
            ends = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], names=["doc", "n", "terms", "counts"])

    return docs.mapInArrow(scan, schema)


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item; equal scores by document."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[
        ("item", "ascending"), ("score", "descending"), ("doc", "ascending")], null_placement="at_end"))
    item = rows["item"].to_numpy()
    first = np.searchsorted(item, item, side="left")
    return rows.filter(pa.array(np.arange(len(item)) - first < k))


def _score(hits: DataFrame, terms, weights, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item in every task."""
    schema = StructType([StructField("item", LongType()), StructField("score", LongType()), hits.schema["doc"]])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = terms.value, weights.value
        step = max(1, SCORES // known.n_items)
        least, best = np.ones(known.n_items, dtype=np.int64), None
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                # Python's integers: 90 * n * n_docs may pass 64 bits before it is divided
                length = np.array([10 + 90 * n * n_docs // n_words for n in batch.column("n").to_pylist()], dtype=np.int64)
                doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
                term = batch.column("terms").flatten().to_numpy()
                count = batch.column("counts").flatten().to_numpy().astype(np.int64)
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
                scores = np.zeros(batch.num_rows * known.n_items, dtype=np.int64)
                fan = known.starts[term + 1] - known.starts[term]
                ends = np.cumsum(fan)
                for low, high in _pieces(ends, SCORES):
                    n = fan[low:high]
                    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    item = known.members[np.repeat(known.starts[term[low:high]], n) + inner]
                    np.add.at(scores, np.repeat(doc[low:high] * known.n_items, n) + item, np.repeat(gain[low:high], n))
                scores = scores.reshape(batch.num_rows, known.n_items)
                row, item = np.nonzero(scores >= least)
                if not len(row):
                    continue
                new = pa.table({"item": pa.array(item, pa.int64()), "score": pa.array(scores[row, item]),
                                "doc": batch.column("doc").take(pa.array(row))})
                best = _best(new if best is None else pa.concat_tables([best, new]), k)
                full = np.bincount(best["item"].to_numpy(), minlength=known.n_items) == k
                lowest = np.full(known.n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, best["item"].to_numpy(), best["score"].to_numpy())
                least[full] = lowest[full]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return hits.select("doc", "n", "terms", "counts").mapInArrow(rank, schema)


def _pieces(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose running total ``ends`` grows by about ``size`` at most."""
    low = 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield low, high
        low = high


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", pairs_per_pass: int = PAIRS) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are
    lower-cased.  A document's score is the sum, over the item's different
    terms, of the term's weight (higher for rarer terms) times its frequency in
    the document, which saturates, sooner in short documents.  Equal scores rank by document id, missing
    ids last.  Documents that share no term with an item are not listed for it.

    Missing and empty texts have no terms.  Rows of items with the same id, a
    missing one included, are one item with the terms of all its rows.  Repeated rows of documents are documents of their own.
    Empty tables give an empty result.  Other columns may have any name.
    """
    spark = docs.sparkSession
    pairs = stored(item_terms(items, item_col, item_text_col), "item-terms")
    blocks = max(1, math.ceil(pairs.count() / pairs_per_pass))
    texts = docs.select(F.col(doc_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        ids, terms = _gather(pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow())
        shared = spark.sparkContext.broadcast(terms)
        hits = stored(count_terms(texts, shared), "term-counts")
        total = hits.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        spread = hits.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(terms.words), dtype=np.int64)
        weights[spread["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in spread["count"].to_pylist()]
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(ids)), pa.int64()), "item_id": ids}),
                                      StructType([StructField("item", LongType()), StructField("item_id", pairs.schema["item"].dataType)]))
        best = _score(hits, shared, spark.sparkContext.broadcast(weights), total[0], max(1, total[1]), k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
            F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see where
    its wording or its subject occurs in the corpus."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counts, total GROUP BY term),
terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words)))) AS BIGINT) AS score
  FROM terms JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), total
  GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
