"""Text scores from a class-based bigram model (Brown et al., 1992).

Every word has a class, and a text's probability is the product of class
transitions and of word emissions: ``P(class | class before) * P(word | class)``.

Classes come from exchange clustering: words move between classes as long as the
likelihood of all bigrams grows.  The most frequent words are moved one at a
time, which gives the classes a start.  Then all words seen more than once take
part, in Spark: half of them at a time join the classes that suit their
neighbours on both sides best, until the likelihood hardly grows.  Words seen
once, which have no evidence of their own, form a class together with all unseen
words, so that the corpus shows where new words are to be expected.

The vocabulary grows with the corpus and is never sent to all tasks.  Documents
are dealt into blocks; the distinct words of each block fetch their ids and counts
from the vocabulary, and texts become places in the block's list of words.  What
the words of a block meet is summed up by word, and new classes go back to the
blocks that have the word.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.common import BATCH_ROWS, fold, for_blocks, of_block, shared_filesystem
from quarry.session import new_work_dir, stored
from quarry.tables import read_table

#: Stands for the end of a text; it holds white space, so it is no word.
END = "\n"
SMOOTHING = 0.1
#: The fewest classes; they grow with the vocabulary.
CLASSES = 30
#: The words that give classes a start.  All repeated words are exchanged afterwards, so their number need not grow.
FREQUENT = 1000
#: Exchange ends when all words had their turn and a token's log likelihood grew by less.
LEAST_GAIN = 0.01
BLOCK_CHARS = 30_000_000
#: Bigrams of a block that are kept in a row, and so looked up at once.
BIGRAMS = 500_000
#: Classes 0 and 1 are fixed: words seen once or never, and ends of texts.
RARE, ENDS, FIRST = 0, 1, 2


#: A-Z to lower case, in UTF-8.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, between ASCII white space, and one end."""
    return [*text.translate(_LOWER).split(), END.encode()]


def _parts(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where rows of one block lie together, a bounded number at a time, since an Arrow batch can hold many long texts."""
    begins = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    for begin, end in zip(begins, [*begins[1:], len(numbers)]):
        for at in range(begin, end, BATCH_ROWS):
            yield at, min(end, at + BATCH_ROWS)


class _BlockWords:
    """The distinct words of a block, numbered from 1 on as they appear, and their counts in its texts to learn from."""

    def __init__(self) -> None:
        self.codes: dict[bytes, int] = defaultdict(itertools.count(1).__next__)
        self.counts = np.zeros(1, dtype=np.int64)
        self.learned: list[np.ndarray] = []

    def encode(self, texts: pa.Array, learn: np.ndarray) -> list[bytes]:
        """The words of each of the ``texts`` as codes."""
        found = []
        for text in texts:
            words = words_of(text.as_py())
            found.append(np.fromiter(map(self.codes.__getitem__, words), dtype="<i4", count=len(words)))
        own = np.concatenate([np.zeros(0, dtype="<i4"), *itertools.compress(found, learn)])
        self.counts = np.pad(self.counts, (0, len(self.codes) + 1 - len(self.counts)))
        new, first = np.unique(own[self.counts[own] == 0], return_index=True)
        self.learned.append(new[np.argsort(first)])
        self.counts += np.bincount(own, minlength=len(self.counts))
        return [codes.tobytes() for codes in found]

    def listed(self) -> dict[str, pa.Array]:
        """Words to learn from as they appear there, then the others."""
        codes = np.concatenate([*self.learned, np.flatnonzero(self.counts[1:] == 0) + 1]).astype(np.int32)
        return {"word": pa.array(self.codes, pa.binary()).take(pa.array(codes - 1)).cast(pa.string()),
                "code": pa.array(codes), "n": pa.array(self.counts[codes])}


def encoded(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts of ``docs`` as ``codes``, dealt into blocks of documents that
    lie together, of about 30 million characters; and the distinct words of each
    block, with their ``code`` and their count ``n`` in its texts to learn from."""
    size = docs.agg(F.avg(F.length(text_col))).first()[0] or 0
    row = F.monotonically_increasing_id()
    blocks = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        (F.shiftleft(F.shiftright(row, 33), 24)
         + F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / max(1, int(BLOCK_CHARS / (size + 1))))).alias("block"))
    kind = dict(blocks.dtypes)["doc_id"]
    schema = to_arrow_schema(StructType.fromDDL(f"doc_id {kind}, learn boolean, codes binary, block long, word string, code int, n long"))

    def rows(number: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns = columns | {"block": pa.array(np.full(size, number))}
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, _BlockWords()
        for batch in batches:
            numbers = batch["block"].to_numpy()
            for at, end in _parts(numbers):
                number, part = int(numbers[at]), batch.slice(at, end - at)
                if number != last:
                    if last is not None:
                        yield rows(last, words.listed())
                    last, words = number, _BlockWords()
                codes = words.encode(part["text"], part["learn"].to_numpy(zero_copy_only=False))
                yield rows(number, {"doc_id": part["doc_id"], "learn": part["learn"], "codes": pa.array(codes, pa.binary())})
        if last is not None:
            yield rows(last, words.listed())

    found = stored(blocks.mapInArrow(encode, from_arrow_schema(schema)), "codes", compression="zstd")
    words = found.where(F.col("word").isNotNull()).groupBy("block", "word").agg(F.sum("n").alias("n"), F.max("code").alias("code"))
    return (found.where(F.col("codes").isNotNull()).select("doc_id", "block", "learn", "codes"),
            stored(words, "block-words", compression="zstd"))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """The class of each word, given how often word ``i`` comes before word ``j``.

    A word moves to the class where the sum of ``n log n`` over class bigrams,
    less twice that over class sizes, is largest."""
    n = len(bigrams)
    classes = max(1, min(classes, n))
    of = np.arange(n) % classes
    f = lambda x: x * np.log(np.maximum(x, 1e-12))
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # by word: classes of its right and left neighbours
    pairs, weight = member.T @ after, bigrams.sum(axis=1) + bigrams.sum(axis=0)
    sizes = member.T @ weight
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, own = of[w], bigrams[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            pairs[old] -= right
            pairs[:, old] -= left
            pairs[old, old] -= own
            sizes[old] -= weight[w]
            gain = (f(pairs + right) - f(pairs)).sum(axis=1) + (f(pairs + left[:, None]) - f(pairs)).sum(axis=0)
            same = np.diag(pairs)
            gain += f(same + right + left + own) - f(same + right) - f(same + left) + f(same)
            gain -= f(sizes + weight[w]) - f(sizes)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            pairs[new] += right
            pairs[:, new] += left
            pairs[new, new] += own
            sizes[new] += weight[w]
            if new != old:
                of[w], moved = new, moved + 1
                after[:, old] -= bigrams[:, w]
                after[:, new] += bigrams[:, w]
                before[:, old] -= bigrams[w]
                before[:, new] += bigrams[w]
        if not moved:
            break
    return of


def _by_block(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    for batch in batches:
        numbers = batch["block"].to_numpy()
        for at, end in _parts(numbers):
            yield int(numbers[at]), batch.iloc[at:end]


def _places(words: str, block: int) -> np.ndarray:
    """By code, the place in the block's list of ``words`` by id, from 1 on; 0
    for unseen words, and at the end for all codes from there on."""
    codes = of_block(words, block, ["id", "code"]).sort_values("id")["code"].to_numpy(dtype=np.int64)
    places = np.zeros(codes.max(initial=0) + 2, dtype="<i4")
    places[codes] = np.arange(1, len(codes) + 1)
    return places


@dataclass
class Bigrams:
    """How often each code comes after another in the texts to learn from.  Each
    of ``blocks`` has a folder of its own below ``path``, with a bounded number of bigrams a row."""

    path: str
    blocks: DataFrame

    def read(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, ...]]]]:
        """Blocks, and some of their bigrams at a time: the codes ``before`` and ``own``, and how many ``times`` they meet."""
        for batch in batches:
            for number in batch["block"].tolist():
                yield number, self._rows(number)

    def _rows(self, block: int) -> Iterator[tuple[np.ndarray, ...]]:
        filesystem, folder = shared_filesystem(self.path)
        for file in filesystem.get_file_info(fs.FileSelector(f"{folder}/block={block}", allow_not_found=True)):
            if file.path.endswith(".parquet"):
                with pq.ParquetFile(file.path, filesystem=filesystem) as rows:
                    for row in rows.iter_batches(batch_size=1, columns=["before", "own", "times"]):
                        yield tuple(np.frombuffer(row[c][0].as_buffer(), dtype="<i4") for c in ("before", "own", "times"))

    def __getstate__(self) -> dict:
        return {"path": self.path}


def block_bigrams(codes: DataFrame, words: str) -> Bigrams:
    """Count the bigrams of each block, by places in its list of ``words``."""

    def count(number: int, keys: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        pairs = np.concatenate([np.zeros(0, dtype=np.int64), *keys])
        keys.clear()
        pairs.sort()
        begins = np.flatnonzero(np.diff(pairs, prepend=-1))
        times, pairs = np.diff(begins, append=len(pairs)), pairs[begins]
        for at in range(0, len(pairs), BIGRAMS):
            some = pairs[at:at + BIGRAMS]
            yield pd.DataFrame({"block": [number], "before": [(some >> 32).astype("<i4").tobytes()],
                                "own": [(some & 0xFFFFFFFF).astype("<i4").tobytes()], "times": [times[at:at + BIGRAMS].astype("<i4").tobytes()]})

    def pair(batches):
        last, keys = None, []
        for number, part in _by_block(batches):
            if number != last:
                if last is not None:
                    yield from count(last, keys)
                last, keys, places = number, [], _places(words, number)
            texts = np.frombuffer(b"".join(part["codes"][part["learn"].astype(bool)]), dtype="<i4")
            own = places.take(texts, mode="clip").astype(np.int64)
            keys.append(np.roll(own, 1) << 32 | own)  # each text begins after an end, as the one before it ends
        if last is not None:
            yield from count(last, keys)

    path = new_work_dir(codes.sparkSession, "bigrams")
    codes.select("block", "learn", "codes").mapInPandas(pair, "block long, before binary, own binary, times binary").write.option(
        "compression", "zstd").partitionBy("block").parquet(path)
    numbers = stored(codes.select("block").distinct(), "block-numbers")
    return Bigrams(path, numbers.repartition(min(10_000, max(1, numbers.count())), "block"))


@dataclass
class WordClasses:
    """The classes of all words, kept by block.  ``fixed`` has the first classes
    by word id; each of the folders ``moves`` has the words that moved since."""

    words: str
    count: int
    fixed: dict[int, int]
    moves: list[str] = field(default_factory=list)

    def of(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, counts and classes by code; ``count`` stands for no class yet."""
        table = of_block(self.words, block, ["id", "n"]).sort_values("id")
        ids, n = (np.concatenate([[0], table[c].to_numpy(dtype=np.int64)]) for c in ("id", "n"))
        classes = np.where(n > 1, self.count, RARE)
        known = np.array(sorted(self.fixed), dtype=np.int64)
        _, at, which = np.intersect1d(ids[1:], known, return_indices=True)
        classes[at + 1] = np.array([self.fixed[i] for i in known.tolist()], dtype=np.int64)[which]
        for folder in self.moves:
            moved = of_block(folder, block, ["code", "class"])
            classes[moved["code"].to_numpy(dtype=np.int64)] = moved["class"].to_numpy(dtype=np.int64)
        return ids, n, classes


def _met_classes(place: np.ndarray, classes: np.ndarray, free: np.ndarray, bigrams: Iterator[tuple[np.ndarray, ...]],
                 count: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the ``free`` codes, by its ``place``, has a class before
    it (numbers up to ``count``) or after it (from there on).  Keys are
    ``place * 2 * count`` plus that number, in order."""
    # Keys and counts share a number, since plain numbers sort fastest. A block's texts are far too short for larger counts.
    bits = 63 - (len(place) * 2 * count).bit_length()
    keys = [np.zeros(0, dtype=np.int64)]
    for before, own, times in bigrams:
        for word, other, side in ((own, before, 0), (before, own, count)):
            kind = classes[other]
            use = np.flatnonzero(free[word] & (kind < count))
            keys.append((place[word[use]] * (2 * count) + kind[use] + side) << bits | times[use])
    found = np.concatenate(keys)
    keys.clear()
    found.sort()
    begins = np.flatnonzero(np.diff(found >> bits, prepend=-1))
    totals = np.add.reduceat(found & ((1 << bits) - 1), begins) if len(begins) else found
    return found[begins] >> bits, totals.astype(np.int32)


def class_bigrams(bigrams: Bigrams, state: WordClasses) -> np.ndarray:
    """How often each class comes before another; words without a class yet do not count."""
    size = state.count + 1

    def count(batches):
        seen = np.zeros(size * size)
        for number, found in bigrams.read(batches):
            classes = state.of(number)[2]
            for before, own, times in found:
                seen += np.bincount(classes[before] * size + classes[own], times, size * size)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"pair": found, "n": seen[found].astype(np.int64)})

    found = bigrams.blocks.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((size, size))
    pairs.flat[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs[:-1, :-1]


def move_words(bigrams: Bigrams, state: WordClasses, pairs: np.ndarray, groups: int, half: int | None) -> str:
    """Let repeated words (those with even or odd ids, or all) join the classes
    that suit their neighbours best; the folder of those that moved."""
    count = state.count
    joint = pairs + SMOOTHING
    favour = np.log(joint * joint.sum() / joint.sum(axis=1, keepdims=True) / joint.sum(axis=0))
    # By class before and class after: how well each class that words can join goes with it.
    suits = np.concatenate([favour[:, FIRST:], favour[FIRST:].T])

    def meet(batches):
        for number, pairs in bigrams.read(batches):
            ids, n, classes = state.of(number)
            free = (n > 1) & (classes != ENDS)
            if half is not None:
                free &= ids % 2 == half
            codes = np.flatnonzero(free)
            codes = codes[np.argsort(ids[codes] // 2 % groups, kind="stable")]
            place = np.zeros(len(ids), dtype=np.int64)
            place[codes] = np.arange(len(codes))
            found, total = _met_classes(place, classes, free, pairs, count)
            group = ids[codes] // 2 % groups
            begins = np.flatnonzero(np.diff(group, prepend=-1))
            ends = np.append(begins[1:], len(codes))
            cuts = np.searchsorted(found, np.append(begins, len(codes)) * (2 * count))
            yield pd.DataFrame([
                (int(group[a]), number, ids[codes[a:b]].tobytes(), codes[a:b].astype("<i4").tobytes(),
                 classes[codes[a:b]].astype("<i4").tobytes(), (found[c:d] - a * 2 * count).astype("<i4").tobytes(), total[c:d].tobytes())
                for a, b, c, d in zip(begins, ends, cuts, cuts[1:])],
                columns=["group", "block", "ids", "codes", "classes", "met", "times"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(x, dtype=np.int64) for x in group["ids"]]
        words, which = np.unique(np.concatenate(ids), return_inverse=True)
        sizes = np.array([*map(len, ids)])
        codes, classes, times = (np.concatenate([np.frombuffer(x, dtype="<i4") for x in group[c]]) for c in ("codes", "classes", "times"))
        met = np.concatenate([np.frombuffer(x, dtype="<i4") + np.int64(2 * count * at)
                              for x, at in zip(group["met"], np.cumsum(sizes) - sizes)])
        word, met = which[met // (2 * count)], met % (2 * count)
        if len(words) > 20_000:
            order = np.argsort(word, kind="stable")
            word, met, times = word[order], met[order], times[order]
        chosen = np.zeros(len(words), dtype=np.int64)
        for at in range(0, len(words), 20_000):
            some = slice(*np.searchsorted(word, [at, at + 20_000])) if len(words) > 20_000 else slice(None)
            n = min(20_000, len(words) - at)
            seen = np.bincount((word[some] - at) * (2 * count) + met[some], times[some], n * 2 * count).reshape(n, -1)
            # Where no neighbour has a class yet, words are spread over all.
            chosen[at:at + n] = FIRST + np.where(seen.any(axis=1), (seen @ suits).argmax(axis=1), words[at:at + n] % (count - FIRST))
        moved = chosen[which] != classes
        return pd.DataFrame({"block": np.repeat(group["block"].to_numpy(), sizes)[moved], "code": codes[moved], "class": chosen[which][moved]})

    met = bigrams.blocks.mapInPandas(meet, "group long, block long, ids binary, codes binary, classes binary, met binary, times binary")
    return for_blocks(met.groupBy("group").applyInPandas(choose, "block long, code int, class int"), "moved-words")


def _likelihood(pairs: np.ndarray) -> float:
    """The part of a token's mean log likelihood that depends on the classes."""
    f = lambda x: (x * np.log(np.maximum(x, 1e-12))).sum()
    return (f(pairs) - f(pairs.sum(axis=0)) - f(pairs.sum(axis=1))) / max(1.0, pairs.sum())


def word_classes(counts: DataFrame, words: str, bigrams: Bigrams, groups: int, classes: int | None = None,
                 frequent: int | None = None) -> tuple[WordClasses, np.ndarray]:
    """The classes of all words, and how often each class comes before another.
    Only the bigrams among the ``frequent`` most frequent words come to the
    driver.  By default, classes grow with the cube root of the number of
    repeated words, and there are at least two frequent words for each."""
    repeated = counts.where((F.col("word") != END) & (F.col("n") > 1)).count()
    classes = classes or max(CLASSES, round(repeated ** (1 / 3)))
    frequent = frequent or max(FREQUENT, 2 * classes)
    top = [r.id for r in counts.where((F.col("word") != END) & (F.col("n") > 1)).orderBy(F.desc("n"), "word").limit(frequent).collect()]
    by_id = np.argsort(np.array(top, dtype=np.int64))
    sorted_ids = np.array(top, dtype=np.int64)[by_id]

    def frequent_bigrams(batches):
        seen = np.zeros(len(top) ** 2, dtype=np.int64)
        for number, pairs in bigrams.read(batches):
            ids = np.concatenate([[-1], np.sort(of_block(words, number, ["id"])["id"].to_numpy(dtype=np.int64))])
            place = np.full(len(ids), -1)
            _, at, which = np.intersect1d(ids, sorted_ids, return_indices=True)
            place[at] = by_id[which]
            for before, own, times in pairs:
                known = (place[before] >= 0) & (place[own] >= 0)
                np.add.at(seen, place[before[known]] * len(top) + place[own[known]], times[known])
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"pair": found, "n": seen[found]})

    matrix = np.zeros((len(top), len(top)))
    found = bigrams.blocks.mapInPandas(frequent_bigrams, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix.flat[found["pair"].to_numpy()] = found["n"].to_numpy()
    start = exchange(matrix, classes) if top else []
    fixed = {i: int(c) + FIRST for i, c in zip(top, start)} | {r.id: ENDS for r in counts.where(F.col("word") == END).collect()}

    state = WordClasses(words, FIRST + classes, fixed)
    pairs = class_bigrams(bigrams, state)
    if repeated <= len(top):
        return state, pairs
    state = replace(state, moves=[move_words(bigrams, state, pairs, groups, None)])
    pairs = class_bigrams(bigrams, state)
    while True:
        before = _likelihood(pairs)
        for half in (0, 1):
            moved = replace(state, moves=[*state.moves, move_words(bigrams, state, pairs, groups, half)])
            after = class_bigrams(bigrams, moved)
            if _likelihood(after) > _likelihood(pairs):
                state, pairs = moved, after
        if _likelihood(pairs) - before < LEAST_GAIN:
            return state, pairs


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                classes: int | None = None, frequent: int | None = None) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (unigrams) and ``score``, both as log10 of
    the text's probability, and ``perplexity`` by token.  The model is learned
    from the rows where ``learn`` is true.

    Both scores spread their probability over the known words and one unseen
    word, each with 0.1 added to its count.  A missing text is just an end.
    Repeated rows are scored each; an empty table gives an empty result.
    """
    codes, block_words = encoded(docs, learn, id_col, text_col)
    # Each word is counted in one of its blocks, its home.
    counts = stored(block_words.groupBy("word").agg(F.sum("n").alias("n"), F.min("block").alias("home")).where("n > 0").withColumn(
        "id", F.monotonically_increasing_id()), "words", compression="zstd")
    words = for_blocks(block_words.select("block", "word", "code").join(counts, "word").select(
        "block", "word", "code", "id", "n", (F.col("home") == F.col("block")).alias("home")), "block-vocabulary", compression="zstd")
    bigrams = block_bigrams(codes, words)
    numbers = bigrams.blocks
    state, seen = word_classes(counts, words, bigrams, max(1, 2 * numbers.count()), classes, frequent)
    count = state.count

    def class_sizes(batches):
        for batch in batches:
            for number in batch["block"]:
                home = of_block(words, number, ["id", "home"]).sort_values("id")["home"].to_numpy(dtype=bool)
                own = np.bincount(state.of(number)[2][1:][home], minlength=count)
                yield pd.DataFrame({"class": np.arange(count), "words": own})

    distinct = np.zeros(count)
    for r in numbers.mapInPandas(class_sizes, "class int, words long").groupBy("class").agg(F.sum("words").alias("words")).collect():
        distinct[r["class"]] = r.words
    tokens = int(seen.sum())
    mass = seen.sum(axis=0) + SMOOTHING * (distinct + (np.arange(count) == RARE))
    whole = tokens + SMOOTHING * (distinct.sum() + 1)
    # A class that follows rarely leans on its share in the corpus.
    share = (seen.sum(axis=0) + SMOOTHING) / (seen.sum() + SMOOTHING * count)
    step = np.log10((seen + 5 * share) / (seen.sum(axis=1, keepdims=True) + 5))

    def score(batches):
        last = None
        for number, part in _by_block(batches):
            if number != last:
                _, n, of = state.of(number)
                last, places, base, emission = number, _places(words, number), np.log10((n + SMOOTHING) / whole), np.log10((n + SMOOTHING) / mass[of])
            found = []
            for text in part["codes"]:
                own = places.take(np.frombuffer(text, dtype="<i4"), mode="clip")
                after = of[own]
                before = np.concatenate([[ENDS], after[:-1]])
                found.append((len(own), int((own > 0).sum()), tokens, base[own].sum(), emission[own].sum() + step[before, after].sum()))
            result = pd.DataFrame(found, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
            result.insert(0, "doc_id", part["doc_id"].array)
            yield result

    kind = dict(codes.dtypes)["doc_id"]
    return codes.select("doc_id", "block", "codes").mapInPandas(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = fold(F.col("doc_id"), 10) != 0
    scores = score_texts(docs, learn)
    return scores.select("doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
