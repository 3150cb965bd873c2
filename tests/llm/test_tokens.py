import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack, packed_documents, token_ids
from quarry.llm.token_files import count_tokens, document_token_counts, write_token_files
from quarry.llm.tokens import TokenEncoder, vocabulary_path
from quarry.tables import read_table

# All texts here are made up for the tests.
ODD = [None, "", " ", "a", "É  x\n\n\ty 's 12!", "<|endoftext|>", "日本語 emoji 🙂", "\u0000 ", "long " * 30_000]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(vocabulary_path())


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library(spark, sf0001, encoder, plain):
    texts = ODD + [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]
    for text in texts:
        assert encoder.encode(text, 1).tolist() == plain(text) + [1]


def test_special_tokens_equal_the_librarys_default():
    library, encoder = Tokenizer.from_file(vocabulary_path()), TokenEncoder(vocabulary_path(), special_tokens=True)
    for text in [*ODD, "one<|endoftext|> two", " <|endoftext|><|endoftext|>\n", "<|endoftext|"]:
        assert encoder.encode(text, 1).tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_packed_documents_have_special_tokens(spark, scratch):
    spark.createDataFrame([(1, "web", "one<|endoftext|>two")], "doc_id long, source string, text string").write.parquet(
        f"{scratch}/documents.parquet")
    ids = Tokenizer.from_file(vocabulary_path()).encode("one<|endoftext|>two", add_special_tokens=False).ids + [1]
    assert [(r.doc_tokens, r.ids_crc32) for r in packed_documents(spark, scratch).collect()] == [
        (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))]


def documents(spark, rng, n=150):
    rows = [(i, t, f"s{i % 2}", 0) for i, t in enumerate(ODD)]
    rows += [(100 + i, "word " * rng.randint(0, 700), rng.choice(["big", "big", "big", "small", None]), 0) for i in range(n)]
    rows += [rows[-1]] * 3
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(5)


def check_pieces(pieces, rows, plain, sequence):
    """Every token lies in exactly one piece, and sequences have no gap."""
    expected, found = {}, {}
    for doc, text, *_ in rows:
        expected.setdefault(doc, []).append(plain(text) + [1])
    for p in pieces:
        assert len(token_ids(p.ids)) == p.length > 0 and p.ids_crc32 == zlib.crc32(p.ids)
        found.setdefault(p.doc_id, []).append(p)
    assert found.keys() == expected.keys()
    for doc, copies in expected.items():
        tokens = sum(([(p.start + i, t) for i, t in enumerate(token_ids(p.ids).tolist())] for p in found[doc]), [])
        assert sorted(tokens) == sorted((i, t) for c in copies for i, t in enumerate(c))
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= sequence
    return ends


def test_packing_round_trip_and_mixture(spark, encoder, plain):
    rows, docs = documents(spark, random.Random(1))
    pieces = pack(docs, encoder, sequence=512, slots=8).collect()
    ends = check_pieces(pieces, rows, plain, 512)
    total = sum(p.length for p in pieces)
    assert len(ends) <= total / 512 + 5  # only the last slice of each source can be short
    for source in ("big", "small"):
        share = sum(p.length for p in pieces if p.source == source) / total
        for upto in range(5, len(ends) - 5):
            served = sum(p.length for p in pieces if p.source == source and p.sequence_id < upto)
            assert abs(served - share * upto * 512) <= 3 * 64


def test_packing_follows_targets_until_a_source_runs_dry(spark, encoder, plain):
    rows = [(i, "word " * 500, "a" if i % 2 else "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = pack(docs, encoder, targets={"a": 3, "b": 1}, sequence=256, slots=8).collect()
    check_pieces(pieces, rows, plain, 256)
    early = [p for p in pieces if p.sequence_id < 40]
    assert abs(sum(p.length for p in early if p.source == "a") / (40 * 256) - 0.75) < 0.02


def test_packing_an_empty_table(spark, encoder):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string"), encoder).count() == 0


@pytest.mark.parametrize("block", [2, 64, 8 << 20])
def test_separators_across_blocks(spark, tmp_path, block):
    rng = np.random.default_rng(block)
    files, expected = [], {}
    for i, lengths in enumerate(([3, 0, 0, 70, 1], [200], [], [5, 4])):
        parts = [np.append(rng.integers(0, 50_000, n), 50256) for n in lengths]
        ids = np.concatenate([*parts, [7, 7] if i == 3 else []]).astype("<u2")
        (tmp_path / f"{i}.bin").write_bytes(ids.tobytes())
        files.append((f"{i}.bin", 2 * len(ids)))
        expected |= {(f"{i}.bin", k): (n, True) for k, n in enumerate(lengths)}
    expected["3.bin", 2] = (2, False)
    found = count_tokens(spark.createDataFrame(files, "file string, bytes long"), str(tmp_path), block_bytes=block)
    assert {(r.file, r.ordinal): (r.n_tokens, r.complete) for r in found.collect()} == expected


def test_counts_of_written_files(spark, scratch, encoder, plain):
    rows, docs = documents(spark, random.Random(2), 40)
    manifest = write_token_files(docs, f"{scratch}/tokens", encoder)
    counts = count_tokens(manifest.where("bytes is not null"), f"{scratch}/tokens", block_bytes=1000)
    found = manifest.where("ordinal >= 0").join(counts, ["file", "ordinal"]).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((r[0], len(plain(r[1]))) for r in rows)


def test_count_query(spark, sf0001, plain):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    found = document_token_counts(spark, sf0001).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((r.doc_id, len(plain(r.text))) for r in docs)
