"""Jobs without reference SQL checked against brute-force versions on the real tables."""

import bz2
import gzip
import io
import math
import os
import zipfile

import numpy as np
import pandas as pd
import pytest

from quarry.plans import corpus, risk, tabular


def _pandas(tables, name):
    return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))


def test_flight_column_summary_matches_pandas(spark, sf001):
    rows = {r.summary: r for r in tabular.flight_column_summary(spark, sf001).collect()}
    counts = _pandas(sf001, "flight_counts")["count"].dropna()
    assert int(rows["count"]["count"]) == len(counts)
    assert float(rows["mean"]["count"]) == pytest.approx(counts.mean(), rel=1e-9)
    assert float(rows["stddev"]["count"]) == pytest.approx(counts.std(ddof=1), rel=1e-9)
    assert (int(rows["min"]["count"]), int(rows["max"]["count"])) == (counts.min(), counts.max())
    names = _pandas(sf001, "flight_counts")["dest_country_name"].dropna()
    assert rows["min"].dest_country_name == min(names, key=lambda s: s.encode("utf-8"))
    assert rows["mean"].dest_country_name is None


def test_feature_vectors_are_the_columns_in_order(spark, sf0001):
    train = _pandas(sf0001, "driver_train")
    cols = [c for c in train.columns if c not in ("id", "target")]
    got = {r.id: r.features for r in risk.driver_feature_vectors(spark, sf0001).collect() if r.split == "train"}
    assert len(cols) == 57 and cols[0] == "ps_ind_01" and cols[-1] == "ps_calc_20_bin"
    for _, row in train.head(50).iterrows():
        assert got[row["id"]] == [float(row[c]) for c in cols]


def test_pca_projection_matches_numpy_on_driver_tables(spark, sf001):
    train = _pandas(sf001, "driver_train")
    cols = [c for c in train.columns if c not in ("id", "target")]
    x = train[cols].to_numpy(dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    want = x @ vecs[:, :30]
    got = {r.id: r.pcs for r in risk.driver_pca_projection(spark, sf001).collect() if r.split == "train"}
    g = np.array([got[i] for i in train["id"]])
    for j in range(30):
        distinct = all(abs(vals[j] - vals[k]) > 1e-6 * abs(vals[j]) for k in (j - 1, j + 1) if 0 <= k < len(vals))
        if not distinct:
            continue
        sign = math.copysign(1.0, g[:, j] @ want[:, j])
        assert np.allclose(g[:, j], sign * want[:, j], rtol=1e-6, atol=1e-6 * np.abs(want[:, j]).max())


def _python_lines(data: bytes):
    text = data.decode("utf-8")
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def test_corpus_expansion_matches_python_decoding(spark, sf001):
    files = _pandas(sf001, "corpus_files")
    want_lines, want_members = [], []
    for path, content in zip(files["path"], files["content"]):
        name = path.rsplit("/", 1)[-1]
        try:
            if path.endswith(".bz2"):
                want_lines += [(name[:-4], i + 1, t) for i, t in enumerate(_python_lines(bz2.decompress(content)))]
            elif path.endswith(".gz"):
                want_lines += [(name[:-3], i + 1, t) for i, t in enumerate(_python_lines(gzip.decompress(content)))]
            elif path.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for m in zf.infolist():
                        if not m.filename.endswith("/"):
                            want_members += [(path, m.filename, i + 1, t)
                                             for i, t in enumerate(_python_lines(zf.read(m)))]
        except (OSError, EOFError, ValueError, zipfile.BadZipFile):
            pass
    got_lines = sorted(map(tuple, corpus.decompress_corpus_files(spark, sf001).collect()))
    got_members = sorted(map(tuple, corpus.extract_zip_members(spark, sf001).collect()))
    assert got_lines == sorted(want_lines)
    assert got_members == sorted(want_members)


def test_corpus_word_count_matches_python_counting(spark, sf001):
    import collections
    import re

    files = _pandas(sf001, "corpus_files")
    counts = collections.Counter()
    for path, content in zip(files["path"], files["content"]):
        texts = []
        try:
            if path.endswith(".bz2"):
                texts = _python_lines(bz2.decompress(content))
            elif path.endswith(".gz"):
                texts = _python_lines(gzip.decompress(content))
            elif path.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    texts = [t for m in zf.infolist() if not m.filename.endswith("/")
                             for t in _python_lines(zf.read(m))]
        except (OSError, EOFError, ValueError, zipfile.BadZipFile):
            texts = []
        for t in texts:
            counts.update(w.lower() for w in re.findall(r"[A-Za-z0-9]+", t))
    got = {r.word: r.n for r in corpus.corpus_file_word_count(spark, sf001).collect()}
    assert got == dict(counts)


def test_risk_scoring_run_writes_model_scores_and_report(spark, sf0001, scratch):
    import json

    out = os.path.join(scratch, "risk")
    scores = risk.risk_scoring_run(spark, sf0001, k=5, folds=3, reg_params=(0.01,), max_iters=(5,), output_dir=out)
    test_ids = set(_pandas(sf0001, "driver_test")["id"])
    rows = scores.collect()
    assert sorted(r.id for r in rows) == sorted(test_ids)
    assert all(0.0 <= r.target <= 1.0 for r in rows)
    run = os.path.join(out, os.listdir(out)[0])
    assert {"model", "scores", "candidates", "report"} <= set(os.listdir(run))
    csv = pd.concat(pd.read_csv(os.path.join(run, "scores", f)) for f in os.listdir(os.path.join(run, "scores"))
                    if f.endswith(".csv"))
    assert list(csv.columns) == ["id", "target"] and len(csv) == len(test_ids)
    report_dir = os.path.join(run, "report")
    report = json.loads("".join(open(os.path.join(report_dir, f)).read() for f in os.listdir(report_dir)
                                if f.startswith("part-")))
    assert set(report["training_areas"]) == {"cross_validated", "holdout"}
    assert all(0.0 <= a <= 1.0 for areas in report["training_areas"].values() for a in areas.values())
    assert report["labels"][0] in ("0", "1")
