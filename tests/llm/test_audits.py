from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from corpus import documents
from pyspark.sql import functions as F

from lexspark.llm import fill_in_middle, filter_audit, vantage_trees


# ------------------------------------------------------------------ fill in the middle
def test_middles_are_cut_by_code_points(docs):
    rows = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(documents()) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    texts = {d[0]: d[1] or "" for d in documents()}
    for r in rows:
        text = texts[r["doc_id"]]
        digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        a, b = sorted(int(digest[i : i + 8], 16) % (len(text) + 1) for i in (0, 8))
        p, m, s = text[:a], text[a:b], text[b:]
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}
        assert (r["n"], r["output"], r["back"]) == (len(text), want[r["form"]], text)
        assert r["prefix_units"] == (None if r["form"] == "plain" else a)


def test_middles_of_words_long_texts_and_odd_ones(spark):
    texts = ["ab cd  ef " * 3, "😀a" * 300_000, "has <S> inside", "ends with <", "$1 \\ $0", "\n\r\n x", None]
    df = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    for unit in (fill_in_middle.CODE_POINT, r"\S+\s*"):
        rows = fill_in_middle.fill_in_middle(df, rate=100, unit=unit).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
        assert {r["doc_id"] or 0: r["back"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
        assert [r["form"] for r in rows if r["text"] in ("", texts[2])] == ["plain", "plain"]
    assert {r["doc_id"]: r["n"] for r in rows}[None] == 9


# ------------------------------------------------------------------ filter audit
def test_audit_matches_running_the_filters(spark):
    rows = [(i, "en" if i % 3 else "", i % 4 == 0, i % 5 == 0) for i in range(60)]
    fails = {"x": {i for i in range(60) if i % 2}, "y": {i for i in range(30)}, "z": {7, 8, 61}}
    docs = spark.createDataFrame(rows, "doc_id long, part string, good boolean, toxic boolean")
    failing = {n: spark.createDataFrame([(i,) for i in ids], "doc_id long") for n, ids in fails.items()}
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(docs, failing).collect()}
    assert len(got) == 2 * 6 * 3
    total = {}
    for part, order in itertools.product(("en", ""), itertools.permutations("xyz")):
        left = {r[0]: r for r in rows if r[1] == part}
        for step, name in enumerate(order, 1):
            gone = {i for i in left if i in fails[name]}
            r = got[part, "".join(order), step]
            own = {i for i in fails[name] if i < 60 and rows[i][1] == part}
            assert (r["removed"], r["redundant"]) == (len(gone), len(own) - len(gone))
            assert (r["good_lost"], r["toxic_lost"]) == (sum(left[i][2] for i in gone), sum(left[i][3] for i in gone))
            assert r["unique_fails"] == len(own - set().union(*(ids for n, ids in fails.items() if n != name)))
            left = {i: v for i, v in left.items() if i not in gone}
            assert r["kept"] == len(left)
            total[part, name] = total.get((part, name), 0) + len(gone)
    assert all(r["shapley"] == total[part, order[step - 1]] for (part, order, step), r in got.items())


def test_failing_ids_of_odd_documents(docs, no_docs):
    got = {n: sorted(r[0] for r in ids.collect()) for n, ids in filter_audit.failing_ids(docs).items()}
    split, first, want = re.compile(r"[^\x20\x09-\x0D]+"), {}, {n: set() for n in "ABCDE"}
    for doc_id, text, *_ in documents():
        text = text or ""
        words = split.findall(text)
        tests = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), first.setdefault(text, doc_id) != doc_id)
        for n, failed in zip("ABCDE", tests):
            want[n] |= {doc_id} if failed else set()
    assert got == {n: sorted(ids) for n, ids in want.items()}
    assert all(ids.isEmpty() for ids in filter_audit.failing_ids(no_docs).values())


def test_documents_without_an_id_are_audited(spark):
    docs = spark.createDataFrame([(None, "A!", None, 1), (5, "A!", "en", 1), (5, "A!", "en", 1)], "doc_id long, text string, lang string, quality int")
    labels = spark.createDataFrame([(None, 1, None), (5, 0, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(filter_audit.labelled(docs, labels), filter_audit.failing_ids(docs)).filter("filter_order = 'EABCD' AND step = 1").collect()
    assert {r["part"]: (r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in rows} == {"": (1, 0, 0, 0), "en": (0, 2, 0, 2)}


# ------------------------------------------------------------------ nearest neighbours
def brute_force(rows: list[tuple], asked: set[int], k: int) -> dict:
    usable = [(i, np.array(v, float) / max(map(abs, v))) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in usable:
        if i in asked:
            scores = [(-(v @ w) / np.sqrt((v @ v) * (w @ w)), j) for j, w in usable if j != i and len(w) == len(v)]
            out[i] = [(j, pytest.approx(-s, abs=1e-12)) for s, j in sorted((round(s, 12), j) for s, j in scores)[:k]]
    return {i: found for i, found in out.items() if found}


def test_nearest_vectors_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_ROWS", 16)
    pick = np.random.default_rng(5)
    near = pick.normal(size=(20, 8))
    rows = [(i, (near[i % 20] + 0.05 * pick.normal(size=8)).tolist()) for i in range(600)]
    # A third of the vectors are equal, some are scaled copies, and some have no direction.
    rows += [(1000 + i, [1.0, 2.0, *[0.0] * 5, 0.5]) for i in range(300)] + [(2000 + i, [2.0, 4.0, *[0.0] * 5, 1.0]) for i in range(3)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [1.0] * 7 + [None]), (3004, [float("nan")] * 8), (3005, [float("inf")] * 8), (None, [1.0] * 8), (3006, [1.0, 2.0]), (3007, [1.0, 2.5]), (3008, [1e-200] * 8)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, shard string").repartition(4)
    asked = {i for i, _ in rows if i is not None and i % 7 == 0} | set(range(3000, 3009))
    index = vantage_trees.build_index(df, shard_rows=200)
    got: dict = {}
    for r in vantage_trees.nearest(index, df.filter(df.vec_id.isin(asked)), 5, block=50).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute_force(rows, asked, 5)
    assert got.keys() == want.keys() and all(want[i] == got[i] for i in want)


def test_relaxed_search_still_finds_most(spark):
    rows = [(i, v.tolist(), None) for i, v in enumerate(np.random.default_rng(1).normal(size=(2000, 32)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    index, asked = vantage_trees.build_index(df), df.filter("vec_id % 20 = 0")
    exact, relaxed = (vantage_trees.nearest(index, asked, factor=f).select("query_id", "vec_id") for f in (1.0, 3.0))
    assert exact.intersect(relaxed).count() >= 0.9 * exact.count()


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vantage_trees.nearest(vantage_trees.build_index(none), none).isEmpty()
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert vantage_trees.nearest(vantage_trees.build_index(one), one).isEmpty()
    assert vantage_trees.nearest(vantage_trees.build_index(none), one).isEmpty()
