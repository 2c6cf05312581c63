from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from corpus import WORDS, documents, prose
from pyspark.sql import functions as F

from lexspark.llm import decontamination, near_duplicates, quality, redaction, repeats, secret_scan

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return SPACES.findall(text or "")


def test_quality_counts(docs):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in documents():
        own = words(text)
        runs = list(zip(own, own[1:], own[2:]))
        often, covered = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                covered |= {i, i + 1, i + 2}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))
        assert r["base_failed"] == (len(own) < 50 or 2 * len(covered) > len(own))
    assert got[0]["text"] == documents()[0][1]


def test_quality_rejects_text_unlike_its_language(spark):
    plain = [(i, f"the {' of the '.join(prose(i, 80).split())}." if i % 2 else prose(i, 300), "en") for i in range(40)]
    odd = [(100, " ".join(f"{w.upper()}!!" for w in prose(5, 300).split()), "en"), (101, " ".join(f"{i}$$$" for i in range(400)), "en")]
    got = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame([*plain, *odd], "doc_id long, text string, lang string")).collect()}
    assert not any(got[i]["kept"] for i in (100, 101)) and got[100]["class_distance"] > got[2]["class_distance"]


def test_common_words_of_any_language(spark):
    """The common words come from the texts themselves; the language here is made up."""
    common = [f"k{a}" for a in "abcdefgh"]
    text = lambda i, often: " ".join(common[k % 8] if k % 16 < 8 * often else f"word{'xyz'[k % 3]}{i}q{k}" for k in range(320))
    rows = [*((i, text(i, 1), "xx") for i in range(30)), (30, text(30, 0), "xx"), (31, text(31, 2), "xx"), (32, None, "xx"), (33, "few words", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    top = {r["lang"]: r["_top_words"] for r in quality.language_references(docs).collect()}
    assert top == {"xx": top["xx"]} and set(common) <= set(top["xx"][:8])
    got = {r["doc_id"]: r["word_distance"] for r in quality.judge(docs).collect()}
    assert max(got[i] for i in range(30)) < 0.1 < 0.3 < min(got[30], got[31]) and got[32] is None and got[33] is None


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    sets = {}
    for doc_id, text, *_ in documents():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_scattered_edits_make_another_text(spark):
    """12 edits in 300 words leave 85 % of the word pairs, but only 66 % of the runs of five words."""
    base = [f"w{i}" for i in range(300)]
    other = [f"new{i}" if i % 25 == 12 else w for i, w in enumerate(base)]
    close = [f"new{i}" if i == 12 else w for i, w in enumerate(base)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((base, other, close))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(df).collect()) == [0, 1]
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(df, 2).collect()) == [0]


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Many edits of one text: most pairs are too far apart, so links depend on the right partners being compared."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    from corpus import edited

    base = prose(3, 150)
    rows = [(i, edited(base, i, 4 + i % 9)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(df, 2).collect()} == root


def test_repeats_match_a_plain_search(docs):
    seen, want = {}, {}
    for doc_id, text, *_ in sorted(set(documents())):
        own = words(text)
        gone = set()
        for i in range(len(own) - 19):
            if seen.setdefault(tuple(own[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + 20))
        want[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(documents())
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want


@pytest.mark.parametrize("phrase", [1, 5, 14])
def test_short_loops_are_found_at_any_place(spark, phrase):
    """A phrase that loops for 21 words more than its length, after 0 to 63 other words; each text has 128 words of its own."""
    rows = []
    for i in range(64):
        own = [f"t{i}w{k}" for k in range(128)]
        own[i : i + phrase + 21] = [f"t{i}loop{k % phrase}" for k in range(phrase + 21)]
        rows.append((i, " ".join(own)))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {i: 21 for i in range(64)}


def test_benchmark_passages(spark, docs):
    texts = [d[1] for d in documents()]
    items = [(1, " ".join(texts[5].upper().split()[10:40])), (2, "silver word nowhere"), (3, None), (4, "word"), (None, texts[6]), (5, f"{WORDS[3]}-{' '.join(texts[8].split()[:12])}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for block in (2, 100):
        got = {r["doc_id"]: r for r in decontamination.find_benchmark_passages(docs, benchmark, block_items=block).collect()}
        for doc_id, text, *_ in documents():
            own, hit, found = split.findall(lower(text)), set(), set()
            for item, passage in items:
                query = split.findall(lower(passage))
                size = min(10, len(query))
                for q in range(len(query) - size + 1 if query else 0):
                    for i in range(len(own) - size + 1):
                        if own[i : i + size] == query[q : q + size]:
                            hit |= set(range(i, i + size))
                            found.add(item)
            r = got[doc_id]
            assert (r["n_words"], r["n_hit"], {m["item_id"] for m in r["matches"]}) == (len(own), len(hit), found)
            assert {i for h in r["hits"] for i in range(h["start"], h["stop"])} == hit


@pytest.mark.parametrize("block", [7, 100])
def test_frequent_benchmark_words(spark, block):
    """Items of one word, and repeated items, give one match each, however often they occur."""
    text = " ".join(f"w{i % 60} w{i % 50}" for i in range(20_000))
    words = text.split()
    passage = " ".join(words[100:130])
    windows = {tuple(words[i : i + 10]) for i in range(100, 121)}
    hit = {i for i, w in enumerate(words) if int(w[1:]) < 50} | {i + k for i in range(len(words)) if tuple(words[i : i + 10]) in windows for k in range(10)}
    items = [*((i, f"W{i}") for i in range(50)), (50, passage), (51, passage)]
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_items=block)
    for r in found.collect():
        longest = {m["item_id"]: m["stop"] - m["start"] for m in r["matches"]}
        assert len(r["matches"]) == 52 and longest == {**dict.fromkeys(range(50), 1), 50: 30, 51: 30}
        assert r["n_hit"] == len(hit)


# Invented credentials in the form that the rules look for.
SECRETS = [
    (1, "a.txt", "x password = 'hunter2hunter2' y token:abc"),
    (2, "b.txt", "x password = 'hunter2hunter2' y token:abc"),
    (3, "b.txt", f"😀 key AKIA{'Q7' * 9} and {'0af9' * 8}; API_KEY={'ab12' * 7}"),
    (4, None, None),
    (5, "c.txt", "token:token: abcdefgh"),
]


def test_secret_ledger_scans_each_content_once(spark, scratch):
    versions = spark.createDataFrame(SECRETS, "version long, path string, text string")
    ledger = secret_scan.open_ledger(spark, f"{scratch}/ledger")
    secret_scan.scan_versions(versions.filter("version < 3"), ledger)
    assert spark.read.parquet(f"{ledger}/scans").count() == 3
    secret_scan.scan_versions(versions, ledger)
    scans = spark.read.parquet(f"{ledger}/scans")
    assert scans.count() == scans.distinct().count() == 12
    found = {r["blob"]: [(s["rule"], s["start"], s["stop"]) for s in r["spans"]] for r in secret_scan.findings_by_blob(spark, ledger).collect()}
    blobs = {r["version"]: r["blob"] for r in versions.withColumn("blob", secret_scan.blob_of()).collect()}
    assert found[blobs[1]] == [("assign", 2, SECRETS[0][2].index("' y"))]
    text = SECRETS[2][2]
    assert [(k, text[a:b]) for k, a, b in found[blobs[3]]] == [("access", f"AKIA{'Q7' * 9}"), ("hex", "0af9" * 8), ("assign", f"API_KEY={'ab12' * 7}"), ("hex", "ab12" * 7)]
    assert blobs[4] not in found and blobs[5] not in found


def test_redaction(spark):
    got = {r["version"]: r["text"] for r in secret_scan.redact_documents(spark.createDataFrame(SECRETS, "version long, path string, text string")).collect()}
    assert got[1] == "x [secret]' y token:abc" and got[3] == "😀 key [secret] and [secret]; [secret]" and got[4] is None and got[5] == SECRETS[4][2]


def test_many_secrets_in_one_text(spark):
    # Invented secrets, about two million characters.
    df = spark.createDataFrame([("".join(f"é {i} token: abcdef{i} |" for i in range(50_000)),)], "text string")
    assert secret_scan.redact_documents(df).first()["text"] == "".join(f"é {i} [secret] |" for i in range(50_000))


def test_spans_that_overlap_share_a_mark(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "PART", 3)
    text, rows = "".join(chr(97 + i % 26) for i in range(200)) + "é😀", []
    for seed in range(30):
        pick = random.Random(seed)
        starts = sorted(pick.randrange(200) for _ in range(pick.randrange(25)))
        rows.append((seed, text, [(a, min(202, a + pick.randrange(1, 20))) for a in starts]))
    df = spark.createDataFrame(rows, f"seed int, text string, spans {secret_scan.SPANS}")
    got = {r["seed"]: r["out"] for r in df.select("seed", secret_scan.redact(F.col("text"), F.col("spans"), "#").alias("out")).collect()}
    for seed, text, spans in rows:
        at, out = 0, ""
        for start, stop in spans:
            out += text[at:start] + "#" if start >= at else ""
            at = max(at, stop)
        assert got[seed] == out + text[at:]


def test_assigned_secrets_are_marked(spark):
    # Invented credentials, and texts that only look like some.
    texts = {
        "access_TOKEN = 'abc$1234' end": ("access_TOKEN = '[SECRET]' end", 1),
        'x password": "hunter2hunter2", api-key:\n12345678': ('x password": "[SECRET]", api-key:\n[SECRET]', 2),
        "secret: password passwd=1234567 token=abcdefgh": ("secret: password passwd=1234567 token=abcdefgh", 0),
        "token=password=abc12345": ("token=[SECRET]", 1),
        "secret:token:1 apikey==éééééé7": ("secret:token:1 apikey=[SECRET]", 1),
        None: (None, 0),
        "": ("", 0),
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    once = redaction.redact_assigned(df)
    assert [(r["text"], r["secrets"]) for r in once.orderBy("doc_id").collect()] == list(texts.values())
    assert redaction.redact_assigned(once).agg({"secrets": "sum"}).first()[0] == 0
    assert redaction.redact_assigned(df, "$0\\").filter("doc_id = 3").first()["text"] == "token=$0\\"


@pytest.mark.parametrize("job", [quality.judge, near_duplicates.near_duplicates, repeats.remove_repeats, secret_scan.redact_documents, lambda d: decontamination.find_benchmark_passages(d, d.select(d.doc_id.alias("item_id"), "text"))])
def test_no_rows(no_docs, job):
    assert job(no_docs).count() == 0
