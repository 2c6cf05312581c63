from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

import pytest
from corpus import documents

from lexspark.llm import chat, shards, warc


def test_shards_share_the_mixture(spark, docs, no_docs):
    rows = [(i % 900, "big" if i % 3 else f"s{i % 5}") for i in range(1000)]
    got = shards.assign_shards(spark.createDataFrame(rows, "id long, source string"), "id", "source", 7).collect()
    assert sorted((r["id"], r["source"]) for r in got) == sorted(rows)
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s in range(7) for i in range(sizes[s])]
    for source in {r[1] for r in rows}:
        own = Counter(r["shard"] for r in got if r["source"] == source)
        assert max(own.values()) - min(own[s] for s in range(7)) <= 3
    odd = shards.assign_shards(docs.select("doc_id", "source"), "doc_id", "source", 40).collect()
    assert len(odd) == len(documents()) and max(Counter(r["shard"] for r in odd).values()) == 1
    assert shards.assign_shards(no_docs.select("doc_id", "source"), "doc_id", "source").count() == 0


def test_warc_round_trip_with_any_split(spark, scratch):
    # Made up to mislead a reader: payloads that hold gzip magic numbers and record headers.
    trap = "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 90
    pages = [(1, "http://a.example/1", "x" * 2000), (2, None, "x" * 2000), (3, "u\r\nv", "x" * 999), (4, "u", "x" * 999), (5, "u", None), (6, "u", trap), (7, "u", trap), (2, None, "x" * 2000), (8, "é", "ü" * 700)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/warc")
    want = []
    for page, url, html in pages:
        data = (html or "").encode()
        last = max(p for p, _, h in pages if h == html) if len(data) >= 1000 else page
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "response" if last == page else "revisit", None if last == page else last, data if last == page else b""))
    for split in (7, 100, 1 << 20):
        rows = warc.read_warc(spark, f"{scratch}/warc", split).collect()
        assert sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], bytes(r["payload"])) for r in rows) == sorted(want)


def standard_record(kind: str, name: str, body: bytes, digest: str = "") -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nwarc-target-uri:http://a.example/{name}\r\nContent-Type: application/http; msgtype=response\r\n{digest}Content-Length: {len(body)}\r\n\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n")


def test_archives_of_other_writers(spark, scratch):
    # Made up for the test: a request and two responses, as crawlers store them.
    answer = lambda text: b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + text
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'one').digest()).decode()}\r\n"
    parts = [standard_record("request", "0", b"GET / HTTP/1.1\r\n\r\n"), standard_record("response", "1", answer(b"one"), digest), standard_record("response", "2", answer(b"two"))]
    os.makedirs(f"{scratch}/crawl")
    with open(f"{scratch}/crawl/a.warc.gz", "wb") as f:
        f.write(b"".join(parts))
    for path in (f"{scratch}/crawl", f"file:{scratch}/crawl/*.gz"):
        rows = warc.read_archives(spark, path, 100).orderBy("url").collect()
        assert [(r["record_type"], r["url"][-1], r["page_id"], bytes(r["payload"])) for r in rows] == [("request", "0", None, b""), ("response", "1", None, b"one"), ("response", "2", None, b"two")]
        assert [r["payload_digest"] for r in rows[1:]] == [hashlib.sha1(x).hexdigest() for x in (b"one", b"two")]


@pytest.mark.parametrize("split", [50, 1 << 20])
def test_damage_is_an_error(spark, scratch, split):
    """Deliberately damaged: in the header, in the middle or at the end of one of five records, or cut off."""
    parts = [standard_record("response", str(i), b"x: y\r\n\r\n" + os.urandom(90)) for i in range(5)]
    whole = b"".join(parts)
    for record in (0, 2, 4):
        start = sum(map(len, parts[:record]))
        for i, at in enumerate((start, start + len(parts[record]) // 2, start + len(parts[record]) - 6)):
            os.makedirs(f"{scratch}/{record}-{i}-{split}")
            with open(f"{scratch}/{record}-{i}-{split}/a.warc.gz", "wb") as f:
                f.write(whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1 :])
            with pytest.raises(Exception, match="WARC record"):
                warc.read_archives(spark, f"{scratch}/{record}-{i}-{split}", split).collect()
    os.makedirs(f"{scratch}/cut-{split}")
    with open(f"{scratch}/cut-{split}/a.warc.gz", "wb") as f:
        f.write(whole[:-20])
    with pytest.raises(Exception, match="damaged or cut off"):
        warc.read_archives(spark, f"{scratch}/cut-{split}", split).collect()


def test_paths_in_the_forms_of_spark(monkeypatch):
    seen = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Stub", (), {"from_uri": staticmethod(lambda uri: seen.append(uri))}))
    for path in ("s3a://bucket/a b", "s3n://bucket/x", "hdfs://host:8020/x"):
        warc._open(path)
    assert seen == ["s3://bucket/a b", "s3://bucket/x", "hdfs://host:8020/x"]
    assert {warc._open(p)[1] for p in ("/a/b", "file:/a/b", "file:///a/b")} == {"/a/b"}


def test_no_pages(spark, scratch):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert warc.read_warc(spark, f"{scratch}/warc").count() == 0


# Invented chat turns: 1 to 3 are snapshots of one conversation, 4 equals 3, 5 only begins alike.
TURNS = [
    *((1, t, r, x) for t, r, x in [(0, "user", "hi")]),
    *((2, t, r, x) for t, r, x in [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>")]),
    *((k, t, r, x) for k in (3, 4) for t, r, x in [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (5, "user", None)]),
    *((5, t, r, x) for t, r, x in [(0, "user", "hi"), (1, "assistant", "bye")]),
    (5, 1, "assistant", "bye"),
    (6, None, None, ""),
    (None, 0, "user", "lost"),
]


def test_only_the_longest_snapshots_stay(spark):
    schema = "conv_id long, turn long, role string, text string"
    got = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in chat.format_conversations(spark.createDataFrame(TURNS, schema)).collect()}
    say = lambda *turns: "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for r, x in turns)
    assert got == {
        3: (3, 2, say(("user", "hi"), ("assistant", "hello "), ("user", ""))),
        5: (2, 1, say(("user", "hi"), ("assistant", "bye"))),
        6: (1, 1, say(("", ""))),
    }
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0
