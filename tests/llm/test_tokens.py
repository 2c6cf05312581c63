from __future__ import annotations

import cProfile
import zlib

import numpy as np
import pytest
from corpus import documents
from tokenizers import Tokenizer

import corpus_pipeline
from lexspark.llm import packing
from lexspark.llm.token_archive import Coder, read_token_archive, scaled_frequencies, write_token_archive
from lexspark.llm.tokens import PieceEncoder, tokenizer_definition

PLAIN = Tokenizer.from_str(tokenizer_definition())


def ids_of(text: str | None) -> np.ndarray:
    return np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_special_tokens_in_texts_become_their_ids():
    end = "<|endoftext|>"
    texts = ["one two", f"{end}", f"a {end} b\n{end}{end} c", "", "<|endof", "text|> x", f"so {end[:-1]} {end}", "last"]
    raw = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, begin = PieceEncoder(tokenizer_definition()).encode(np.frombuffer(raw, np.uint8), offsets, 2)
    assert [p.tolist() for p in np.split(ids, begin[1:-1])] == [ids_of(t).tolist() for t in texts]


def test_new_pieces_cost_few_steps_each():
    """Most texts hold many words that no earlier one has, so what Python does for each of them decides the time."""
    pieces = [f" w{i:x}q".encode() for i in range(30_000)] + [b"\r\n", b" a\tb", b"  ", " \u3000é".encode()]
    coder, profile = PieceEncoder(tokenizer_definition()), cProfile.Profile()
    ids, *_, lengths = profile.runcall(coder.encode_pieces, pieces)
    assert sum(entry.callcount for entry in profile.getstats()) < 5 * len(pieces)
    assert lengths.tolist() == [len(ids_of(p.decode())) - 1 for p in pieces] and len(ids) == lengths.sum()


@pytest.mark.parametrize("n", [1, 7, 8, 1000, 5001])
def test_coder_round_trip_and_random_access(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 997
    coder = Coder(scaled_frequencies(np.bincount(ids)), lanes=8, checkpoint=16)
    states, positions, stream = coder.encode(ids)
    assert (coder.decode(n, states, positions, stream) == ids).all()
    for first, stop in ((0, 1), (n // 2, n), (n - 1, n), (n // 3, n // 2)):
        assert (coder.decode(n, states, positions, stream, first, stop) == ids[first:stop]).all()


def test_frequencies_keep_every_id():
    counts = np.array([10**9, 0, 1, 1, 5])
    scaled = scaled_frequencies(counts, 3)
    assert scaled.sum() == 8 and ((scaled > 0) == (counts > 0)).all()


def test_archive_gives_back_all_ids_in_order(spark, docs, scratch):
    write_token_archive(docs, f"{scratch}/archive", block_tokens=500)
    rows = sorted(read_token_archive(spark, f"{scratch}/archive").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(d[0] for d in documents())
    texts, start = {d[0]: d[1] for d in documents()}, 0
    for r in rows:
        want = ids_of(texts[r["doc_id"]])
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(want), want.tobytes())
        start += len(want)


def test_archive_of_nothing(spark, no_docs, scratch):
    write_token_archive(no_docs, f"{scratch}/archive")
    assert read_token_archive(spark, f"{scratch}/archive").count() == 0


def test_packing_is_gapless_and_near_its_bound(docs):
    rows = packing.pack(packing.token_pieces(docs, 64), 64, group_pieces=15).collect()
    texts = {d[0]: ids_of(d[1]) for d in documents()}
    fill: dict[int, list] = {}
    for r in rows:
        ids = texts[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert bytes(r["ids"]) == ids.tobytes() and (r["length"] == 64 or r["piece"] == 0)
        fill.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in fill.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r["length"] for r in rows) == sum(len(texts[d[0]]) for d in documents())
    assert len(fill) <= packing.lower_bound(np.array([r["length"] for r in rows]), 64) + 2


def test_training_sequences_hold_all_tokens(spark, docs, scratch):
    """The last stage gives the ids of every document; the job's checksums are those of the same pieces."""
    texts = {d[0]: ids_of(d[1]) for d in documents()}
    own: dict[int, dict] = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, scratch).collect():
        own.setdefault(r["doc_id"], {})[r["start"]] = bytes(r["ids"])
    assert {i: b"".join(x for _, x in sorted(parts.items())) for i, parts in own.items()} == {i: ids.tobytes() for i, ids in texts.items()}
    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in packing.packed_documents(spark, scratch).collect():
        assert r["ids_crc32"] == zlib.crc32(own[r["doc_id"]][r["start"]])


def test_packing_nothing(no_docs):
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0


def test_bound_never_exceeds_the_packing():
    pick = np.random.default_rng(1)
    for _ in range(200):
        lengths = pick.integers(1, 21, pick.integers(1, 60))
        bins, _ = packing.best_fit_decreasing(lengths, 20)
        assert -(-lengths.sum() // 20) <= packing.lower_bound(lengths, 20) <= bins.max() + 1
