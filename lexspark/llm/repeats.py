"""Removal of passages that occur earlier in the corpus, by seed and extend.

Seeds are winnowed anchors: of any ``SPAN`` words in a row, the run of
``SEED`` words with the smallest hash.  Equal passages of ``SPAN`` words have
equal anchors, so an anchor that occurs only once lies in no repeat.  Around
the others, all spans that hold the anchor are compared whole; overlapping
repeats join to maximal ones.  The first occurrence stays: smallest doc_id,
then earliest start.

Texts are shuffled once, by document; every step reads that same exchange.
Between the steps go narrow rows that tell a document what is its own: the
contents it is the first to have, the anchors that nobody else has, and the
spans that start in it first.  These come from plain minimums and counts, which
are combined before each shuffle, so no anchor or span is too frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import text_or_empty
from .words import Words, mix, range_hashes, slices, spread, window_hashes

SPAN = 20
SEED = 6


def anchors(words: np.ndarray, first: np.ndarray, span: int = SPAN, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of spans with the same anchor: text number, the anchor's hash, the first span's start in the text, and the run's length."""
    seeds = span - seed + 1
    grams = window_hashes(words, seed)
    if len(grams) < seeds:
        return (np.empty(0, np.int64),) * 4
    # Of equal hashes the leftmost counts: then equal spans have their anchors at equal distances, also where they overlap.
    least, place, width = grams, np.arange(len(grams)), 1
    while width < seeds:
        step = min(width, seeds - width)
        place = np.where(least[step:] < least[:-step], place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        width += step
    text = np.searchsorted(first, np.arange(len(least)), "right") - 1
    at = np.flatnonzero(np.arange(len(least)) + span <= first[text + 1])
    least, place, text = least[at], place[at], text[at]
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    runs = np.diff(np.append(begin, len(at)))
    return text[begin], least[begin].astype(np.int64), at[begin] - first[text[begin]], runs


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch):
            found = Words(data, offsets)
            text, anchor, start, n = anchors(found.hashes(), found.first)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), rows.column("doc_id").take(pa.array(text)), pa.array(start << 6 | n)], names=["anchor", "doc_id", "place"])


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists of integers, with the number of each value's row; a null has none."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _open_spans(found: Words, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place among all words, and hash of each span whose anchor occurs elsewhere too; later copies have none."""
    hashes = found.hashes()
    text, _, start, n = anchors(hashes, found.first)
    lone, lone_text = _listed(rows.column("lone"))
    shared = ~np.isin((start << 6 | n) * len(rows) + text, lone * len(rows) + lone_text)
    shared &= ~rows.column("copy").to_numpy(zero_copy_only=False)[text]
    text, start, n = text[shared], start[shared], n[shared]
    at = spread(start + found.first[text], n)
    return np.repeat(text, n), at, range_hashes(hashes, at, at + SPAN)


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch):
            text, _, span = _open_spans(Words(data, offsets), rows)
            yield pa.RecordBatch.from_arrays([pa.array(span.astype(np.int64)), rows.column("doc_id").take(pa.array(text))], names=["span", "doc_id"])


_OUT_SQL = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())])


def _remove(with_text: bool):
    """Remove from each text the spans that it isn't the first to have, or that it has earlier itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                found = Words(data, offsets)
                text, at, span = _open_spans(found, rows)
                # One number for text and span together: equal spans of different texts must differ here.
                salt = mix(np.arange(1, len(rows) + 1, dtype=np.uint64))
                own, own_text = _listed(rows.column("own"))
                spans = span ^ salt[text]
                again = ~np.isin(spans, own.astype(np.uint64) ^ salt[own_text])
                first = np.zeros(len(spans), bool)
                first[np.unique(spans, return_index=True)[1]] = True
                gone = at[again | ~first]
                edges = np.bincount(gone, minlength=len(found.starts) + 1) - np.bincount(gone + SPAN, minlength=len(found.starts) + 1)
                removed = np.cumsum(edges)[:-1] > 0
                raw, out = data.tobytes(), []
                for i, (doc_id, copy) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("copy").to_pylist())):
                    words, drop = raw[offsets[i] : offsets[i + 1]].split(), removed[found.first[i] : found.first[i + 1]]
                    left = [] if copy and len(words) >= SPAN else list(compress(words, ~drop)) if drop.any() else words
                    kept = b" ".join(left)
                    out.append((doc_id, len(words), len(words) - len(left), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _OUT)], schema=_OUT)

    return run


def _per_document(values: DataFrame, value: str, name: str) -> DataFrame:
    return values.groupBy("doc_id").agg(F.collect_list(value).alias(name))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_sha256, and text, the words left, joined by one space.

    Words are divided by ASCII white space.  A word goes if some ``SPAN`` words
    around it occur earlier.  A null text has no words.  Rows that share a
    doc_id are not earlier than each other; null ids sort before all others.
    ``text`` is null without ``with_text``.
    """
    least = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), text_or_empty())
    content = F.struct(F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("crc"))
    contents = _per_document(docs.groupBy(content.alias("content")).agg(F.min("doc_id").alias("doc_id")), "content", "contents")
    # A later copy of a whole text goes as a whole, and the first one stands for it in the search.
    copy = ~F.coalesce(F.array_contains("contents", content), F.lit(False))
    texts = docs.join(contents, "doc_id", "left").select("doc_id", "text", copy.alias("copy"))
    found = texts.filter(~F.col("copy")).select("doc_id", "text").mapInArrow(_find_anchors, "anchor long, doc_id long, place long")
    once = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("place").alias("place")).filter("n = 1")
    texts = texts.join(_per_document(once, "place", "lone"), "doc_id", "left")
    firsts = texts.mapInArrow(_find_spans, "span long, doc_id long").groupBy("span").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(_per_document(firsts, "span", "own"), "doc_id", "left").mapInArrow(_remove(with_text), _OUT_SQL).withColumn("doc_id", F.nullif("doc_id", F.lit(least)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False).drop("text")
