"""Benchmark passages in training documents, found by suffix arrays of the training text.

Each batch of documents is a shard.  Its suffix array holds the places at
which a match can begin: those whose first words also begin a suffix of some
benchmark item.  Suffixes are sorted by their next ``WINDOW`` words, and every
suffix of every benchmark item is searched there by bisection.  Matches are
extended to their full length word by word.

The benchmark is a stated query set, which the driver holds.  It is sent to the
tasks in blocks of bounded size, and every block meets every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import text_or_empty
from .words import NOT_ALPHANUMERIC, Words, slices, spread

WINDOW = 10
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 8 << 20
SHARD_BYTES = 4 << 20
MATCHES_AT_ONCE = 1 << 20

HITS = "array<struct<start:long,stop:long>>"
MATCHES = "array<struct<start:long,stop:long,item_id:long>>"
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("item_id", pa.int64())]))


def _keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` words of each start as byte strings that sort like the words; ``words`` is padded with as many zeros."""
    out = np.empty((len(starts), size), ">u8")
    for i in range(size):
        out[:, i] = words[starts + i]
    return out.view(f"S{8 * size}").ravel()


class Suffixes:
    """All suffixes of some benchmark items, ready to be searched; items are kept apart by a zero."""

    def __init__(self, ids: list[int | None], texts: list[str], window: int):
        data = "".join(texts).encode()
        sizes = [len(t.encode()) for t in texts]
        found = Words(np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), NOT_ALPHANUMERIC)
        n = np.diff(found.first)
        self.window, self.ids = window, pa.array(ids, pa.int64())
        self.words = np.zeros(int(n.sum()) + len(n) + window, np.uint64)
        first = found.first[:-1] + np.arange(len(n))
        self.words[spread(first, n)] = found.hashes(lower=True)
        least = np.minimum(n, window)
        # A suffix is searched if a whole window, or the whole of a shorter item, begins there.
        count = np.where(n > 0, n - least + 1, 0)
        self.at = spread(first, count)
        self.item, self.least = np.repeat(np.arange(len(n)), count), np.repeat(least, count)
        self.begins = [np.unique(self.words[self.at[self.least == 1]])]
        two = self.at[self.least > 1]
        self.pairs = np.unique(self.words[two] * np.uint64(3) + self.words[two + 1])

    def search(self, words: np.ndarray, most: int = MATCHES_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Place, length and item number of all matches in ``words``, which ends in ``window`` zeros.

        They come in parts, each from suffixes that occur about ``most`` times together.
        """
        body = words[: len(words) - self.window]
        follow = body * np.uint64(3) + words[1 : len(body) + 1]
        starts = np.flatnonzero(np.isin(follow, self.pairs) | np.isin(body, self.begins[0]))
        if not len(starts):
            return
        keys = _keys(words, starts, self.window)
        order = np.argsort(keys, kind="stable")
        array, keys = starts[order], keys[order]
        low = np.full((len(self.at), self.window), 0, ">u8")
        high = np.full((len(self.at), self.window), 0xFFFFFFFFFFFFFFFF, ">u8")
        for i in range(self.window):
            use = self.least > i
            low[use, i] = high[use, i] = self.words[self.at[use] + i]
        first = np.searchsorted(keys, low.view(keys.dtype).ravel(), "left")
        n = np.searchsorted(keys, high.view(keys.dtype).ravel(), "right") - first
        total = np.cumsum(n)
        lo = 0
        while lo < len(n):
            hi = max(lo + 1, int(np.searchsorted(total, total[lo] - n[lo] + most, "right")))
            yield self._extend(words, array[spread(first[lo:hi], n[lo:hi])], np.repeat(np.arange(lo, hi), n[lo:hi]))
            lo = hi

    def _extend(self, words: np.ndarray, at: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim matches: both sides go on as long as their next words agree."""
        # Where the words before agree as well, the match is the tail of one that begins earlier.
        before = words[at - 1]
        whole = (before == 0) | (before != self.words[self.at[query] - 1])
        at, query = at[whole], query[whole]
        length = self.least[query].copy()
        on = np.arange(len(at))
        while len(on):
            a, b = at[on] + length[on], self.at[query[on]] + length[on]
            inside = (a < len(words)) & (b < len(self.words))
            on, a, b = on[inside], a[inside], b[inside]
            on = on[(words[a] == self.words[b]) & (words[a] != 0)]
            length[on] += 1
        return at, length, self.item[query]


def _longest(found: np.ndarray) -> np.ndarray:
    """Of the columns (document, item, place, length), the longest match of each document and item, the first of equally long ones."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    return found[:, new]


def _lists(rows: np.ndarray, values: pa.Array, n: int, kind: pa.DataType) -> pa.Array:
    """One list for each of ``n`` rows, of the values that belong to it."""
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(pa.array(order))).cast(kind)


def _search(suffixes: Suffixes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, limit=SHARD_BYTES):
                found = Words(data, offsets, NOT_ALPHANUMERIC)
                n = np.diff(found.first)
                # Documents are kept apart by a zero, which no benchmark word equals.
                words = np.zeros(int(n.sum()) + len(n) + suffixes.window, np.uint64)
                first = found.first[:-1] + np.arange(len(n))
                words[spread(first, n)] = found.hashes(lower=True)
                # How many matches begin, less those that end, at each word; earlier blocks of items have left theirs.
                earlier, spans = (np.asarray(pc.list_parent_indices(rows.column("hits"))), pc.list_flatten(rows.column("hits")))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first[earlier] + np.asarray(spans.field("start")), 1)
                np.add.at(change, first[earlier] + np.asarray(spans.field("stop")), -1)
                best = np.empty((4, 0), np.int64)
                for at, length, item in suffixes.search(words):
                    change += np.bincount(at, minlength=len(change)) - np.bincount(at + length, minlength=len(change))
                    doc = np.searchsorted(first, at, "right") - 1
                    best = _longest(np.concatenate([best, np.stack([doc, item, at, length])], axis=1))
                edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
                start, stop = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
                doc = np.searchsorted(first, start, "right") - 1
                hits = pa.StructArray.from_arrays([pa.array(start - first[doc]), pa.array(stop - first[doc])], fields=list(_HITS.value_type))
                doc_of, item, at, length = best
                at = at - first[doc_of]
                matches = pa.StructArray.from_arrays([pa.array(at), pa.array(at + length), suffixes.ids.take(pa.array(item))], fields=list(_MATCHES.value_type))
                own = rows.column("matches")
                matches = pa.concat_arrays([pc.list_flatten(own).cast(_MATCHES.value_type), matches])
                new = {
                    "n_words": pa.array(n),
                    "hits": _lists(doc, hits, len(n), _HITS),
                    "matches": _lists(np.concatenate([np.asarray(pc.list_parent_indices(own)), doc_of]), matches, len(n), _MATCHES),
                }
                yield pa.RecordBatch.from_arrays([new.get(name, rows.column(name)) for name in rows.schema.names], names=rows.schema.names)

    return run


def _blocks(benchmark: DataFrame, size: int) -> Iterator[tuple[list[int | None], list[str]]]:
    """The items in blocks of ``size`` items or ``BLOCK_CHARS`` characters, whichever comes first; a longer item stands alone."""
    ids: list[int | None] = []
    texts: list[str] = []
    chars = 0
    for item_id, text in benchmark.select("item_id", text_or_empty()).toLocalIterator():
        if ids and (len(ids) == size or chars + len(text) > BLOCK_CHARS):
            yield ids, texts
            ids, texts, chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        chars += len(text)
    yield ids, texts


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All rows and columns of ``docs`` (text, others) with what they share with ``benchmark`` (item_id, text).

    Words are runs of letters A-Z in either case, digits and non-ASCII
    characters.  A passage counts if it has ``window`` words in a row of an
    item, or all words of a shorter item.  Added: n_words; hits, an array of
    (start, stop) in words of all passages, merged where they touch; matches,
    an array of (start, stop, item_id) with the longest passage of each item;
    n_hit, the words in any passage; longest_match.  So a document's result
    is no longer than its text and the list of items, however often they occur.

    A null text has no words; items without words match nothing.  Items
    without id match with a null item_id.  Repeated items match alike.
    """
    added = {"n_words": "long", "hits": HITS, "matches": MATCHES}
    columns = [c for c in docs.columns if c not in (*added, "n_hit", "longest_match")]
    empty = {"n_words": F.lit(0), "hits": F.array(), "matches": F.array()}
    own = docs.select(*(text_or_empty() if c == "text" else F.col(c) for c in columns), *(empty[c].cast(t).alias(c) for c, t in added.items()))
    schema = own.schema
    for ids, texts in _blocks(benchmark, block_items):
        own = own.mapInArrow(_search(Suffixes(ids, texts, window)), schema)
    none = F.lit(0).cast("long")
    n_hit = F.aggregate("hits", none, lambda n, h: n + h["stop"] - h["start"])
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["stop"] - m["start"])), none)
    return own.withColumn("matches", F.array_sort("matches")).withColumn("n_hit", n_hit).withColumn("longest_match", longest)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words and the items of ``benchmark`` that it repeats.

    All items without id count as one in n_items; items_sha256 has only ids.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )
