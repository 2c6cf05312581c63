"""Packing of documents into training sequences of a fixed length, with a certificate of how few there can be.

Pieces are dealt into groups, and each group is packed by best-fit decreasing.
Lower bounds from dual feasible functions tell how many sequences a group
needs at least.  A group that reaches its bound is certified and keeps all but
its emptiest sequence; a group with a gap gives up all its pieces.  What was
given up is exchanged: dealt into new groups and packed again, as long as this
saves sequences.

Only the lengths take part in this; the pieces' token ids join their places
at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged, text_or_empty
from .token_archive import END_ID
from .tokens import encoder, tokenizer_definition
from .words import slices

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 50_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most sequences that a family of dual feasible functions proves necessary."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    many, total = np.cumsum(counts), np.cumsum(counts * sizes)
    least = sizes[: capacity // 2 + 1]
    # Drop pieces shorter than the least size, and count those that leave no room for it as full.
    large = many[-1] - many[capacity - least]
    middle = total[capacity - least] - np.where(least > 0, total[np.maximum(least - 1, 0)], 0)
    best = int(np.max(large + -(-middle // capacity)))
    for k in range(1, 33):
        whole = sizes * (k + 1)
        # Round each size down to a k-th of the capacity, unless it is a (k+1)-th exactly.
        value = np.where(whole % capacity == 0, sizes * k, whole // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; longer pieces first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    made, at = 0, 0

    def put(room: int, own: list[int]) -> None:
        if room and own:
            if room not in open_bins:
                insort(rooms, room)
                open_bins[room] = []
            open_bins[room] += own

    for size, n in zip(*(x[::-1].tolist() for x in np.unique(lengths, return_counts=True))):
        while n:
            k = bisect_left(rooms, size)
            if k < len(rooms):
                room = rooms[k]
                own = open_bins[room][-n:]
                del open_bins[room][-n:]
                if not open_bins[room]:
                    del open_bins[room], rooms[k]
                place = order[at : at + len(own)]
                bins[place], offsets[place] = own, capacity - room
                put(room - size, own)
                at, n = at + len(own), n - len(own)
            else:
                # New bins: each takes as many pieces of this size as it can before the next one is opened.
                fit, j = capacity // size, np.arange(n)
                place = order[at : at + n]
                bins[place], offsets[place] = made + j // fit, j % fit * size
                whole = n // fit
                put(capacity - fit * size, list(range(made, made + whole)))
                if n % fit:
                    put(capacity - n % fit * size, [made + whole])
                made, at, n = made + -(-n // fit), at + n, 0
    return bins, offsets


def _pieces(definition: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(definition)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, at = code.encode(data, offsets, end_id)
                n = np.diff(at)
                parts = -(-n // capacity)
                doc = np.repeat(np.arange(len(n)), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                # The first piece takes what the whole ones after it leave.
                stop = n[doc] - (parts[doc] - 1 - piece) * capacity
                start = np.where(piece == 0, 0, stop - capacity)
                # The pieces of a document follow each other, so all ids are cut in place.
                raw, ends = ids.astype("<u4").tobytes(), np.concatenate([[0], at[doc] + stop]) * 4
                own = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), *(pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (stop - start, pa.int64()))), own],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text), each of ``capacity`` ids at most: doc_id, piece, start, length, ids.

    Only documents that are longer are cut; their first piece may be shorter
    than the others.  ``ids`` are 32-bit little-endian numbers.  A null or
    empty text has the end id alone.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return rows.mapInArrow(_pieces(tokenizer_definition(tokenizer), end_id, capacity), "doc_id long, piece int, start long, length long, ids binary")


def _pack_group(capacity: int):
    """Pack the pieces of one group, and mark those to give up for the exchange."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        certified = len(fill) == lower_bound(lengths, capacity)
        loose = (bins == np.argmin(fill)) if certified else np.ones(len(bins), bool)
        for name, values in (("bin", bins), ("offset", offsets), ("loose", loose)):
            table = table.append_column(name, pa.array(values))
        return table

    return run


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The rows of ``pieces`` (length, from 1 to ``capacity``; other columns stay) with ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0.  Repeated rows are packed
    as often as they occur.  No rows give no sequences.
    """
    columns = pieces.columns
    # Equal rows have equal hashes, so the deal depends only on the data; the number tells them apart.
    pieces = staged(pieces.withColumn("_hash", F.xxhash64(*columns)).withColumn("_row", F.monotonically_increasing_id()), "pieces", compression="zstd")
    whole = pieces.filter(F.col("length") == capacity).select(*columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.filter(F.col("length") < capacity).select("_row", "_hash", "length")
    done, first, before = [], 0, None
    while True:
        n = left.count()
        groups = -(-n // group_pieces)
        dealt = left.withColumn("_group", F.pmod(F.xxhash64(F.lit(first), "_hash"), F.lit(max(1, groups))) + first)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", bin long, offset long, loose boolean"
        packed = staged(dealt.groupBy("_group").applyInArrow(_pack_group(capacity), schema), "packed")
        packed = packed.withColumn("sequence_id", F.shiftleft("_group", 32) + F.col("bin"))
        used = packed.select("sequence_id").distinct().count()
        if before is not None and used >= before[1]:
            # The exchange saved nothing: what was there before stays.
            done.append(before[0])
            break
        loose = packed.filter("loose")
        before = loose, loose.select("sequence_id").distinct().count()
        done.append(packed.filter("not loose"))
        if groups <= 1:
            done.append(loose)
            break
        left, first = loose.select("_row", "_hash", "length"), first + groups
    places = [d.select("_row", "sequence_id", "offset") for d in done]
    placed = places[0]
    for d in places[1:]:
        placed = placed.unionByName(d)
    return whole.unionByName(pieces.filter(F.col("length") < capacity).join(placed, "_row").select(*columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    packed = pack(token_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
