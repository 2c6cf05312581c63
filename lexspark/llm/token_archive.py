"""A compressed archive of token ids.

Documents are stored in ascending order of their id.  A block holds whole
documents and is compressed by static range asymmetric numeral coding with
one frequency table for the whole archive.  In a block, token i belongs to
lane i modulo ``LANES``; lanes have states of their own and share one stream
of words, so all lanes advance at once.  Every ``CHECKPOINT_STEPS`` steps the
states of all lanes and the stream's position are kept: a reader can begin
there.  Blocks carry a checksum of the ids and are decoded in parallel.

An archive is a folder with two Parquet tables: ``frequencies`` (token_id,
frequency; the frequencies add up to 2**SCALE_BITS) and ``blocks``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .staging import partitions, staged, text_or_empty
from .tokens import encoder, tokenizer_definition
from .words import slices

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 19
END_ID = 2

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

_PLACE = "part int, part_start long, doc_ids array<long>, lengths array<long>"
_PARQUET = {"parquet.block.size": str(32 << 20)}


def scaled_frequencies(counts: np.ndarray, bits: int = SCALE_BITS) -> np.ndarray:
    """Frequencies in proportion to ``counts`` with the sum 2**bits; every id that occurs keeps at least 1."""
    out = np.zeros(len(counts), np.int64)
    seen = np.flatnonzero(counts)
    if not len(seen):
        return out
    if len(seen) > 1 << bits:
        raise ValueError(f"{len(seen)} different ids need more than {bits} bits")
    out[seen] = np.maximum(1, counts[seen].astype(np.float64) / counts.sum() * (1 << bits)).astype(np.int64)
    rest = (1 << bits) - int(out.sum())
    if rest >= 0:
        out[np.argmax(out)] += rest
        return out
    order = seen[np.argsort(-out[seen], kind="stable")]
    while rest < 0:
        cut = np.minimum(out[order] - 1, np.maximum(1, out[order] * -rest // out[order].sum()))
        cut = np.diff(np.minimum(np.cumsum(cut), -rest), prepend=0)
        out[order] -= cut
        rest += int(cut.sum())
    return out


class Coder:
    """Codes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray, bits: int = SCALE_BITS, lanes: int = LANES, checkpoint: int = CHECKPOINT_STEPS):
        self.bits, self.lanes, self.checkpoint = np.uint64(bits), lanes, checkpoint
        self.f = frequencies.astype(np.uint64)
        self.c = np.cumsum(self.f, dtype=np.uint64) - self.f
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
        self.filler = int(np.argmax(frequencies)) if len(frequencies) else 0

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[int], bytes]:
        """The states at all checkpoints, the stream's position at each, and the stream."""
        steps = -(-len(ids) // self.lanes)
        table = np.full(steps * self.lanes, self.filler, np.int64)
        table[: len(ids)] = ids
        table = table.reshape(steps, self.lanes)
        x = np.full(self.lanes, _LOW, np.uint64)
        states, words = [], []
        for i in range(steps - 1, -1, -1):
            f, c = self.f[table[i]], self.c[table[i]]
            full = (x >> (np.uint64(63) - self.bits)) >= f
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            whole = x // f
            x = (whole << self.bits) + (x - whole * f) + c
            if i % self.checkpoint == 0:
                states.append(x)
        words.reverse()
        at = np.cumsum([0, *map(len, words)])[: steps : self.checkpoint].tolist()
        return b"".join(s.astype("<u8").tobytes() for s in reversed(states)), at, b"".join(w.tobytes() for w in words)

    def decode(self, n: int, states: bytes, positions: list[int], stream: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``stop`` of a block of ``n`` ids, from the last checkpoint before them."""
        stop = n if stop is None else stop
        if stop <= first:
            return np.empty(0, np.int32)
        mark = first // self.lanes // self.checkpoint
        x = np.frombuffer(states, "<u8")[mark * self.lanes : (mark + 1) * self.lanes].astype(np.uint64)
        words, at = np.frombuffer(stream, "<u4"), int(positions[mark])
        begin, end = mark * self.checkpoint, -(-stop // self.lanes)
        out = np.empty((end - begin, self.lanes), np.int32)
        low = np.uint64((1 << int(self.bits)) - 1)
        for i in range(end - begin):
            slot = x & low
            s = self.symbols[slot.astype(np.int64)]
            out[i] = s
            x = self.f[s] * (x >> self.bits) + slot - self.c[s]
            need = np.flatnonzero(x < _LOW)
            x[need] = (x[need] << _WORD) | words[at : at + len(need)]
            at += len(need)
        return out.reshape(-1)[first - begin * self.lanes : stop - begin * self.lanes]


def _blocks(definition: str, end_id: int, block_tokens: int):
    """Encode the rows of one partition, which come in order, and gather them into blocks of whole documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, done, part = encoder(definition), 0, 0
        keys: list = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "part_start": done, "doc_ids": keys, "lengths": lengths, "ids": ids.astype("<u2" if code.tokenizer.get_vocab_size() <= 1 << 16 else "<u4").tobytes(), "width": 2 if code.tokenizer.get_vocab_size() <= 1 << 16 else 4}
            return pa.RecordBatch.from_pylist([row], schema=_STAGE)

        for batch in batches:
            for rows, data, offsets in slices(batch):
                part = rows.column("part")[0].as_py()
                ids, at = code.encode(data, offsets, end_id)
                docs, begin = rows.column("doc_id").to_pylist(), 0
                while begin < len(docs):
                    stop = max(begin + 1, int(np.searchsorted(at, at[begin] + block_tokens - size, "right")) - 1)
                    keys += docs[begin:stop]
                    lengths += np.diff(at[begin : stop + 1]).tolist()
                    held.append(ids[at[begin] : at[stop]])
                    size += int(at[stop] - at[begin])
                    if size >= block_tokens or stop < len(docs):
                        yield block()
                        done, size, keys, lengths, held = done + size, 0, [], [], []
                    begin = stop
        if keys:
            yield block()

    return run


_STAGE = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()), ("width", pa.int32())])
_BLOCK = pa.schema([*list(_STAGE)[:4], ("ids_crc32", pa.int64()), ("states", pa.binary()), ("positions", pa.list_(pa.int64())), ("stream", pa.binary())])
_DOCS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
            counts = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    seen = np.flatnonzero(total)
    yield pa.record_batch({"token_id": seen, "n": total[seen]})


def _compress(frequencies: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), f"<u{batch.column('width')[i].as_py()}")
                states, positions, stream = coder.encode(ids)
                place = [batch.column(k).slice(i, 1) for k in range(4)]
                rest = [zlib.crc32(ids.astype("<u4").tobytes())], [states], [positions], [stream]
                yield pa.RecordBatch.from_arrays([*place, *(pa.array(v, f.type) for v, f in zip(rest, list(_BLOCK)[4:]))], schema=_BLOCK)

    return run


def _table(frequencies: DataFrame) -> np.ndarray:
    """The frequency table as an array; it has one entry for each id of the vocabulary at most."""
    rows = frequencies.collect()
    out = np.zeros(max((r[0] for r in rows), default=-1) + 1, np.int64)
    for k, v in rows:
        out[k] = v
    return out


def write_token_archive(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) and write the archive to the new folder ``path``.

    A null or empty text is a document with the end id alone.  Repeated rows
    are kept; rows with a null id come first.  No rows give an empty archive.
    """
    definition = tokenizer_definition(tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long"), text_or_empty()).repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    plain = staged(
        ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_blocks(definition, end_id, block_tokens), f"{_PLACE}, ids binary, width int"),
        "tokens",
        compression="zstd",
        **_PARQUET,
    )
    counts = _table(plain.select("ids", "width").mapInArrow(_count, "token_id long, n long").groupBy("token_id").agg(F.sum("n")))
    frequencies = scaled_frequencies(counts)
    seen = np.flatnonzero(frequencies)
    session = docs.sparkSession
    session.createDataFrame(list(zip(seen.tolist(), frequencies[seen].tolist())), "token_id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    blocks = plain.mapInArrow(_compress(frequencies), f"{_PLACE}, ids_crc32 long, states binary, positions array<long>, stream binary")
    blocks.write.options(compression="none", **_PARQUET).parquet(f"{path}/blocks")


def _decompress(frequencies: np.ndarray, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = coder.decode(int(ends[-1]), row["states"].as_buffer(), row["positions"].as_py(), row["stream"].as_buffer())
                raw = ids.astype("<u4").tobytes()
                if zlib.crc32(raw) != row["ids_crc32"].as_py():
                    raise ValueError(f"block {row['part'].as_py()}:{row['part_start'].as_py()} doesn't match its checksum")
                docs = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                n = len(docs)
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array([row["part"].as_py()] * n, pa.int32()),
                        pa.array(row["part_start"].as_py() + ends - lengths),
                        pa.array(lengths),
                        pa.array([zlib.crc32(d) for d in docs], pa.int64()),
                        pa.array(docs if with_ids else [None] * n, pa.binary()),
                    ],
                    schema=_DOCS,
                )

    return run


def read_token_archive(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of an archive: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids.

    ``ids`` holds little-endian unsigned 32-bit integers; it is null without
    ``with_ids``.  A block that doesn't match its checksum fails the read.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    ends = blocks.select("part", (F.col("part_start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    parts = ends.groupBy("part").agg(F.max("ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    frequencies = _table(spark.read.parquet(f"{path}/frequencies"))
    docs = blocks.mapInArrow(_decompress(frequencies, with_ids), "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token archive of ``documents`` and list its documents as read back from it."""
    path = scratch_path(spark, "token-archive")
    write_token_archive(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_archive(spark, path, with_ids=False).drop("ids")
