"""Token ids of whole Arrow batches.

A byte-level BPE tokenizer never joins text across a border between a
character that is not white space and a following space or newline.  Texts
are cut there, and each distinct piece is encoded by the tokenizer once per
Python worker and remembered, up to a fixed number of pieces.

Special tokens written out in a text may hold such borders or join what lies
around them, so a text that has one is encoded as a whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

from .words import _BYTE_VALUES, range_hashes, spread

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TABLE_BITS = 21

# One word with at most one white space before it: a carriage return in front stays a token of its own.
_PLAIN = re.compile(r"(?!\r)\s?\S+").fullmatch


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON definition; by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which a text can be cut without changing its tokens."""
    begins = (data == 0x20) | (data == 0x0A)
    begins[: min(1, len(data))] = False
    at = np.flatnonzero(begins)
    b1 = data[at - 1]
    b2 = data[np.maximum(at - 2, 0)]
    b3 = data[np.maximum(at - 3, 0)]
    space = (b1 == 0x20) | ((b1 >= 9) & (b1 <= 13))
    if (b1 >= 0x80).any():
        general = (b1 <= 0x8A) | (b1 == 0xA8) | (b1 == 0xA9) | (b1 == 0xAF)
        space |= (b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0))
        space |= (b3 == 0xE1) & (b2 == 0x9A) & (b1 == 0x80)
        space |= (b3 == 0xE2) & (((b2 == 0x80) & general & (b1 >= 0x80)) | ((b2 == 0x81) & (b1 == 0x9F)))
        space |= (b3 == 0xE3) & (b2 == 0x80) & (b1 == 0x80)
    begins[at[space]] = False
    begins[offsets[offsets < len(data)]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Encodes texts piece by piece; the memory of pieces is an open-addressing table in NumPy arrays."""

    def __init__(self, definition: str, bits: int = TABLE_BITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.joint = self.tokenizer.encode("\r", add_special_tokens=False).ids
        self.bits = bits
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.begin, self.length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used, self.count = np.zeros(1 << 18, np.int32), 0, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known piece, else -1."""
        out = np.full(len(hashes), -1, np.int64)
        mask = np.uint64((1 << self.bits) - 1)
        todo, at = np.arange(len(hashes)), (hashes & mask).astype(np.int64)
        while len(todo):
            there = self.keys[at]
            hit = there == hashes[todo]
            out[todo[hit]] = self.slots[at[hit]]
            on = ~hit & (there != 0)
            todo, at = todo[on], (at[on] + 1) & int(mask)
        return out

    def insert(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        mask = (1 << self.bits) - 1
        todo, at = np.arange(len(hashes)), (hashes & np.uint64(mask)).astype(np.int64)
        while len(todo):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[todo[free]]
            mine = free & (self.keys[at] == hashes[todo])
            self.slots[at[mine]] = numbers[todo[mine]]
            todo, at = todo[~mine], (at[~mine] + 1) & mask

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces, where those of each begin, and how many each has.

        Plain pieces share one call, joined by a carriage return, whose id then marks the borders.
        """
        texts = [p.decode("utf-8", "replace") for p in pieces]
        plain = np.array([_PLAIN(t) is not None for t in texts], bool) & (len(self.joint) == 1)
        which, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        parts, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for at in range(0, len(which), 20_000):
            joined = "\r".join([texts[i] for i in which[at : at + 20_000]])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
            border = ids == self.joint[0]
            parts.append(ids[~border])
            counts.append(np.diff(np.flatnonzero(border), prepend=-1, append=len(ids)) - 1)
        for i in others:
            parts.append(np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32))
            counts.append(np.array([len(parts[-1])]))
        stored, order = np.concatenate(counts), np.concatenate([which, others])
        begin, lengths = np.empty_like(stored), np.empty_like(stored)
        begin[order], lengths[order] = np.cumsum(stored) - stored, stored
        return np.concatenate(parts), begin, lengths

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        ids, begin, lengths = self.encode_pieces([raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.count + len(hashes) > len(self.begin):
            self.begin, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.length))
        new = slice(self.count, self.count + len(hashes))
        self.ids[self.used : self.used + len(ids)] = ids
        self.begin[new], self.length[new] = self.used + begin, lengths
        self.insert(hashes, np.arange(new.start, new.stop))
        self.used, self.count = self.used + len(ids), new.stop

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offset of each text in them."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = range_hashes(_BYTE_VALUES[data], starts, ends) if len(starts) else np.empty(0, np.uint64)
        hashes[hashes == 0] = 1
        if self.count > 1 << (self.bits - 1):
            self.clear()
        found = self.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            distinct, first = np.unique(hashes[missing], return_index=True)
            while self.count + len(distinct) > 3 << (self.bits - 2):
                self.bits += self.count == 0
                self.clear()
                distinct, first = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
            first = missing[first]
            self.learn(data, starts[first], ends[first], distinct)
            found[missing] = self.find(hashes[missing])
        lengths = self.length[found]
        ids = self.ids[spread(self.begin[found], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
        ids, begin = np.insert(ids, total[1:], end_id), total + np.arange(len(total))
        return self.encode_whole(data, offsets, end_id, ids, begin) if len(offsets) > 1 else (ids, begin)

    def with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """The numbers of the texts that hold one of the tokenizer's special tokens."""
        raw, found = data.tobytes(), set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                inside = at + len(token) <= offsets[text + 1]
                found |= {text} if inside else set()
                at = raw.find(token, int(offsets[text + 1]) if inside else at + 1)
        return sorted(found)

    def encode_whole(self, data: np.ndarray, offsets: np.ndarray, end_id: int, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the tokenizer's own ids in place of those of texts with special tokens."""
        texts = self.with_added_tokens(data, offsets)
        if not texts:
            return ids, begin
        parts = np.split(ids, begin[1:-1])
        for i in texts:
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
            parts[i] = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id], ids.dtype)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_encoders: dict[int, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
