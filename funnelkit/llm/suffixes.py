"""Suffix order with common prefixes by external induced sorting.

Suffixes that start a rise after a fall are sorted directly, to a bounded
depth.  Their order induces that of all others in two passes over the alphabet:
each sorted suffix puts the suffix one byte before it into the queue of that
one's first byte, with the length of the prefix it shares with the queue's last
entry.  Queues hold a bounded number of entries in memory and the rest on
disk, so memory beyond the text itself does not grow with its length.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

ENTRY = np.dtype([("at", "<i8"), ("common", "u1")])
BLOCK = 1 << 18


class Queue:
    """First in, first out; entries beyond ``BLOCK`` wait in a temporary file."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.held = self.read = self.written = 0
        self.file, self.used = None, False

    def empty(self) -> bool:
        """Whether nothing was ever pushed."""
        return not self.used

    def push(self, entries: np.ndarray) -> None:
        self.used = True
        self.parts.append(entries)
        self.held += len(entries)
        if self.held > BLOCK:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.written * ENTRY.itemsize)
            for part in self.parts:
                self.file.write(part.tobytes())
            self.written, self.parts, self.held = self.written + self.held, [], 0

    def blocks(self) -> Iterator[np.ndarray]:
        """All entries in order, with those pushed meanwhile."""
        while self.read < self.written or self.parts:
            if self.read < self.written:
                self.file.seek(self.read * ENTRY.itemsize)
                block = np.frombuffer(self.file.read(BLOCK * ENTRY.itemsize), ENTRY)
                self.read += len(block)
            else:
                block, self.parts, self.held = np.concatenate(self.parts), [], 0
            yield block

    def reversed_blocks(self) -> Iterator[np.ndarray]:
        if self.parts:
            yield np.concatenate(self.parts)[::-1]
        for end in range(self.written, 0, -BLOCK):
            start = max(0, end - BLOCK)
            self.file.seek(start * ENTRY.itemsize)
            yield np.frombuffer(self.file.read((end - start) * ENTRY.itemsize), ENTRY)[::-1]


def interval_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """min(values[start:end]) for each of the given non-empty intervals."""
    out = np.empty(len(starts), values.dtype)
    level, width, table = np.frexp(ends - starts)[1] - 1, 1, values
    for k in range(int(level.max(initial=-1)) + 1):
        here = level == k
        out[here] = np.minimum(table[starts[here]], table[ends[here] - width])
        table, width = np.minimum(table[:-width], table[width:]) if len(table) > width else table, 2 * width
    return out


class _Inducer:
    """Passes sorted suffixes on to the queues of the bytes before them."""

    def __init__(self, text: np.ndarray, depth: int, queues: list[Queue]):
        self.text, self.depth, self.queues = text, depth, queues
        self.since = np.zeros(256, np.uint8)

    def new_byte(self) -> None:
        self.since[:] = 0

    def induce(self, block: np.ndarray, wanted) -> None:
        """Queue the predecessors of ``block`` whose first byte ``wanted`` accepts."""
        common = block["common"]
        before = block["at"] - 1
        byte = self.text[before]
        chosen = np.flatnonzero((before >= 0) & wanted(byte))
        tail = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(255))
        if not len(chosen):
            self.since = np.minimum(self.since, tail[0])
            return
        order = chosen[np.argsort(byte[chosen], kind="stable")]
        sorted_bytes = byte[order]
        first = np.append(True, sorted_bytes[1:] != sorted_bytes[:-1])[: len(order)]
        shared = interval_minima(common, np.where(first, 0, np.roll(order, 1) + 1), order + 1)
        shared[first] = np.minimum(shared[first], self.since[sorted_bytes[first]])
        entries = np.empty(len(order), ENTRY)
        entries["at"], entries["common"] = before[order], np.minimum(shared, self.depth - 1) + 1
        starts = np.flatnonzero(first)
        self.since = np.minimum(self.since, tail[0])
        for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
            if self.queues[sorted_bytes[start]].empty():
                entries["common"][start] = 0
            self.queues[sorted_bytes[start]].push(entries[start:end])
            self.since[sorted_bytes[start]] = tail[order[end - 1] + 1]


def _common(text: np.ndarray, a: int, b: int, depth: int) -> int:
    size = min(depth, len(text) - max(a, b))
    differs = np.flatnonzero(text[a : a + size] != text[b : b + size])
    return int(differs[0]) if len(differs) else size


def _seeds(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes ``at``, sorted to ``depth`` bytes by eight-byte words.

    Only suffixes that are equal so far are sorted by their next word.
    """
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    at, common = np.sort(at)[::-1].copy(), np.zeros(len(at), np.int64)
    tied, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for k in range(0, depth, 8):
        key = words[at[tied] + k].astype(np.uint64)
        order = np.lexsort([key, group])
        at[tied], key = at[tied[order]], key[order]
        together, apart = group[1:] == group[:-1], key[1:] ^ key[:-1]
        equal = sum((apart < np.uint64(1 << 8 * b)).astype(np.int64) for b in range(8))
        common[tied[1:][together]] += equal[together]
        same = together & (apart == 0)
        left = np.append(same, False) | np.append(False, same)
        tied, group = tied[left], np.cumsum(np.append(True, ~same))[left]
        if not len(tied):
            break
    entries = np.empty(len(at), ENTRY)
    entries["at"], entries["common"] = at, common.clip(max=depth)
    return entries


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Blocks of (at, common): suffixes from last to first by their first ``depth`` bytes.

    ``common`` is the length, up to ``depth``, of the prefix shared with the entry before.
    """
    n = len(text)
    if not n:
        return
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    rising = np.repeat(rises, np.diff(ends, prepend=-1))
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    starts = starts[np.argsort(text[starts], kind="stable")]
    by_byte = np.searchsorted(text[starts], np.arange(257))
    falling = [Queue() for _ in range(256)]
    falling[text[-1]].push(np.array([(n - 1, 0)], ENTRY))
    inducer, done = _Inducer(text, depth, falling), [Queue() for _ in range(256)]
    for c in range(256):
        inducer.new_byte()
        last = None
        for block in falling[c].blocks():
            done[c].push(block)
            inducer.induce(block, lambda b, c=c: b >= c)
            last = int(block["at"][-1])
        if by_byte[c] < by_byte[c + 1]:
            block = _seeds(text, starts[by_byte[c] : by_byte[c + 1]], depth)
            block["common"][0] = 0 if last is None else _common(text, last, int(block["at"][0]), depth)
            inducer.induce(block, lambda b, c=c: b > c)
    rising_queues = [Queue() for _ in range(256)]
    inducer = _Inducer(text, depth, rising_queues)
    for c in range(255, -1, -1):
        inducer.new_byte()
        last = carried = None
        for block in rising_queues[c].blocks():
            inducer.induce(block, lambda b, c=c: b <= c)
            last = int(block["at"][-1])
            yield block
        for block in done[c].reversed_blocks():
            # Read backwards, an entry shares with the one before what that one noted.
            turned = block.copy()
            turned["common"][1:] = block["common"][:-1]
            if carried is None:
                carried = 0 if last is None else _common(text, last, int(block["at"][0]), depth)
            turned["common"][0], carried = carried, int(block["common"][-1])
            inducer.induce(turned, lambda b, c=c: b < c)
            yield turned
