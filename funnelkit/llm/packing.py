"""Packing tokenised documents into sequences of fixed length with minimum bin slack.

Documents are tokenised where they are read and packed in windows of
consecutive documents, so no row is shuffled.  A document's full-length
pieces are sequences of their own; the remainders of a window are packed one
sequence at a time: the longest remainder opens it, and a subset-sum dynamic
program over the multiset of remaining lengths, held in the bits of an
integer, finds the lengths that fill it closest to its capacity.  What is left
with slack at the end of a window is cut to fit.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def load_encoder(path: str):
    """The byte-level BPE vocabulary of a tokenizer JSON file as a fast encoder.

    Byte-level vocabularies write each byte as a printable character: bytes
    that print stand for themselves, the others follow from U+0100 on.  The
    file's added tokens are special tokens, which texts may contain.
    """
    import tiktoken

    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(prints)]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from the multiset ``counts`` whose sum comes closest to ``room`` without passing it."""
    keep, reach, steps = (2 << room) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = reach | (reach << length & keep)
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` grouped so that each group's sum is at most ``capacity``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    counts, groups = {n: len(x) for n, x in waiting.items()}, []
    while counts:
        group = []
        first = max(counts)
        for length in [first, *fill(counts | {first: counts[first] - 1}, capacity - first)]:
            group.append(waiting[length].pop())
            counts[length] -= 1
            if not counts[length]:
                del counts[length]
        groups.append(group)
    return groups


def _pieces(window: list, capacity: int, sequence: int) -> Iterator[tuple]:
    """Rows of one window's (doc_id, ids), from sequence number ``sequence`` on."""
    rests = []
    for doc_id, ids in window:
        whole = len(ids) // capacity * capacity
        for start in range(0, whole, capacity):
            yield doc_id, start, capacity, zlib.crc32(ids[start : start + capacity]), len(ids), sequence, 0
            sequence += 1
        if whole < len(ids):
            rests.append((doc_id, whole, ids))
    sizes = [len(ids) - start for _, start, ids in rests]
    groups = pack_lengths(sizes, capacity)
    # Groups with slack come last and are joined and cut: first into full sequences,
    # then into powers of two, which need no padding.
    groups.sort(key=lambda group: sum(sizes[i] for i in group) < capacity)
    left, room, offset = sum(sizes), 0, 0
    for doc_id, start, ids in (rests[i] for group in groups for i in group):
        while start < len(ids):
            room = room or min(capacity, 1 << left.bit_length() - 1)
            length = min(len(ids) - start, room - offset)
            yield doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == room:
                sequence, offset, room = sequence + 1, 0, 0


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0, window_tokens: int = 8 << 20
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, whatever
    their names.  ``tokenizer`` is a byte-level BPE tokenizer JSON file on every
    machine, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.  A document is its
    token ids and ``end_id``; a null or empty text is ``end_id`` alone, and
    repeated rows are packed once each.  Each piece has ``doc_id``, its ``start`` and
    ``length`` in the document, the checksum of its ids, the document's
    ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.  ``window_tokens``
    bounds what a task holds; an empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequence = TaskContext.get().partitionId() << 36
        window, held = [], 0

        def packed():
            columns = list(zip(*_pieces(window, capacity, sequence), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                window.append((doc_id.as_py(), ids))
                held += len(ids)
                if held >= window_tokens:
                    yield (out := packed())
                    sequence, window, held = max(out.column(5).to_pylist()) + 1, [], 0
        if window:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
