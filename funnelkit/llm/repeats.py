"""Removal of long passages that occur earlier in the corpus.

Every window of ``LENGTH`` bytes has a key, the smallest hash of the short
strings in it, so equal windows have equal keys wherever they stand.
Neighbouring windows with one key form a run.  Keys met once are dropped.  A
run whose bytes occur earlier as a run is a repeat as a whole, which joins
decide without moving text.  Only runs that share a key but differ need their
text: they are gathered by key, and an induced suffix sort finds the windows
they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.hashing import _LETTERS, BASE, Texts, chunks, mix, powers
from funnelkit.llm.storage import stored
from funnelkit.llm.suffixes import sorted_suffixes

LENGTH, GRAM = 100, 24
#: Bytes of text sorted at once, unless one key has more.
SHARD_BYTES = 4 << 20
FREQUENT_BITS = 22


def runs(texts: Texts, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, windows, key, content, inner) of each run.

    Strings marked ``frequent`` are keys only where all strings of a window are.  ``inner`` tells that the
    key occurs more than once in the run, so the run may repeat itself.
    """
    data, bounds = texts.data, texts.bounds
    n = len(data)
    if n < LENGTH:
        return *(np.empty(0, np.int64) for _ in range(5)), np.empty(0, bool)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers(BASE, n), out=total[1:])
    inverse = powers(pow(BASE, -1, 2**64), n + 1)
    h = mix((total[GRAM:] - total[:-GRAM]) * inverse[: n - GRAM + 1]) >> np.uint64(1)
    h |= frequent[(h & np.uint64((1 << FREQUENT_BITS) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    grams, width, span = h, 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        h, width = np.minimum(h[:-width], h[width:]), 2 * width
    if width < span:
        h = np.minimum(h[: len(h) - (span - width)], h[span - width :])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[: n - LENGTH + 1] == text[LENGTH - 1 :]
    new = np.append(True, (h[1:] != h[:-1]) | (text[1 : len(h)] != text[: len(h) - 1]))
    starts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(np.append(new[1:], True) & inside | inside & ~np.append(inside[1:], False))
    stops = stops[np.searchsorted(stops, starts)] + 1
    content = mix((total[stops + LENGTH - 1] - total[starts]) * inverse[starts])
    place = np.arange(len(grams), dtype=np.uint64)
    most = np.uint64((1 << 30) - 1)
    ranges = np.stack([starts, stops + span - 1], 1).ravel()
    inner = np.zeros(len(starts), bool)
    if len(starts):
        left, right = (
            np.minimum.reduceat(np.append((grams & ~most) | x, np.uint64(2**64 - 1)), ranges)[::2] & most
            for x in (place & most, most - (place & most))
        )
        inner = left != most - right
    return text[starts], starts - bounds[text[starts]], stops - starts, h[starts].view(np.int64), content.view(np.int64), inner


def _runs_of(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in chunks(batch.column(1)):
                text, *rest = runs(texts, frequent)
                columns = [pa.array(ids[texts.first + text], pa.int64()), *map(pa.array, rest)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows", "key", "content", "inner"])

    return docs.mapInArrow(each, "doc_id long, start long, windows long, key long, content long, inner boolean")


def frequent_keys(docs: DataFrame, sample_docs: int = 4000, least: int = 5) -> np.ndarray:
    """Marks for keys met in several documents of a sample, in a table of fixed size.

    They decide which strings serve as keys, never which repeats are found.
    """
    none = np.zeros(1 << FREQUENT_BITS, bool)
    share = max(sample_docs / max(docs.count(), 1), 0.005)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    mark = F.col("key").bitwiseAND(F.lit((1 << FREQUENT_BITS) - 1)).alias("mark")
    counts = _runs_of(sample, none).select(mark, "doc_id").distinct().groupBy("mark").count()
    none[[r["mark"] for r in counts.filter(F.col("count") >= least).select("mark").collect()]] = True
    return none


def _shared_windows(first: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of bytes in different runs of one key that an earlier one of them holds."""
    wanted = first.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("runs"))
    # A left join, like the one that cuts the repeats, so that Spark moves the text once for both.
    text = F.when(F.col("runs").isNotNull(), F.col("text"))
    texts = docs.join(wanted, "doc_id", "left").select("doc_id", text, "runs")

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, wanted = batch.columns
            doc = pc.list_parent_indices(wanted)
            start, windows, key = wanted.flatten().flatten()
            raw = [(t or "").encode() for t in texts.to_pylist()]
            ends = pc.add(start, pc.add(windows, LENGTH - 1))
            places = zip(*(x.to_pylist() for x in (doc, start, ends)), strict=True)
            pieces = pa.array([raw[i][a:b] for i, a, b in places], pa.binary())
            yield pa.RecordBatch.from_arrays([key, ids.take(doc), start, windows, pieces], names)

    names = ["key", "doc_id", "start", "windows", "bytes"]
    cut = texts.mapInArrow(slices, "key long, doc_id long, start long, windows long, bytes binary")

    def found(shard: pa.Table) -> pa.RecordBatch:
        # A document row that occurs twice brings each of its runs twice.
        new = np.any([np.diff(shard.column(i).to_numpy(), prepend=0) != 0 for i in range(3)], axis=0)
        new[0] = True
        shard = shard.filter(pa.array(new))
        doc, start, windows = (shard.column(i).to_numpy() for i in (1, 2, 3))
        raw = shard.column(4).to_pylist()
        bounds = np.cumsum([0, *map(len, raw)])
        text = np.frombuffer(b"".join(raw), np.uint8)
        repeated, last = [], 0
        pending: list[np.ndarray] = []
        for block in sorted_suffixes(text, LENGTH):
            groups = last + np.cumsum(block["common"] < LENGTH)
            last = int(groups[-1])
            run = np.searchsorted(bounds, block["at"], side="right") - 1
            offset = block["at"] - bounds[run]
            whole = offset < windows[run]
            pending.append(np.stack([groups[whole], doc[run[whole]], start[run[whole]] + offset[whole]]))
            held = np.concatenate(pending, axis=1)
            done, pending = held[:, held[0] < last], [held[:, held[0] == last]]
            repeated.append(_later(done))
        repeated.append(_later(np.concatenate(pending, axis=1)))
        where = np.concatenate(repeated, axis=1)
        where = where[:, np.lexsort(where[::-1])]
        new = np.append(True, (np.diff(where[0]) != 0) | (np.diff(where[1]) > 1))[: where.shape[1]]
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], where.shape[1])[: len(begin)] - 1
        columns = [where[0][begin], where[1][begin], where[1][end] + LENGTH]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held, size = [*held, batch], size + batch.nbytes
            if held and (batch is None or size > SHARD_BYTES):
                table = pa.Table.from_batches(held)
                key = table.column(0).to_numpy()
                end = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
                if end:
                    yield found(table.slice(0, end))
                held = table.slice(end).combine_chunks().to_batches()
                size = sum(x.nbytes for x in held)

    return cut.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(search, "doc_id long, start long, end long")


def _later(members: np.ndarray) -> np.ndarray:
    """(document, start) of all but the earliest window of each group."""
    members = members[:, np.lexsort(members[::-1])]
    return members[1:, 1:][:, members[0, 1:] == members[0, :-1]]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes that lie in a string of 100 bytes which also starts earlier.

    Earlier is a smaller id, or an earlier start in the same document.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept``, the bytes left.  Matches never cross documents
    and are judged on the texts as given.  Null texts are empty, other columns are ignored,
    repeated rows count as one document, otherwise ids are expected once and not null, and an
    empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = frequent_keys(docs)
    every = _runs_of(docs, frequent)
    again = every.groupBy("key").agg(F.count("*").alias("n"), F.max("inner").alias("i")).filter("n > 1 or i").select("key")
    again = stored(every.join(again, "key"), free_shuffles=True)
    content = ["key", "content", "windows"]
    earliest = F.min(F.struct("doc_id", "start")).alias("first")
    first = again.groupBy(*content).agg(earliest, F.max("inner").alias("i"), F.count("*").alias("n"))
    first = stored(first, free_shuffles=True)
    copies = again.join(first.filter("n > 1").select(*content, "first"), content)
    copies = copies.filter(F.struct("doc_id", "start") != F.col("first"))
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    mixed = first.groupBy("key").agg(F.count("*").alias("n"), F.max("i").alias("i")).filter("n > 1 or i").select("key")
    differing = first.join(mixed, "key").select("key", "windows", "first.doc_id", "first.start")
    spans = copies.union(_shared_windows(differing, docs)).groupBy("doc_id")
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3)), strict=True):
                raw, kept, at, n_spans, last = text.as_py().encode(), [], 0, 0, -1
                for span in spans.as_py() or ():
                    if span["start"] > last:
                        n_spans += 1
                    kept.append(raw[at : max(at, span["start"])])
                    at = last = max(at, span["end"])
                rest = b"".join([*kept, raw[at:]])
                digest = hashlib.sha256(rest).hexdigest()
                rows.append((doc_id.as_py(), len(raw), len(raw) - len(rest), n_spans, digest, rest))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, schema)
