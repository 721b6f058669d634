"""Near-duplicate embeddings with an inverted multi-index.

Each half of a unit vector is coded by its nearest centre in a codebook of its
own; the two codes name a cell of a product grid.  A vector visits the cells
that lie nearest behind the borders of its own, in the order of their distance,
until the target recall is met; there every candidate is verified.

Very large groups of copies never meet in a cell.  Vectors within half the
allowed angle of one centre are all links of each other, so such a group is
counted, not compared; only vectors on its fringe are compared with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.storage import broadcast_if_small, stored

#: Members of a group within a sample that make it dense.
DENSE = 24
BLOCK_ROWS = 8192
STEP = 512
ROUNDING = 1e-9
#: Label types that are compared as they are; others go by their hash.
WHOLE = ("byte", "short", "integer", "long")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow for very large entries."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    rng = np.random.default_rng(size)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(steps):
        code = (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        held = np.bincount(code, minlength=len(centres))[:, None]
        centres = np.where(held > 0, sums / np.maximum(held, 1), centres)
    return centres


@dataclass
class MultiIndex:
    """Two codebooks, the radius of a visit, and the centres of dense groups."""

    books: list[np.ndarray]
    reach: float
    cosine: float
    labels: np.ndarray
    centres: np.ndarray

    @property
    def size(self) -> int:
        return len(self.books[1])

    def borders(self, units: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Squared distance to the border of each centre's region, per half, and the own cell."""
        squares, codes = [], []
        for half, book in zip(np.array_split(units, 2, axis=1), self.books, strict=True):
            far = np.square(book).sum(1) - 2 * half @ book.T
            code = far.argmin(1)
            apart = np.sqrt(np.maximum(np.square(book[:, None] - book[None]).sum(-1), 1e-300))
            beyond = (far - far[np.arange(len(far)), code][:, None]) / (2 * apart[code])
            beyond[np.arange(len(far)), code] = 0
            squares.append(np.square(beyond))
            codes.append(code)
        return squares, codes[0] * self.size + codes[1]

    def visits(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The own cell of each vector, and (row, cell) for the later cells that it visits.

        Two sequences, the codes of each half by distance, are run through
        together: for each code of the first half as many of the second as the
        reach leaves.  Of two cells the earlier visits the later, so that a
        pair meets once.
        """
        (first, second), home = self.borders(units)
        order = [x.argsort(1, kind="stable") for x in (first, second)]
        first, second = (np.take_along_axis(x, o, 1) for x, o in zip((first, second), order, strict=True))
        rows, cells = [], []
        for k in range(first.shape[1]):
            left = self.reach - first[:, k]
            if not (left >= 0).any():
                break
            row, rank = np.nonzero(second <= left[:, None])
            cell = order[0][row, k] * self.size + order[1][row, rank]
            later = cell > home[row]
            rows.append(row[later])
            cells.append(cell[later])
        return home, np.concatenate(rows), np.concatenate(cells)

    def groups(self, units: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The dense group of each vector or -1, and (row, group) for the groups whose fringe it is on.

        A vector is compared with members of a group if it may link with one of
        them; of two groups the earlier one's members are compared.
        """
        group = np.full(len(units), -1)
        if not len(self.centres):
            return group, np.empty(0, int), np.empty(0, int)
        near = np.where(labels[:, None] == self.labels, units @ self.centres.T, -2)
        angle = math.acos(self.cosine)
        inside = near >= math.cos(angle / 2) + ROUNDING
        group = np.where(inside.any(1), inside.argmax(1), -1)
        row, fringe = np.nonzero(near >= math.cos(min(1.5 * angle, math.pi)) - ROUNDING)
        apart = (group[row] < 0) | (group[row] < fringe)
        return group, row[apart], fringe[apart]


def fit_index(sample: np.ndarray, labels: np.ndarray, cosine: float, recall: float, codes: int) -> MultiIndex:
    """A multi-index with ``codes`` centres per half, fitted on a sample of unit vectors.

    The reach is measured: sample vectors get neighbours at the lowest similarity
    that links, shifted toward other sample vectors, and the reach covers the
    cells of as many of them as ``recall`` asks for.  Recall 1 visits every
    cell that may hold a link.
    """
    halves = np.array_split(sample, 2, axis=1)
    index = MultiIndex([codebook(h, codes) for h in halves], 0.0, cosine, labels[:0], sample[:0])
    limit = 2 - 2 * cosine
    rng = np.random.default_rng(7)
    some = sample[rng.integers(0, len(sample), 8192)]
    toward = sample[rng.integers(0, len(sample), 8192)] - sample[rng.integers(0, len(sample), 8192)]
    toward += rng.normal(size=toward.shape) * 1e-3
    toward -= (toward * some).sum(1, keepdims=True) * some
    toward /= np.maximum(np.linalg.norm(toward, axis=1, keepdims=True), 1e-300)
    (first, second), _ = index.borders(some)
    cell = index.borders(cosine * some + math.sqrt(1 - cosine**2) * toward)[1]
    needed = first[np.arange(len(some)), cell // index.size] + second[np.arange(len(some)), cell % index.size]
    index.reach = limit + ROUNDING if recall >= 1 else min(limit, float(np.quantile(needed, recall, method="higher")))

    near = math.cos(math.acos(cosine) / 2) + ROUNDING
    found: list[int] = []
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        free = np.ones(len(rows), bool)
        held = np.concatenate([(sample[r] @ sample[rows].T >= near).sum(1) for r in np.array_split(rows, -(-len(rows) // STEP))])
        for i in np.argsort(-held, kind="stable"):
            if held[i] < DENSE:
                break
            members = free & (sample[rows] @ sample[rows[i]] >= near)
            if free[i] and members.sum() >= DENSE:
                found.append(int(rows[i]))
                free &= ~members
    index.labels, index.centres = labels[found], sample[found]
    return index


class Block:
    """Vectors of one cell or dense group, held to be compared with the vectors that visit them.

    ``roots`` stand for the vectors in links: the smallest id of a vector's dense
    group or its own.  A family of linked vectors is joined by one link for each.
    """

    def __init__(self, cosine: float, grouped: bool):
        self.cosine, self.grouped = cosine, grouped
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.units: np.ndarray | None = None

    def hold(self, units: np.ndarray, ids: np.ndarray, roots: np.ndarray) -> None:
        self.parts.append((units, ids, roots))

    def _close(self) -> None:
        """Compare the held vectors with each other, unless they are a dense group."""
        if self.units is not None or not self.parts:
            return
        self.units, self.ids, self.roots = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.family, self.links = np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64)
        if self.grouped:
            self.family[:] = 0
            return
        for start in range(0, len(self.ids), STEP):
            hits = self.units[start : start + STEP] @ self.units[start:].T >= self.cosine
            hits &= np.arange(len(hits))[:, None] < np.arange(hits.shape[1])[None]
            self.links[start : start + len(hits)] += hits.sum(1)
            self.links[start:] += hits.sum(0)
            for i in np.flatnonzero(hits.any(1)):
                self._join(np.append(np.flatnonzero(hits[i]), i) + start)

    def _join(self, rows: np.ndarray) -> None:
        families = np.unique(self.family[rows])
        if len(families) > 1:
            self.family[np.isin(self.family, families[1:])] = families[0]

    def visit(self, units: np.ndarray, ids: np.ndarray, roots: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare visitors with the held vectors: (id, links, root, root of a link) of those with links."""
        self._close()
        if self.units is None:
            return
        for start in range(0, len(ids), STEP):
            part = slice(start, start + STEP)
            hits = units[part] @ self.units.T >= self.cosine
            self.links += hits.sum(0)
            found = np.flatnonzero(hits.any(1))
            for i in found:
                self._join(np.flatnonzero(hits[i]))
            some = self.roots[hits[found].argmax(1)]
            yield ids[part][found], hits[found].sum(1), roots[part][found], some

    def finish(self) -> Iterator[tuple[np.ndarray, ...]]:
        """The same columns for the held vectors that have links."""
        self._close()
        if self.units is not None:
            found = np.flatnonzero(self.links)
            yield self.ids[found], self.links[found], self.roots[found], self.roots[self.family[found]]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of unit vectors."""
    return unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _search(cosine: float):
    """Compares the vectors of each (label, place, block); rows come sorted, visitors last."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, Block(cosine, False)
        for batch in batches:
            cells = np.stack([batch.column(i).to_numpy() for i in range(3)])
            asks = batch.column(3).to_numpy(zero_copy_only=False)
            ids, roots, units = batch.column(4).to_numpy(), batch.column(5).to_numpy(), _matrix(batch.column(6))
            new = np.flatnonzero((np.diff(cells) != 0).any(0) | np.diff(asks)) + 1
            for start, end in zip([0, *new], [*new, len(ids)], strict=True):
                part = slice(start, end)
                if key != tuple(cells[:, start]):
                    yield from map(links, block.finish())
                    key = tuple(cells[:, start])
                    block = Block(cosine, key[1] < 0)
                if asks[start]:
                    yield from map(links, block.visit(units[part], ids[part], roots[part]))
                else:
                    block.hold(units[part], ids[part], roots[part])
        yield from map(links, block.finish())

    def links(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "a", "b"])

    return search


def _places(index: MultiIndex, heads: np.ndarray | None = None, fringes: np.ndarray | None = None):
    """Deals vectors to the places where they are compared.

    Without ``heads`` it only counts, for each place, the vectors held and the
    visits, and finds the smallest id held.  A place is a cell or, below zero, a
    dense group; a group that has no vector on its fringe is not compared.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            units = _matrix(batch.column(2))
            home, row, cell = index.visits(units)
            group, near, fringe = index.groups(units, labels)
            free = group[row] < 0
            rows = np.concatenate([np.arange(len(ids)), row[free], near])
            place = np.concatenate([np.where(group < 0, home, -1 - group), cell[free], -1 - fringe])
            asks = np.arange(len(rows)) >= len(ids)
            if heads is None:
                table = pa.table({"label": labels[rows], "place": place, "held": ~asks, "asks": asks, "id": ids[rows]})
                table = table.set_column(4, "id", pa.array(ids[rows], mask=asks))
                total = table.group_by(["label", "place"]).aggregate([("held", "sum"), ("asks", "sum"), ("id", "min")])
                total = total.select(["label", "place", "held_sum", "asks_sum", "id_min"])
                yield from total.cast(pa.schema([(c, pa.int64()) for c in total.column_names])).to_batches()
                continue
            root = np.where(group < 0, ids, heads[group]) if len(heads) else ids
            needed = np.flatnonzero((place >= 0) | fringes[np.maximum(-1 - place, 0)]) if len(heads) else slice(None)
            rows, place, asks = rows[needed], place[needed], asks[needed]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels[rows]), pa.array(place), pa.array(asks), pa.array(ids[rows]), pa.array(root[rows]),
                 batch.column(2).take(pa.array(rows))],
                ["label", "place", "asks", "id", "root", "v"],
            )

    return deal


def _members(index: MultiIndex, heads: np.ndarray, sizes: np.ndarray):
    """(id, links, head) of the vectors in dense groups, all linked with each other."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                group, _, _ = index.groups(_matrix(batch.column(2)), batch.column(1).to_numpy())
                found = np.flatnonzero(group >= 0)
                columns = batch.column(0).take(pa.array(found)), sizes[group[found]] - 1, heads[group[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "head"])

    return members


def _with_blocks(dealt: DataFrame, sizes: DataFrame) -> DataFrame:
    """``dealt`` with ``block``: large places are split, and each pair of their blocks meets once."""
    large = sizes.filter(F.col("held") > 2 * BLOCK_ROWS).select(
        "label", "place", F.ceil(F.col("held") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    placed = dealt.join(broadcast_if_small(large, 100_000), ["label", "place"], "left").na.fill(1, ["blocks"])
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("asks")))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    ahead = F.filter(every, lambda b: (F.col("place") >= 0) & _is_ahead(F.pmod(b["block"] - own, F.col("blocks")), own))
    home = F.array(F.struct(own.alias("block"), F.lit(False).alias("asks")))
    there = F.when(F.col("asks"), every).when(F.col("blocks") == 1, home).otherwise(F.concat(home, ahead))
    return placed.withColumn("there", F.explode(there)).select(
        "label", "place", F.col("there.block").alias("block"), F.col("there.asks").alias("asks"), "id", "root", "v"
    )


def _is_ahead(steps, own):
    """Whether a block visits the one so many steps on: half of the others, so that either of two visits the other."""
    half = F.col("blocks") / 2
    return (steps > 0) & ((steps < half) | ((steps == half) & (own < half)))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.999, cell_rows: int = 2048, sample_rows: int = 8192
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors of one label link when their cosine is ``cosine`` or more.
    ``n_links`` counts the links found, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vector that stands for its
    component.  ``recall`` is the share of links at the very limit of
    similarity to be found; nearer ones are found more often, and those within
    dense groups always.  With recall 1 the search is exact.  The index is
    fitted on ``sample_rows`` vectors; all are indexed and searched.

    Without a label, and where the vector is null, empty, zero, holds a null
    or non-finite entry or is not of the commonest length, a row has no link.
    Of rows that repeat an id the one with the smallest label and vector
    counts, and all get its result.  A null id has a null component and is not
    kept.  Other columns are ignored, and an empty table gives no rows.
    """
    v = F.col("embedding")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & F.exists(v, lambda x: x != 0)
    )
    once = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "embedding")).alias("of"))
    label = F.col("of.label")
    label = label.cast("long") if vectors.schema["label"].dataType.typeName() in WHOLE else F.xxhash64(label)
    rows = stored(once.select("id", label.alias("label"), F.col("of.embedding").alias("v")))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.filter(F.size("v") == (widths["width"] if widths else 0))

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("label", "v").toPandas()
    all_ids = vectors.select(F.col("vec_id"))
    if sample.empty:
        found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, component long")
        return _result(all_ids, found)
    in_label = rows.groupBy("label").count().agg(F.sum(F.pow("count", F.lit(2))) / F.sum("count")).first()[0]
    codes = min(max(1, math.ceil(math.sqrt(in_label / cell_rows))), max(1, len(sample) // 8))
    index = fit_index(unit(np.stack(sample["v"])), sample["label"].to_numpy(), cosine, recall, codes)

    counted = rows.mapInArrow(_places(index), "label long, place long, held long, asks long, id long")
    sizes = stored(counted.groupBy("label", "place").agg(*(f(c).alias(c) for f, c in
                                                           ((F.sum, "held"), (F.sum, "asks"), (F.min, "id")))))
    heads, held, fringes = (np.zeros(len(index.centres), t) for t in (np.int64, np.int64, bool))
    for g in sizes.filter("place < 0 and held > 0").collect():
        heads[-1 - g["place"]], held[-1 - g["place"]], fringes[-1 - g["place"]] = g["id"], g["held"], g["asks"] > 0

    schema = rows.select(F.lit(0).cast("long").alias("label"), F.lit(0).cast("long").alias("place"),
                         F.lit(True).alias("asks"), "id", F.col("id").alias("root"), "v").schema
    dealt = _with_blocks(rows.mapInArrow(_places(index, heads, fringes), schema), sizes)
    places = ("label", "place", "block")
    met = dealt.repartition(*places).sortWithinPartitions(*places, "asks")
    links = stored(met.mapInArrow(_search(cosine), "id long, links long, a long, b long"))
    joined = stored(connected_components(links.select("a", "b")))
    found = links.select("id", "links", F.lit(None).cast("long").alias("component")).union(
        joined.select("node", F.lit(0), "component")
    )
    if len(heads):
        # One row at most for each dense group, of which the sample bounds the number.
        of_heads = F.broadcast(joined.filter(F.col("node").isin(heads.tolist())).withColumnRenamed("node", "head"))
        members = rows.mapInArrow(_members(index, heads, held), "id long, links long, head long")
        found = found.union(members.join(of_heads, "head", "left").select("id", "links", F.coalesce("component", "head")))
    found = found.groupBy(F.col("id").alias("vec_id")).agg(
        F.sum("links").alias("links"), F.min("component").alias("component")
    )
    return _result(all_ids, found)


def _result(ids: DataFrame, found: DataFrame) -> DataFrame:
    component = F.coalesce("component", "vec_id")
    return ids.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
