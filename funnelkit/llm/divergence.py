"""How the wording of each source differs from the other sources of its language.

Terms are counted with Arrow: texts are lower-cased, split and turned into
dictionary codes, and a hash aggregation counts the codes.  Spark adds up the
partial counts.  The terms of a language are then dealt to shards, and each
shard compares all of the language's sources on its terms, column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

#: Everything in ASCII that is not a letter; longer characters are part of terms.
NOT_IN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE, PRIOR = 1_000_000_000, 5
SLICE_BYTES = 8 << 20
SHARD_TERMS = 4096


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``SLICE_BYTES`` of text each."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, count, docs) of the rows of one slice."""
    terms = pc.split_pattern_regex(pc.ascii_lower(batch.column("text").cast(pa.large_string())), NOT_IN_TERMS)
    row, term = pc.list_parent_indices(terms), pc.list_flatten(terms)
    filled = pc.greater(pc.binary_length(term), 0)
    row, term = row.filter(filled), term.filter(filled).dictionary_encode()
    in_row = pa.table({"row": row, "code": term.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    in_row = in_row.combine_chunks()
    groups = {c: batch.column(c).dictionary_encode() for c in ("lang", "source")}
    codes = {c: g.indices.take(in_row["row"]) for c, g in groups.items()}
    coded = pa.table({**codes, "term": in_row["code"], "count": in_row["count_all"]})
    total = coded.group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ([], "count_all")])
    values = {c: g.dictionary for c, g in groups.items()} | {"term": term.dictionary}
    named = {c: v.take(total[c]).cast(pa.string()) for c, v in values.items()}
    return pa.table(named | {"count": total["count_sum"], "docs": total["count_all"]})


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences of each term in a source, and the documents that hold it.

    A null language, source or text is an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                yield from _counted(part).to_batches(max_chunksize=65536)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    # Dealt by term alone, so that what is summed per language next needs no further shuffle.
    partial = partial.repartition("lang", "term")
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> str:
    """SQL of a term's smoothed share in billionths; decimals keep it exact at any size."""
    top = f"cast({SCALE} as decimal(10,0)) * (cast({count} as decimal(19,0)) + {PRIOR})"
    return f"if({terms} = 0, 0, 1 + ({top}) div ({total} + {PRIOR} * {terms}))"


def _pair_sums(shard: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over the terms of one shard.

    Rows without a term give each source's share of a term that it lacks.
    """
    source = pc.rank(shard["source"], tiebreaker="dense").to_numpy() - 1
    lacking = pc.is_null(shard["term"]).to_numpy(zero_copy_only=False)
    share = shard["share"].to_numpy()
    names = np.empty(source.max() + 1, object)
    names[source[lacking]] = shard["source"].filter(pa.array(lacking)).to_pylist()
    code = shard["term"].combine_chunks().dictionary_encode()
    base = np.zeros(len(names), np.int64)
    base[source[lacking]] = share[lacking]
    shares = np.tile(base[:, None], len(code.dictionary))
    shares[source[~lacking], code.indices.drop_null().to_numpy()] = share[~lacking]
    sums = np.stack([np.abs(shares - one).sum(1) for one in shares])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(shard["lang"][0], len(a))
    return pa.table({"lang": lang, "source": pa.array(names[a], pa.string()), "item": pa.array(names[b], pa.string()),
                     "value": pa.array(sums[a, b], pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters, A to Z in lower case; other characters beyond
    ASCII count as letters.  A language keeps the terms that occur in
    ``min_docs`` of its documents.  A term's share in a source is smoothed and
    counted in billionths.  Part ``pair`` gives for every other source of the
    language the summed differences of all shares.  Part ``term`` gives the
    ``top_terms`` terms with the largest excess over the share in the whole
    language.  Ranks go by value, then by item.

    Null texts, languages and sources count as empty ones, repeated rows as
    further documents; other columns are ignored.  A language without a kept
    term has pairs of value 0, and an empty table gives no rows.  The result
    and the work of a shard grow with the square of a language's sources.
    """
    in_lang = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({c: F.sum(x).over(in_lang) for c, x in (("of_lang", "count"), ("held", "docs"))})
    kept = stored(counts.filter(F.col("held") >= min_docs).select("lang", "source", "term", "count", "of_lang"))

    found = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = kept.groupBy("lang").agg(F.sum("count").alias("n_lang"), F.countDistinct("term").alias("terms"))
    groups = found.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("terms") / SHARD_TERMS)).cast("int")))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"),
        F.expr(_share("count", "n", "terms")).alias("share"),
        F.expr(_share("of_lang", "n_lang", "terms")).alias("usual"),
    )
    without = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.expr(_share("0", "n", "terms")).alias("share"),
    )
    sums = shares.drop("usual").union(without).groupBy("lang", "shard").applyInArrow(
        _pair_sums, "lang string, source string, item string, value long"
    )
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = shares.filter("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")
