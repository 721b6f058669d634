"""Benchmark items inside documents, found by MinHash containment.

Items are short and documents long, so only items get a sketch: their sizes
fall into classes by powers of two, and an item keeps the smallest shingle
hash of each of as many hash slots as its class needs.  The share of these
hashes that a document holds estimates how much of the item it contains.
Documents over the class's candidate threshold are compared with the item's
full shingle set.  Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import broadcast_if_small, stored

#: Slots of items above this size class; smaller items keep every shingle.
SLOTS, WHOLE_CLASS = 32, 5
BROADCAST_ROWS = 500_000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which no spaces divide into words.
UNSPACED = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
WORD = (
    rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]][\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED}]]*+"
    rf"|[\p{{L}}\p{{N}}&&[{UNSPACED}]]\p{{M}}*+"
)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null for null."""
    return F.size(F.regexp_extract_all(text, F.lit(WORD), 0))


def _windows(df: DataFrame, width: int, least: int, *keep: str) -> DataFrame:
    """One row per word position with the hashes ``w0``, ``w1`` ... of ``width`` words, null after the text's end.

    Positions with fewer than ``least`` words left are omitted, but never the first.
    """
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD), 0)
    hashed = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("w")).filter(F.size("w") > 0)
    last = F.greatest(F.size("w") - least + 1, F.lit(1))
    shifted = F.arrays_zip(*[F.slice("w", k + 1, last).alias(f"w{k}") for k in range(width)])
    return hashed.select(*keep, F.inline(shifted))


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Distinct (item_id, width, h); an item of fewer words is one shingle of its own width."""
    names = [f"w{k}" for k in range(width)]
    rows = _windows(items, width, width, "item_id")
    held = sum((F.col(x).isNotNull().cast("int") for x in names), F.lit(0))
    # Nulls leave a hash as it is, so a short item's equals that of its words alone.
    return rows.select("item_id", held.alias("width"), F.xxhash64(*names).alias("h")).distinct()


def _shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_id, h) of every shingle of each of the ``widths``."""
    rows = _windows(docs, max(widths), min(widths), "doc_id")
    parts = [
        rows.filter(F.col(f"w{n - 1}").isNotNull()).select("doc_id", F.xxhash64(*[f"w{k}" for k in range(n)]).alias("h"))
        for n in widths
    ]
    return reduce(DataFrame.union, parts)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds an item's shingles.

    Words are runs of letters and digits, compared in lower case; in scripts
    without spaces each character is a word.  Containment is the share of the
    item's distinct ``width``-word shingles that occur in the document, and at
    least ``percent`` per cent.  An item of fewer words must occur as a whole.
    Texts without words, null texts and null ids match nothing, repeated rows
    count once, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    parts = stored(_item_shingles(items.filter("item_id is not null"), width))
    widths = sorted(r["width"] for r in parts.select("width").distinct().collect()) or [width]
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("size"))
    by_size = parts.join(sizes, "item_id").withColumn("size_class", F.ceil(F.log2("size")))
    slot: Column = F.when(F.col("size_class") <= WHOLE_CLASS, F.col("h")).otherwise(F.pmod("h", F.lit(SLOTS)))
    sketch = stored(
        by_size.groupBy("item_id", "size_class", slot.alias("slot"))
        .agg(F.min(F.struct(F.xxhash64("h"), "h"))["h"].alias("h"))
        .select("item_id", "size_class", "h")
    )
    slots = sketch.groupBy("item_id", "size_class").agg(F.count("*").alias("slots"))
    wanted = broadcast_if_small(sketch.select("h").distinct(), BROADCAST_ROWS)
    met = _shingles(docs, widths).join(wanted, "h", "left_semi").distinct()
    # Small items have all shingles in their sketch; of larger ones, a document over the threshold holds far more than a third of it.
    few = F.when(F.col("size_class") <= WHOLE_CLASS, F.ceil(F.col("slots") * percent / 100)).otherwise(
        F.greatest(F.lit(1), F.floor(F.col("slots") * percent / 100 / 3))
    )
    candidates = stored(
        met.join(sketch, "h").groupBy("doc_id", "item_id").agg(F.count("*").alias("matched"))
        .join(slots, "item_id").filter(F.col("matched") >= few).select("doc_id", "item_id")
    )
    texts = docs.join(broadcast_if_small(candidates.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    known = broadcast_if_small(parts.select("h").distinct(), BROADCAST_ROWS)
    full = _shingles(texts, widths).join(known, "h", "left_semi").distinct()
    return (
        full.join(parts, "h")
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("held"))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .filter(100 * F.col("held") >= percent * F.col("size"))
        .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"))
    )
