"""Secrets in texts: known forms, and strings that look random.

Assignments, access keys and long hexadecimal strings are found by their
form.  Other long unbroken strings go through a battery of tests.  Their
alphabet tells the likely encoding; uniformity, runs and serial correlation
tests reject strings that are not random in it.  For the rest, the chance that
ordinary text of the same length looks as even is its p-value, and a
Benjamini-Hochberg cut per length class over the whole corpus bounds the share
of false discoveries.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + "-_+/",
)
#: Chance that two letters of ordinary text are equal, and that neighbours differ in case or kind.
TEXT_COINCIDENCE, TEXT_CHANGES = 0.066, 0.12
NOT_RANDOM = 3.5
SCHEMA = (
    "doc_id long, n_assign long, n_access long, n_hex long, base array<struct<start: int, kind: int, end: int>>, "
    "tested array<struct<start: int, end: int, size: int, level: int>>"
)


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def surprise(value: str) -> int:
    """Tenths of -log10 of the p-value that ordinary text looks like ``value``; 0 if it is not random."""
    value = value.rstrip("=")
    alphabet = next(a for a in ALPHABETS if set(value) <= set(a))
    n, k = len(value), len(alphabet)
    if not re.search(r"[A-Za-z]", value):
        return 0
    codes = [alphabet.index(c) for c in value]
    chi = k / n * sum(codes.count(c) ** 2 for c in set(codes)) - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = [2 * c >= k for c in codes]
    runs = sum(x != y for x, y in zip(high, high[1:], strict=False))
    middle = (k - 1) / 2
    serial = sum((x - middle) * (y - middle) for x, y in zip(codes, codes[1:], strict=False)) / ((k * k - 1) / 12)
    scores = ((chi - (k - 1)) / spread, abs(2 * runs - (n - 1)) / math.sqrt(n - 1), abs(serial) / math.sqrt(n - 1))
    if max(scores) > NOT_RANDOM:
        return 0
    excess = max(k * TEXT_COINCIDENCE - 1, 0.2)
    even = normal_cdf((chi - (k - 1) - (n - 1) * excess) / math.sqrt(spread**2 + 4 * (n - 1) * excess * (1 + excess)))
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 for c in value]
    changes = sum(x != y for x, y in zip(kinds, kinds[1:], strict=False))
    usual = (n - 1) * TEXT_CHANGES
    mixed = normal_cdf((usual - changes) / math.sqrt(usual * (1 - TEXT_CHANGES) + 1))
    both = max(even * mixed, 1e-60)
    return max(0, min(300, int(-10 * math.log10(both * (1 - math.log(both))))))


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """Spans (start, kind, end) of known forms and tested strings (start, end, length class, level)."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base.sort()
    tested = []
    # Both lists run from left to right, so one walk finds the strings apart from all known forms.
    passed = covered = 0
    for m in UNBROKEN.finditer(text):
        while passed < len(base) and base[passed][0] < m.end():
            covered = max(covered, base[passed][2])
            passed += 1
        if covered <= m.start():
            tested.append((m.start(), m.end(), (m.end() - m.start()).bit_length(), surprise(m[0])))
    return base, tested


def _cuts(found: DataFrame, rate: float) -> dict[int, int]:
    """Per length class, the lowest level at which false discoveries stay below ``rate``."""
    levels = found.select(F.explode("tested").alias("t")).groupBy("t.size", "t.level").agg(F.count("*").alias("n"))
    down = Window.partitionBy("size").orderBy(F.desc("level"))
    whole = Window.partitionBy("size")
    kept = (
        levels.withColumns({"above": F.sum("n").over(down), "all": F.sum("n").over(whole)})
        .filter((F.col("level") > 0) & (F.col("all") * F.pow(F.lit(10.0), -F.col("level") / 10) <= rate * F.col("above")))
        .groupBy("size")
        .agg(F.min("level").alias("cut"))
    )
    return {r["size"]: r["cut"] for r in kept.collect()}


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of each document, one row per row of ``docs``.

    Counts per known form, ``base_sha256`` over their spans, and ``spans`` with
    the random-looking strings too, each as kind:start:end in characters.  A null text is
    empty and has no spans; other columns are ignored; an empty table gives no
    rows.  ``rate`` is the accepted share of false discoveries among random-looking strings.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                base, tested = scan(text.as_py() or "")
                kinds = [kind for _, kind, _ in base]
                rows.append({
                    "doc_id": doc_id,
                    **{f"n_{KINDS[k]}": kinds.count(k) for k in range(3)},
                    "base": [dict(zip(("start", "kind", "end"), x, strict=True)) for x in base],
                    "tested": [dict(zip(("start", "end", "size", "level"), x, strict=True)) for x in tested],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    base_type = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])
    tested_type = pa.struct([(n, pa.int32()) for n in ("start", "end", "size", "level")])
    arrow = pa.schema([
        *[(n, pa.int64()) for n in ("doc_id", "n_assign", "n_access", "n_hex")],
        ("base", pa.list_(base_type)),
        ("tested", pa.list_(tested_type)),
    ])
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, SCHEMA))
    cuts = _cuts(found, rate)
    cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else None
    random = F.filter("tested", lambda t: t["level"] >= cut[t["size"]]) if cuts else F.slice("tested", 1, 0)
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    more = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", more))).alias("spans"),
    )
