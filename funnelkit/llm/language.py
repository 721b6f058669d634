"""Language identification with hyperdimensional profiles.

Each letter has a random vector of plus and minus ones.  Shifting the vectors
by their place and multiplying them binds three neighbouring letters into one
vector; their sum over a text is its profile.  Summed over a language's
documents they give its prototype, and a document has the language whose
prototype lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import broadcast_if_small, is_held_out

DIM = 512
#: Letters are folded into this many symbols; symbol 0 stands for whatever lies between words.
SYMBOLS = 128


class Profiles:
    """Turns texts into profiles; keeps the vectors of the letter triples it has met."""

    def __init__(self, seed: int = 6):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIM))
        self.places = [np.roll(letters, place, axis=1) for place in (2, 1, 0)]
        self.row = np.full(SYMBOLS**3, -1, np.int32)
        self.bound = np.empty((0, DIM), np.float32)
        self.symbol = np.zeros(0x110000, np.uint8)
        for code in range(0x30000):
            if chr(code).isalpha():
                self.symbol[code] = 1 + code % (SYMBOLS - 1)

    def profile(self, text: str) -> np.ndarray | None:
        """The unit profile of a text; None if it has no letter."""
        s = self.symbol[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        s = s[np.append(True, (s[1:] != 0) | (s[:-1] != 0))].astype(np.int32)
        if not s.any():
            return None
        triples, counts = np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)
        new = triples[self.row[triples] < 0]
        if len(new):
            a, b, c = new // SYMBOLS**2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
            vectors = self.places[0][a] * self.places[1][b] * self.places[2][c]
            self.row[new] = np.arange(len(self.bound), len(self.bound) + len(new))
            self.bound = np.concatenate([self.bound, vectors.astype(np.float32)])
        total = counts.astype(np.float32) @ self.bound[self.row[triples]]
        return total / max(np.linalg.norm(total), 1e-9)


def prototypes(docs: DataFrame, sample_docs: int = 2000) -> dict[str, np.ndarray]:
    """A unit vector per language, from about ``sample_docs`` documents of each that are not held out."""
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & ~is_held_out())
    share = known.groupBy("lang").agg((F.lit(sample_docs) / F.count("*")).alias("share"))
    chosen = known.join(broadcast_if_small(share, 100_000), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (v := profiles.profile(text or "")) is not None:
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        if sums:
            yield pd.DataFrame({
                "lang": np.repeat([*sums], DIM),
                "place": np.tile(np.arange(DIM), len(sums)),
                "value": np.concatenate([*sums.values()]),
            })

    rows = chosen.select("lang", "text").mapInPandas(add, "lang string, place int, value double")
    found: dict[str, np.ndarray] = {}
    for r in rows.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(r["lang"], np.zeros(DIM))[r["place"]] = r["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items())}


def identify_language(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row of ``docs``.

    Languages are learned from the rows' own ``lang``.  ``score`` is the cosine
    to the prototype, not below 0.  Texts that are null or have no letter, and
    all texts if no language is known, are ``und`` with score 0.  Other columns
    are ignored, and an empty table gives no rows.
    """
    known = prototypes(docs, sample_docs)
    names, matrix = [*known], np.stack([*known.values()]).astype(np.float32) if known else None

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for batch in batches:
            found = []
            for text in batch.column(2):
                v = profiles.profile(text.as_py() or "") if names else None
                if v is None:
                    found.append(("und", 0.0))
                else:
                    near = matrix @ v
                    found.append((names[int(near.argmax())], float(np.clip(near.max(), 0, 1))))
            langs, scores = zip(*found, strict=True) if found else ((), ())
            columns = [batch.column(0), batch.column(1), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), is_held_out().alias("held_out"), "text")
    return rows.mapInArrow(each, "doc_id long, held_out boolean, lang_pred string, score double")
