"""Language identification with bit-sliced Bloom filters over character n-grams.

One table serves all languages: each slot holds a bit per language.  An n-gram's
slots are combined with AND, which gives the set of all languages that use it in
one lookup.  A text's language is the one that most of its n-grams belong to,
after taking off the share that the filter lets through by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import in_small_batches, stored

WORDLIKE = re.compile(r"[^\W\d_]")  # letters, and numerals such as fractions
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Bytes that are no letters (ASCII marks, digits, white space) all count as a space.
BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a bit per language, in as many columns as that takes; ``chance`` is each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray


def ngrams(text: str, size: int = 4) -> np.ndarray:
    """The n-grams of a text's lower-cased UTF-8 bytes, as integers; those with two blanks in a row are left out."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(BLANKS) + b" ", np.uint8)
    blank = raw == 32
    raw = raw[np.append(True, ~(blank[1:] & blank[:-1]))]
    if len(raw) < size:
        return np.empty(0, np.uint32)
    out = np.zeros(len(raw) - size + 1, np.uint32)
    for k in range(size):
        out = (out << np.uint32(8)) | raw[k : len(out) + k]
    return out


def slots_of(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each n-gram's places in a table of ``2 ** bits`` slots."""
    wide = grams.astype(np.uint64)
    return [(wide * m) >> np.uint64(64 - bits) for m in MIXERS]


def train(labelled: DataFrame, most_rows: int = 50_000, share: float = 2e-5, bits: int = 20) -> LanguageFilter:
    """Learn from ``labelled(text, lang)``, rows without a language aside.

    At most about ``most_rows`` rows of each language take part, and all rows of those
    that have no more.  They are chosen by a hash of ``doc_id``, if there is one, and text,
    so copies of a text are chosen apart.  An n-gram belongs to a language if it makes up at least ``share`` of the n-grams
    seen in it, so the filter holds at most ``1 / share`` of them a language.
    """
    key = F.xxhash64(*(c for c in ("doc_id", "text") if c in labelled.columns))
    labelled = labelled.where("text is not null and lang is not null")
    large = labelled.groupBy("lang").count().where(F.col("count") > most_rows).collect()
    if large:
        shares = F.create_map(*(F.lit(x) for r in large for x in (r["lang"], int((1 << 30) * most_rows / r["count"]))))
        labelled = labelled.where(F.pmod(key, F.lit(1 << 30)) < F.coalesce(shares[F.col("lang")], F.lit(1 << 30)))
    labelled = labelled.select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                for i in range(0, len(texts), 1000):
                    grams, seen = np.unique(np.concatenate([ngrams(t) for t in texts[i : i + 1000]]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": seen})

    counted = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = stored(counted, "ngrams")
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    used = counted.join(F.broadcast(total), "lang").where(F.col("n") >= F.greatest(F.lit(2), share * F.col("total")))
    found = used.select("lang", "gram").toPandas()  # 1 / share rows a language at most
    languages = tuple(sorted(found["lang"].unique()))
    slots, chance = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64), np.zeros(len(languages))
    for k, lang in enumerate(languages):
        places = np.concatenate(slots_of(found["gram"][found["lang"] == lang].to_numpy(), bits))
        slots[places, k // 64] |= np.uint64(1 << k % 64)
        chance[k] = (len(np.unique(places)) / len(slots)) ** len(MIXERS)
    narrow = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * t().itemsize), np.uint64)
    return LanguageFilter(languages, slots.astype(narrow), chance)


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in WORDLIKE.finditer(text))


def identify(text: str | None, model: LanguageFilter) -> tuple[str, float]:
    """A text's language and the corrected share of its n-grams that belong to it."""
    if not text or not model.languages or not has_letter(text):
        return "und", 0.0
    grams = ngrams(text)
    bits = len(model.slots).bit_length() - 1
    sets = np.bitwise_and(*(model.slots[at] for at in slots_of(grams, bits)))
    hits = np.array([np.count_nonzero(sets[:, k // 64] & sets.dtype.type(1 << k % 64)) for k in range(len(model.languages))])
    rates = np.clip((hits / max(len(grams), 1) - model.chance) / (1 - model.chance), 0, 1)
    best = int(rates.argmax())
    return model.languages[best], float(rates[best])


def with_language(docs: DataFrame, column: str, model: LanguageFilter) -> DataFrame:
    """``docs`` with a struct ``lang, score`` in ``column``, from the whole text alone.

    A text that is NULL or has no letters gets ``und`` and score 0.  Ties go to the
    first language by name.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, held.value) for t in texts], columns=["lang", "score"])

    return in_small_batches(docs).withColumn(column, predict.asNondeterministic()("text"))
