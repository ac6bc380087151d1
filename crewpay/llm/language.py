"""Language of whole texts, from bit-sliced filters of each language's n-grams.

Every slot of a filter holds one bit for each language. An n-gram is hashed to
a few slots, and the bits they share name all languages that use it. A text is
in the language with the most n-grams, less those that only seem to be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewpay.llm.shingles import mixed
from crewpay.llm.tables import bounded_sample

UNKNOWN = "und"
# Documents of each language to learn from, about.
LEARNED = 5_000
# Bytes of an n-gram, and its least share of a language's n-grams: a language
# has at most one over that many.
GRAM, LEAST_SHARE = 4, 1e-4
SLOTS, HASHES = 1 << 18, 3
# Bytes of a text looked at together.
PIECE = 1 << 20

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a lower-cased text as numbers, piece by piece; all ASCII
    characters but letters count as spaces. Spaces around the text give even a
    single letter an n-gram."""
    data = _LETTER[np.frombuffer(f" {text.lower()}  ".encode("utf-8", "replace"), np.uint8)]
    for at in range(0, len(data) - GRAM + 1, PIECE):
        part = data[at : at + PIECE + GRAM - 1].astype(np.uint64)
        out = part[: len(part) - GRAM + 1].copy()
        for k in range(1, GRAM):
            out |= part[k : len(out) + k] << np.uint64(8 * k)
        yield out


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` has a row for each slot and a 64-bit word for every 64
    languages; ``seeming`` is each language's share of false hits."""

    languages: list[str]
    slots: np.ndarray
    seeming: np.ndarray

    @staticmethod
    def of(known: pd.DataFrame) -> LanguageFilters:
        """Filters for the n-grams of ``known(lang, gram)``."""
        languages = sorted(known.lang.unique())
        slots = np.zeros((SLOTS, -(-max(1, len(languages)) // 64)), np.uint64)
        for n, language in enumerate(languages):
            own = known.gram[known.lang == language].to_numpy().astype(np.uint64)
            for k in range(HASHES):
                slots[_slot(own, k), n // 64] |= np.uint64(1 << n % 64)
        full = [_bits(slots, n).mean() for n in range(len(languages))]
        return LanguageFilters(languages, slots, np.array(full) ** HASHES)

    def detect(self, text: str | None) -> tuple[str, float, float, int]:
        """The language, its share of all languages' hits, the share of the
        text's n-grams that it knows, and how many n-grams there are."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0, 0
        hits, total = np.zeros(len(self.languages)), 0
        for part in grams(text):
            shared = self.slots[_slot(part, 0)]
            for k in range(1, HASHES):
                shared &= self.slots[_slot(part, k)]
            hits += [_bits(shared, n).sum() for n in range(len(self.languages))]
            total += len(part)
        if not hits.any():
            return (self.languages or [UNKNOWN])[0], 0.0, 0.0, total
        hits = np.maximum(0, hits - total * self.seeming) / (1 - self.seeming)
        best = int(hits.argmax())
        score, known = hits[best] / max(hits.sum(), 1e-9), min(1, hits[best] / total)
        return self.languages[best], float(score), float(known), total


def _slot(gram: np.ndarray, k: int) -> np.ndarray:
    return (mixed(gram, 7 + k) % np.uint64(SLOTS)).astype(np.int64)


def _bits(words: np.ndarray, n: int) -> np.ndarray:
    return (words[:, n // 64] >> np.uint64(n % 64)) & np.uint64(1)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from the n-grams of ``labelled(doc_id, text, lang)``, about
    LEARNED documents of each language, or all if it has fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for language, texts in rows.groupby("lang").text:
                for at in range(0, len(texts), 256):
                    parts = [g for text in texts.iloc[at : at + 256] for g in grams(text)]
                    gram, count = np.unique(np.concatenate(parts or [np.empty(0, np.uint64)]), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.repeat(language, len(gram)), "gram": gram.astype(np.int64), "n": count}
                    )

    clean = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counted = (
        bounded_sample(clean, "doc_id", "lang", LEARNED)
        .select("lang", "text")
        .mapInArrow(run, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    known = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE)
    return LanguageFilters.of(known.select("lang", "gram").toPandas())


def detect_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The language of every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``lang_pred`` (``und`` for a null text or one without a
    letter; the first language, with score 0, for one without an n-gram of any),
    ``score`` (its share of
    all hits, 0 to 1), ``known`` (the share of the text's n-grams that the
    language uses) and ``n_grams`` (how many the text has, 0 without a letter),
    one row for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.detect(text.as_py()) for text in batch.column("text")]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), _TYPES, strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "known", "n_grams"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, known double, n_grams long"
    )


_TYPES = (pa.string(), pa.float64(), pa.float64(), pa.int64())
