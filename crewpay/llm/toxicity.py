"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary
fragments, one that also holds the fragments that mark toxic documents. A
window that the second compresses better has toxic content. Letters are widened
to random bytes first, so that compressed lengths count matched letters and not
how common single letters are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewpay.llm.tables import bounded_sample, written

# Documents of each label to learn from, about.
LEARNED = 3_000
# Letters of a fragment, words of a window, and fragments in each dictionary.
FRAGMENT, WINDOW = 6, 32
ORDINARY, TOXIC = 3_000, 300
_WIDE = np.random.default_rng(5).integers(0, 256, (256, 2), dtype=np.uint8)
_PARAMETERS = {
    "window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 1, "min_match": 7,
    "strategy": zstandard.STRATEGY_FAST, "write_content_size": 0, "write_dict_id": 0,
}


def _widened(text: str) -> bytes:
    return _WIDE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].tobytes()


def windows(text: str | None) -> Iterator[str]:
    """Runs of WINDOW words that cover the whole lower-cased text."""
    words = (text or "").lower().split()
    for at in range(0, max(1, len(words)), WINDOW):
        yield f" {' '.join(words[at : at + WINDOW])} "


@dataclass(frozen=True)
class ToxicityModel:
    """The fragments of both dictionaries, rarest first, and the weights that
    turn a document's gains into a probability; without weights it is 0."""

    ordinary: list[str]
    toxic: list[str]
    weights: tuple[float, ...] = ()

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        common, marks = _widened("\n".join(self.ordinary)), _widened("\n".join(self.toxic))
        # As long as the marks, so that both dictionaries have equal distances.
        filler = np.random.default_rng(9).integers(0, 256, len(marks), dtype=np.uint8).tobytes()
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters(**_PARAMETERS),
            )
            for content in (filler + common + b"\0" * 8, marks + common + b"\0" * 8)
        ]

    def gains(self, text: str | None) -> tuple[float, float]:
        """How many bytes shorter the toxic dictionary makes the windows of a
        text: at most, and on average."""
        ordinary, toxic = self._compressors
        gained = [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in map(_widened, windows(text))]
        return float(max(gained)), float(np.mean(gained))

    def score(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        (a, b, c), (most, mean) = self.weights, self.gains(text)
        return float(1 / (1 + np.exp(-np.clip(a + b * most + c * mean, -30, 30))))


def _calibrated(gains: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression of the label on the gains."""
    x = np.column_stack([np.ones(len(gains)), gains])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w = w + np.linalg.solve(bend, slope)
    return tuple(map(float, w))


def _fragments(text: str) -> set[str]:
    whole = f" {' '.join(text.lower().split())} "
    return {whole[at : at + FRAGMENT] for at in range(len(whole) - FRAGMENT + 1)}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            found = pa.array(sorted(_fragments(text.as_py())), pa.string())
            yield pa.RecordBatch.from_pydict({"fragment": found, "toxic": pa.repeat(pa.scalar(toxic.as_py(), pa.int64()), len(found))})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Dictionaries and weights from ``docs(doc_id, text)`` with ``labels(doc_id,
    toxic)``: about LEARNED documents of each label, or all if it has fewer.
    Labels other than 0 and 1 don't count. Without documents of both labels there
    is nothing to tell apart, and every score is 0.

    Toxic marks are word beginnings found in at least three toxic documents,
    20 times as often there as elsewhere, and far beyond chance.
    """
    clean = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Chosen by their labels alone, so that only the sample's texts are fetched.
    chosen = F.broadcast(bounded_sample(clean, "doc_id", "toxic", LEARNED))
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = written(texts.join(chosen, "doc_id").select("text", "toxic"), "labelled-texts")
    sizes = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel([], [])
    counts = (
        sample.mapInArrow(_counted, "fragment string, toxic long")
        .groupBy("fragment")
        .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
    )
    ordinary = counts.where("o > 0").orderBy(F.desc("o"), "fragment").limit(ORDINARY).toPandas()
    rate = (F.col("t") + F.col("o")) / (bad + good)
    beyond = (F.col("t") / bad - F.col("o") / good) / F.sqrt(rate * (1 - rate) * (1 / bad + 1 / good) + 1e-12)
    marks = (
        counts.where((F.col("t") >= 3) & (F.col("t") / bad > 20 * F.col("o") / good))
        .where(F.col("fragment").startswith(" ") & ~F.substring("fragment", 2, FRAGMENT - 2).contains(" "))
        .withColumn("z", beyond)
        .orderBy(F.desc("z"), "fragment")
        .limit(TOXIC)
        .toPandas()
    )
    marks = marks[marks.z >= max(5.0, 0.3 * marks.z.max())] if len(marks) else marks
    model = ToxicityModel(ordinary.fragment.to_list()[::-1], marks.fragment.to_list()[::-1])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = [model.gains(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {"toxic": batch.column("toxic"), "most": [g[0] for g in gains], "mean": [g[1] for g in gains]}
            )

    known = sample.mapInArrow(measured, "toxic int, most double, mean double").toPandas()
    weights = _calibrated(known[["most", "mean"]].to_numpy(), known.toxic.to_numpy())
    # The sample has more toxic documents than the labels; their odds are put back.
    true = {row[0]: row[1] for row in clean.groupBy("toxic").count().collect()}
    shift = float(np.log(true[1] / true[0] * good / bad))
    return ToxicityModel(model.ordinary, model.toxic, (weights[0] + shift, *weights[1:]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from
    0.5 on) for every whole text of ``docs(doc_id, text)``; a null text counts
    as an empty one. One row for each input row, repeated ones too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
