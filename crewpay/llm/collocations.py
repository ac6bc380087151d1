"""Phrases whose words occur together far more often than apart.

Phrases of one to four words are counted in three passes over the texts. As no
phrase is more frequent than its parts, each pass leaves out what the counts of
the pass before rule out. The counts that remain are put in the order of the
phrases' first words and merged with the counts of their beginnings, then in the
order of their last words and merged with those of their ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewpay.llm.shingles import mixed
from crewpay.llm.tables import written

NO_LANGUAGE = "und"
# Words of the longest phrase.
LONGEST = 4
# Bytes of text counted together.
BLOCK = 1 << 20
# Frequent phrases are marked by so many bits each, in arrays of 16 MB at most.
BITS, MOST_BITS = 16, 1 << 27
# Parts of a language's phrases that are ranked apart before the best of all are.
RANKED_APART = 100

_WORD, _SPACE, _END = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?\n\v\f\r"]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The texts' bytes, cut only where a piece ends."""
    together = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string()))
    data = np.frombuffer(pc.binary_join(together, "\n")[0].as_buffer(), np.uint8)
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not (ends := np.flatnonzero(_KIND[data[end : end + BLOCK]] == _END)).size:
            end += BLOCK
        end = end + int(ends[0]) if end < len(data) else len(data)
        yield data[at:end]
        at = end


@dataclass(frozen=True)
class Words:
    """A block's words in order: the distinct ones, the hash of each, which one
    stands at each place, and the number of its piece."""

    distinct: pa.Array
    hashes: np.ndarray
    code: np.ndarray
    piece: np.ndarray

    @staticmethod
    def of(block: np.ndarray) -> Words:
        kind = _KIND[block]
        edges = np.diff((kind == _WORD).view(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # All words one after another, as Arrow stores a column of texts.
        letters = pa.py_buffer(_LOWER[block[kind == _WORD]])
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(last - first)]).astype(np.int64))
        coded = pa.Array.from_buffers(pa.large_string(), len(first), [None, offsets, letters]).dictionary_encode()
        hashes = [xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()]
        piece = np.searchsorted(np.flatnonzero(kind == _END), first)
        return Words(coded.dictionary, np.array(hashes, np.uint64), coded.indices.to_numpy().astype(np.int64), piece)

    def within_pieces(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words begins at each place."""
        count = max(0, len(self.code) - length + 1)
        return self.piece[:count] == self.piece[len(self.code) - count :]

    def phrase_hashes(self, length: int, lang: str) -> np.ndarray:
        """A hash of the ``length`` words from each place on."""
        count = max(0, len(self.code) - length + 1)
        out = np.full(count, xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
        for k in range(length):
            out = mixed(out * np.uint64(3) + self.hashes[self.code[k : k + count]], 12)
        return out

    def phrases(self, length: int, at: np.ndarray) -> pa.Table:
        """``(phrase, n)`` of the phrases that begin at the places ``at``."""
        # A phrase's number is that of its beginning together with its last word.
        number = self.code[at]
        for k in range(1, length):
            _, number = np.unique(number * len(self.distinct) + self.code[at + k], return_inverse=True)
        _, example, n = np.unique(number, return_index=True, return_counts=True)
        parts = [self.distinct.take(pa.array(self.code[at[example] + k])) for k in range(length)]
        joined = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        return pa.table({"phrase": joined, "n": n})


def _seen(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    at = hashes % np.uint64(len(bits) * 64)
    return (bits[at // np.uint64(64)] >> (at % np.uint64(64)) & np.uint64(1)).astype(bool)


def _counted(docs: DataFrame, found: Callable[[Words, str], Iterator[pa.Table]], key: str, kind: str) -> DataFrame:
    """``(lang, key, n)``, summed over what ``found`` gives for all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for block in _blocks(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                    for counts in found(Words.of(block), lang):
                        counts = counts.add_column(0, "lang", pa.repeat(lang, len(counts)))
                        yield from counts.cast(pa.schema(types)).to_batches()

    types = [("lang", pa.string()), (key, pa.string() if kind == "string" else pa.int64()), ("n", pa.int64())]
    counts = docs.mapInArrow(run, f"lang string, {key} {kind}, n long")
    return counts.groupBy("lang", key).agg(F.sum("n").alias("n"))


def _bits(counts: DataFrame) -> np.ndarray:
    """An array with the bit of each ``hash`` set."""
    size, wanted = 1 << 10, min(MOST_BITS, BITS * counts.count())
    while size < wanted:
        size *= 2
    slot = counts.select((F.col("hash").bitwiseAND(size - 1)).alias("slot"))
    places = slot.groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )
    found, bits = places.toPandas(), np.zeros(size // 64, np.uint64)
    bits[found.place.to_numpy(np.int64)] = found.bits.to_numpy(np.int64).view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of one to LONGEST words that occur
    ``least`` times or more in ``docs(lang, text)``, and ``(lang, total)`` with
    how many words each language has.

    Words, then pairs of frequent words, are first counted by their hashes. These
    counts only say which phrases are worth counting by their words: phrases that
    share a hash or a bit cost time, but change no result.
    """
    context = docs.sparkSession.sparkContext

    def hashed(words: Words, lang: str, length: int, at: np.ndarray) -> pa.Table:
        own, n = np.unique(words.phrase_hashes(length, lang)[at], return_counts=True)
        return pa.table({"hash": own.view(np.int64), "n": n})

    def each_word(words: Words, lang: str) -> Iterator[pa.Table]:
        yield hashed(words, lang, 1, words.within_pieces(1))

    single = written(_counted(docs, each_word, "hash", "long"), "words")
    frequent_words = context.broadcast(_bits(single.where(F.col("n") >= least)))

    def good_words(words: Words, lang: str) -> np.ndarray:
        return _seen(frequent_words.value, words.phrase_hashes(1, lang))

    def each_pair(words: Words, lang: str) -> Iterator[pa.Table]:
        good = good_words(words, lang)
        yield hashed(words, lang, 2, good[:-1] & good[1:] & words.within_pieces(2))

    pairs = written(_counted(docs, each_pair, "hash", "long").where(F.col("n") >= least), "pairs")
    frequent_pairs = context.broadcast(_bits(pairs))

    def each_phrase(words: Words, lang: str) -> Iterator[pa.Table]:
        good = good_words(words, lang)
        yield words.phrases(1, np.flatnonzero(good))
        fits = good[:-1] & good[1:] & _seen(frequent_pairs.value, words.phrase_hashes(2, lang))
        for length in range(2, LONGEST + 1):
            here = words.within_pieces(length)
            for k in range(length - 1):
                here &= fits[k : k + len(here)]
            yield words.phrases(length, np.flatnonzero(here))

    phrases = written(_counted(docs, each_phrase, "phrase", "string").where(F.col("n") >= least), "phrases")
    return phrases, single.groupBy("lang").agg(F.sum("n").alias("total"))


def _strongest(scored: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest scores of each language with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    for group in (["lang", part], ["lang"]):
        ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        scored = ranked.where(F.col("rank") <= most)
    return scored


def collocations(docs: DataFrame, least: int = 30, contained: int = 80, most: int = 2_000) -> DataFrame:
    """The ``most`` strongest collocations of each language in ``docs(lang, text)``.

    Texts are lower-cased (A to Z), split into pieces at punctuation and line
    ends, and those into words at blanks and tabs. Candidates are phrases of two to
    four words within a piece that occur ``least`` times or more. A candidate's
    score is two million times its count over the summed counts of its two parts,
    rounded down, where it is cut so that this is lowest (of equal scores, as early
    as possible). Those that a longer candidate holds in ``contained`` percent of
    their occurrences or more are left out.

    Returns ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its parts, the language's number of words
    ``n``, and ``score``. Equal scores are ordered by count, then by phrase. Null and
    empty texts have no words; repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    counts, totals = frequent_phrases(texts, least)
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size, cut = F.size("words"), F.col("k")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), cut).alias("beginning"), part(cut + 1, size - cut).alias("end")
    )
    # Merged in the order of the phrases' beginnings, then in that of their ends.
    beginnings = counts.select("lang", F.col("phrase").alias("beginning"), F.col("n").alias("l"))
    ends = counts.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r"))
    parted = cuts.join(beginnings.hint("merge"), ["lang", "beginning"]).join(ends.hint("merge"), ["lang", "end"])
    wide = F.col("a").cast("decimal(20,0)")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = (
        parted.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("weakest"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min("weakest").alias("weakest"))
    )
    # A phrase within a much longer one is also within one of a single word more.
    longer = candidates.where(size > 2)
    held = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
    extended = longer.select("lang", held.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < wide * contained)
    )
    return _strongest(kept.select("lang", "phrase", "a", "weakest.*"), most).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
