"""Near-duplicate documents by fast similarity sketching.

A document is the set of its hashed word shingles. Each set is sketched by
rounds of hashed bin placement (every round throws all shingles into bins and
keeps each bin's smallest value; after as many rounds as there are bins, bin i
takes the overall minimum of round i), which fills every bin for any set size.
Runs of bins are the bands; documents that share a band are candidates, and
links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewpay.llm.components import components
from crewpay.llm.shingles import mixed, shingle_sets
from crewpay.llm.tables import written

# Bins of a band and bands of a sketch, at most, and the share of pairs at the
# threshold that may have no band in common.
ROWS, BANDS, MISSED = 7, 32, 0.001
# Members and shingles of a bucket compared at once with as many others.
BLOCK_SETS, BLOCK_SHINGLES = 256, 400_000
# Sets sketched together.
SKETCHED = 256
_EMPTY = np.uint64(2**64 - 1)


def sketches(shingles: np.ndarray, owner: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """The sketch of each of ``sets`` non-empty sets, given the hashes of all of
    them and whose each one is: two sets of Jaccard similarity s agree in a
    share of about s of their bins."""
    out = np.full((sets, bins), _EMPTY)
    flat = out.reshape(-1)
    for turn in range(2 * bins):
        value = mixed(shingles, 1000 + turn)
        low = (value & np.uint64((1 << 40) - 1)) | np.uint64(turn << 40)
        if turn < bins:
            place = ((value >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        else:
            place = turn - bins
        np.minimum.at(flat, owner * bins + place, low)
        open_ = (out == _EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[open_], owner[open_]
        if not len(owner):
            break
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _sum(x: np.ndarray) -> int:
    return int(_signed(x.sum(keepdims=True))[0])


def banding(percent: int) -> tuple[int, int]:
    """How many bands, of how many bins each, leave at most MISSED of the pairs
    with a similarity of ``percent`` without a common band. Low thresholds take
    shorter bands, as they would need very many long ones."""
    for rows in range(ROWS, 0, -1):
        apart = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log(apart)) if apart else 1
        if bands <= BANDS:
            break
    return bands, rows


def _bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash for each set and band."""
    if not sets:
        return np.empty((0, bands), np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = sketches(np.concatenate(sets), owner, len(sets), bands * rows)
    bins = bins.reshape(len(sets), bands, rows)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for k in range(rows):
        out = mixed(out * np.uint64(7) + bins[:, :, k], 50 + k)
    return _signed(out)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the set's size, a 128-bit key that
    equal sets share, and one hash for each band (none for an empty set)."""
    shape = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            sizes, keys, more, bands = [], [], [], []
            while group := list(islice(sets, SKETCHED)):
                full = [s for s in group if len(s)]
                rows = iter(_bands(full, *shape))
                sizes += [len(s) for s in group]
                keys += [_sum(mixed(s, 3)) for s in group]
                more += [_sum(mixed(s, 4)) for s in group]
                bands += [next(rows) if len(s) else [] for s in group]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(more, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key1", "key2", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_signed(s) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return F.lit(100) * common >= F.lit(percent) * (a + b - common)


def _leader_links(
    members: DataFrame, sets: DataFrame, known: DataFrame | None, leaders: int, percent: int
) -> DataFrame:
    """Links between the members of each bucket and a few of them as leaders.

    Leaders are chosen by a hash of the id alone, so a group that fills many
    buckets has few leaders and few pairs. ``known`` holds the components so
    far: only pairs across components are compared.
    """
    if known is None:
        rows = members.withColumn("comp", F.col("id"))
    else:
        rows = written(_with_component(members, known), "members")
    heads = [
        F.min_by(F.struct("id", "n", "comp"), F.xxhash64("id", F.lit(len(members.columns) + i)))
        for i in range(leaders)
    ]
    chosen = written(
        rows.groupBy("bucket")
        .agg(F.array_distinct(F.array(*heads)).alias("heads"), F.min("comp").alias("lo"), F.max("comp").alias("hi"))
        .where("lo <> hi")
        .select("bucket", "heads"),
        "leaders",
    )
    pairs = (
        rows.join(chosen, "bucket")
        .select("id", "n", "comp", F.explode("heads").alias("h"))
        .where("comp <> h.comp")
        .where(F.lit(100) * F.least("n", "h.n") >= F.lit(percent) * F.greatest("n", "h.n"))
        .select(F.least("id", "h.id").alias("a"), F.greatest("id", "h.id").alias("b"))
        .distinct()
    )
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        written(pairs, "pairs")
        .join(left, "a")
        .join(right, "b")
        .where(_similar(common, F.size("sa"), F.size("sb"), percent))
        .select("a", "b")
    )


def _with_component(members: DataFrame, known: DataFrame) -> DataFrame:
    return members.join(known, "id", "left").select(
        "bucket", "id", "n", F.coalesce("component_id", "id").alias("comp")
    )


def _compare(percent: int):
    """Links across components between the two sides of one pair of blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        home, away = rows[rows.home], rows[~rows.home]
        links: list[tuple[int, int]] = []
        if len(home) and len(away):
            sets = [np.asarray(s) for s in (*home.shingles, *away.shingles)]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            values, column = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            common = np.zeros((len(home), len(away)), np.float32)
            for at in range(0, len(values), 8192):
                lo, hi = np.searchsorted(column, [at, at + 8192])
                has = np.zeros((len(sets), min(8192, len(values) - at)), np.float32)
                has[owner[lo:hi], column[lo:hi] - at] = 1
                common += has[: len(home)] @ has[len(home) :].T
            both = sizes[: len(home), None] + sizes[None, len(home) :]
            near = 100 * common.astype(np.int64) >= percent * (both - common.astype(np.int64))
            near &= home.comp.to_numpy()[:, None] != away.comp.to_numpy()[None, :]
            i, j = np.nonzero(near)
            # One link for each pair of components is enough to join them.
            one = pd.DataFrame({"a": home.id.to_numpy()[i], "b": away.id.to_numpy()[j]})
            one["p"], one["q"] = home.comp.to_numpy()[i], away.comp.to_numpy()[j]
            links = one.drop_duplicates(["p", "q"])[["a", "b"]]
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _rest_links(members: DataFrame, sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Every link the leaders left open: in buckets that still hold several
    components, all members outside the bucket's largest one are compared with
    all members, in blocks of bounded size, so a large bucket is many tasks."""
    rows = written(_with_component(members, known), "members")
    parts = rows.groupBy("bucket", "comp").agg(F.count("*").alias("c"), F.sum("n").alias("w"))
    open_ = written(
        parts.groupBy("bucket")
        .agg(
            F.max_by("comp", "c").alias("largest"),
            F.count("*").alias("comps"),
            F.greatest(F.sum("c") / BLOCK_SETS, F.sum("w") / BLOCK_SHINGLES).alias("blocks"),
            F.sum("c").alias("size"),
        )
        .where("comps > 1 and size > 2")
        .select("bucket", "largest", F.ceil("blocks").cast("int").alias("blocks")),
        "open",
    )
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    held = written(
        rows.join(open_, "bucket").select("bucket", "id", "comp", "largest", block.alias("k"), every.alias("js")),
        "held",
    )
    home = held.where("comp <> largest").select(
        "bucket", "id", "comp", F.lit(True).alias("home"), F.col("k").alias("i"), F.explode("js").alias("j")
    )
    away = held.select(
        "bucket", "id", "comp", F.lit(False).alias("home"), F.explode("js").alias("i"), F.col("k").alias("j")
    )
    return (
        home.unionByName(away)
        .join(sets, "id")
        .groupBy("bucket", "i", "j")
        .applyInPandas(_compare(percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked if 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word shingles (A-Z lower-cased, words split at ASCII white
    space). Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is
    that document). A text with fewer words is one shingle; null and empty
    texts have none and link with nothing. Rows of a repeated id each come back.

    A pair at the threshold shares a band with a probability of about 0.999, a
    closer one with a higher. Equal sets are one class from the start, so exact
    copies are never paired.
    """
    signed = written(signatures(docs, words, percent), "signatures")
    same = ["n_shingles", "key1", "key2"]
    classes = written(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = written(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = written(banded.join(shared, "bucket").select("bucket", "id", "n"), "members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = written(
        _sets(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi"), words).dropDuplicates(["id"]),
        "sets",
    )
    links = written(_leader_links(members, sets, None, 1, percent), "links")
    for step in ("leaders", "rest"):
        known = written(components(links), "components")
        more = (
            _leader_links(members, sets, known, 4, percent)
            if step == "leaders"
            else _rest_links(members, sets, known, percent)
        )
        links = written(links.unionByName(more), "links")
    linked = classes.join(components(links), "id", "left").select(
        *same, F.coalesce("component_id", "id").alias("component_id")
    )
    return (
        signed.drop("bands")
        .join(written(linked, "linked"), same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
