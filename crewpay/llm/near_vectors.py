"""Near-duplicate embeddings through inverted lists of product codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewpay.llm.components import components
from crewpay.llm.tables import each, fresh, part, written
from crewpay.llm.vectors import one_each, usable

# Vectors in an inverted list, about, so that the lists grow in number and not in
# length; and how many lists there are at most.
PER_LIST, MOST_LISTS = 1024, 16_384
# Vectors that the lists and codes are fitted to, or four for each list if that is more.
FITTED = 20_000
# Subspaces of a residual, and codes in each.
SUBSPACES, CODES = 16, 128
# Lists searched for each vector, at most, and how far a coded cosine may be off.
PROBES, SLACK = 8, 0.15
# Vectors of a list compared at once, and visitors known by their codes.
BLOCK, CODED_BLOCK = 2048, 8192


@dataclass(frozen=True)
class ProductCodes:
    """Coarse centres, and for each subspace the centres of what they leave."""

    coarse: np.ndarray
    fine: list[np.ndarray]
    cuts: list[slice]

    def nearest_lists(self, x: np.ndarray, n: int) -> np.ndarray:
        far, n = _distances(x, self.coarse), min(n, len(self.coarse))
        near = np.argpartition(far, n - 1, axis=1)[:, :n]
        order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
        return np.take_along_axis(near, order, axis=1)

    def encode(self, x: np.ndarray, lists: np.ndarray) -> np.ndarray:
        left = x - self.coarse[lists]
        parts = zip(self.fine, self.cuts, strict=True)
        return np.stack([_distances(left[:, c], f).argmin(axis=1) for f, c in parts], axis=1)

    def decode(self, lists: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        return self.coarse[lists] + np.concatenate([f[codes[:, k]] for k, f in enumerate(self.fine)], axis=1)

    def lost(self, x: np.ndarray, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What is missing of each unit vector's product with its own code."""
        return 1 - (x * self.decode(lists, codes)).sum(axis=1)

    def coded_products(self, x: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of ``x`` with the coded vectors of one list. For a near
        copy of a coded vector they fall short by what is ``lost`` of that vector."""
        return x @ self.decode(number, codes).T


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[at : at + 2048], centres).argmin(axis=1) for at in range(0, len(x), 2048)])


def _centres(x: np.ndarray, n: int, turns: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(1).permutation(len(x))[:n]].copy()
    for _ in range(turns):
        near = _nearest(x, centres)
        count = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def fit(x: np.ndarray, lists: int = 4) -> ProductCodes:
    """Fits ``lists`` lists, or fewer for few vectors, and codes to unit vectors."""
    coarse = _centres(x, min(lists, max(1, len(x) // 4)))
    left = x - coarse[_nearest(x, coarse)]
    edges = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return ProductCodes(coarse, [_centres(left[:, cut], CODES) for cut in cuts], cuts)


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows.to_list()).astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of huge components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _indexed(codes: ProductCodes):
    def run(batches):
        for rows in batches:
            for at in range(0, len(rows), 2048):
                part = rows.iloc[at : at + 2048].copy()
                x = _unit(part.x)
                lists = codes.nearest_lists(x, PROBES)
                part["lists"] = list(lists.astype(np.int32))
                coded = codes.encode(x, lists[:, 0])
                part["codes"] = list(coded.astype(np.int8))
                part["lost"] = codes.lost(x, lists[:, 0], coded)
                yield part

    return run


def _search(codes: ProductCodes, least: float):
    """The vectors of one block of visitors, known by their codes, and of one block
    of a list that may be linked with one another."""

    def run(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"list": [], "id": [], "asks": []}).astype({"list": "int32", "id": "int64", "asks": bool})
        coded = codes.decode(asked.home.to_numpy(), np.stack(asked.codes.to_list())).astype(np.float32)
        products = coded @ _unit(held.x).astype(np.float32).T
        near = products >= (least - SLACK - asked.lost.to_numpy(np.float32))[:, None]
        itself = pd.Index(held.id).get_indexer(asked.id)
        near[np.flatnonzero(itself >= 0), itself[itself >= 0]] = False
        sides = [(asked.id[near.any(axis=1)], True), (held.id[near.any(axis=0)], False)]
        return pd.concat([pd.DataFrame({"list": np.int32(key[0]), "id": ids, "asks": asks}) for ids, asks in sides])

    return run


def _labels(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of ``near`` reaches in it."""
    none = np.iinfo(np.int64).max
    left, right = a, b
    while True:
        new_right = np.minimum(right, np.where(near, left[:, None], none).min(axis=0))
        new_left = np.minimum(left, np.where(near, new_right[None, :], none).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(codes: ProductCodes, least: float):
    """Links of one block of visiting vectors with one block of a list: how many
    vectors each one is linked with, and the smallest id it reaches. A link
    counts for both ends here only if the held vector does not visit the
    visitor's own list, where it would count for itself."""

    def run(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"id": [], "n": [], "reached": []}, dtype="int64")
        x, y = _unit(asked.x), _unit(held.x)
        products = codes.coded_products(x, key[0], np.stack(held.codes.to_list()))
        near = products + held.lost.to_numpy() >= least - SLACK
        a, b = asked.id.to_numpy(), held.id.to_numpy()
        near &= a[:, None] != b[None, :]
        i, j = np.nonzero(near)
        for at in range(0, len(i), 65536):
            rows, columns = i[at : at + 65536], j[at : at + 65536]
            near[rows, columns] = np.einsum("ij,ij->i", x[rows], y[columns]) >= least
        left, right = _labels(near, a, b)
        i, j = np.nonzero(near)
        unvisited = (np.stack(held.lists.to_list())[j] != asked.home.to_numpy()[i, None]).all(axis=1)
        n = np.zeros(len(b), np.int64)
        np.add.at(n, j[unvisited], asked.copies.to_numpy()[i[unvisited]])
        found = pd.DataFrame({"id": a, "n": near @ held.copies.to_numpy(), "reached": left})
        others = pd.DataFrame({"id": b, "n": n, "reached": right})
        return pd.concat([found[found.n > 0], others[(others.n > 0) | (others.id != others.reached)]])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of vectors with a cosine of at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row for each:
    ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id``
    (the smallest id reachable over links) and ``kept`` (it is that vector).
    Vectors that are null, zero or hold null or non-finite components link with
    nothing; vectors are only compared with others of their length. Rows that repeat
    an id count as one vector (of different ones, the smallest) and get equal results.

    Lists and codes are fitted to a hashed sample; all vectors are indexed and
    searched. Each one visits the PROBES lists nearest to it, first by its codes
    alone; only vectors that may be linked there are brought together, where exact
    cosines decide. Equal vectors count as one with copies. There are as many lists
    as keep them short, so a vector is copied about as often in a large table as in
    a small one; a list that is long all the same is searched in blocks.
    """
    valid = _one_each(vectors)
    copied = _copied(valid)
    classes = valid.join(copied, "vec_id", "left").where("first is null or first = vec_id").select(
        F.size("x").alias("dims"), "x", F.col("vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    links = vectors.sparkSession.createDataFrame([], "id long, n long, reached long")
    for dims, n in classes.groupBy("dims").count().collect():
        own = classes.where(F.col("dims") == dims)
        lists = min(MOST_LISTS, -(-n // PER_LIST))
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, max(FITTED, 4 * lists) / n)))
        sample = own.where(share).select("x").toPandas()
        codes = fit(_unit(sample.x if len(sample) else own.limit(1).toPandas().x), lists)
        kind = own.schema["x"].dataType.simpleString()
        indexed = own.mapInPandas(
            _indexed(codes), f"dims int, x {kind}, id long, copies long, lists array<int>, codes array<byte>, lost float"
        )
        links = links.unionByName(_links(written(indexed, "indexed"), codes, least))
    links = written(links, "links")
    count = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    found = written(count.join(groups, "id", "full"), "found")
    return (
        vectors.select("vec_id")
        .join(copied, "vec_id", "left")
        .withColumn("id", F.coalesce("first", "vec_id"))
        .join(found, "id", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _one_each(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the vectors that can be linked, one for each id. Only
    vectors whose id repeats are brought together, and all keep their own type, which
    may be half as long as doubles."""
    rows = usable(vectors).where(F.exists("x", lambda v: v != 0))
    rows = rows.withColumn("x", F.col("x").cast(vectors.schema["embedding"].dataType))
    repeated = written(vectors.groupBy(F.col("vec_id").alias("id")).count().where("count > 1").select("id"), "repeated")
    same = F.col("vec_id").eqNullSafe(F.col("id"))
    return rows.join(repeated, same, "left_anti").unionByName(one_each(rows.join(repeated, same, "left_semi")))


def _copied(valid: DataFrame) -> DataFrame:
    """``(vec_id, first, copies)`` of the vectors that others equal: the smallest id
    among them and their number. They are compared by 96 bits of two hashes, a fraction
    of their size."""
    key = ["hash", "other_hash"]
    keys = valid.select("vec_id", F.xxhash64("x").alias("hash"), F.hash("x").alias("other_hash"))
    classes = keys.groupBy(*key).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    return written(keys.join(written(classes.where("copies > 1"), "classes"), key).drop(*key), "copied")


def _links(indexed: DataFrame, codes: ProductCodes, least: float) -> DataFrame:
    """``(id, n, reached)`` rows that :func:`_compare` finds in all lists."""
    home = F.get("lists", F.lit(0))
    visitors = indexed.select(F.explode("lists").alias("list"), "id", home.alias("home"), "codes", "lost")
    found = _meeting(
        visitors, CODED_BLOCK, indexed.select(home.alias("list"), "id", "x"), _search(codes, least), "list int, id long, asks boolean"
    )
    met = written(found.distinct(), "met")
    asked = indexed.join(met.where("asks"), "id").select("list", "id", "x", "copies", home.alias("home"))
    held = indexed.join(met.where("not asks"), "id").select("list", "id", "x", "copies", "codes", "lost", "lists")
    return _meeting(asked, BLOCK, held, _compare(codes, least), "id long, n long, reached long")


def _meeting(asked: DataFrame, block: int, held: DataFrame, compare, schema: str) -> DataFrame:
    """What ``compare`` returns for each block of ``asked`` with each block of
    ``held`` vectors of the same ``list``."""
    sizes = asked.groupBy("list").agg(F.ceil(F.count("*") / block).cast("int").alias("is")).join(
        held.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("js")), "list"
    )
    blocks = [tuple(row) for row in sizes.collect()]
    sizes = F.broadcast(asked.sparkSession.createDataFrame(blocks, "list int, is int, js int"))
    asked = asked.join(sizes, "list").select(*fresh(*asked.columns), part("id", F.col("is")).alias("i"), each(F.col("js")).alias("j"))
    held = held.join(sizes, "list").select(*fresh(*held.columns), each(F.col("is")).alias("i"), part("id", F.col("js")).alias("j"))
    key = ["list", "i", "j"]
    tasks = max(1, sum(i * j for _, i, j in blocks) // 4)
    return (
        asked.repartition(tasks, *key)
        .groupBy(*key)
        .cogroup(held.repartition(tasks, *key).groupBy(*key))
        .applyInPandas(compare, schema)
    )
