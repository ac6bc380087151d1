"""Removal of line runs that documents repeat from one another.

The lines of all documents form one sequence of line ids. Its suffixes are
ranked by prefix doubling: ranks of runs of 1, 2, 4, ... lines, each made by
sorting the pairs of ranks before it. Only runs that occur again are ranked
further. Positions whose next m lines are equal are one interval of the suffix
array with a common prefix of m lines; all but its first copy are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewpay.llm.tables import fresh, new_name, written

# Words that a repeated run must have.
LEAST_WORDS = 50
# What tells documents apart: two texts may have the same id.
DOCUMENT = ["doc_id", "own"]


def _doubled(runs: DataFrame, length: int) -> DataFrame:
    """Ranks of the runs of 2 * ``length`` lines that occur again, from the
    ranks ``runs(doc_id, own, pos, rank)`` of those of ``length`` lines."""
    after = runs.select(*fresh(*DOCUMENT), (F.col("pos") - length).alias("pos"), F.col("rank").alias("next"))
    pairs = written(runs.join(after, [*DOCUMENT, "pos"]), "pairs")
    again = pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next")
    ordered = again.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
    named = written(ordered.withColumn("new", F.monotonically_increasing_id()), "ranks")
    return written(pairs.join(named, ["rank", "next"]).select(*DOCUMENT, "pos", F.col("new").alias("rank")), "runs")


def _least_run(lines: Column, step: int, words: int) -> Column:
    """How many of ``lines``, without a gap, are needed for ``words`` words;
    null if they don't have as many."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(None).cast("int").alias("last"))

    def add(got: Column, line: Column) -> Column:
        joins = got["last"].isNull() | (line["pos"] == got["last"] + step)
        open_ = (got["words"] < words) & (got["n"] >= 0)
        grown = F.struct(
            (got["n"] + 1).alias("n"), (got["words"] + line["words"]).alias("words"), line["pos"].alias("last")
        )
        broken = F.struct(F.lit(-1).alias("n"), F.lit(0).alias("words"), line["pos"].alias("last"))
        return F.when(~open_, got).when(joins, grown).otherwise(broken)

    return F.aggregate(lines, start, add, lambda got: F.when(got["words"] >= words, got["n"]))


def repeated_runs(docs: DataFrame, words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, own, pos, length)`` of line runs that have ``words`` words or more
    and occurred before, in the order of ``doc_id`` and line; ``own`` is the hash of
    the document's text. Longer runs appear as several that overlap. A copy that
    overlaps the first one is left out. Rows with the same id and text count as one."""
    each_line = docs.select("doc_id", F.xxhash64("text").alias("own"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    lines = written(each_line.select(*DOCUMENT, "pos", F.xxhash64("line").alias("rank"), (spaces + 1).alias("words")), "lines")
    again = written(lines.groupBy("rank").count().where("count > 1").select("rank"), "again")
    lines = written(lines.join(again, "rank").select(*DOCUMENT, "pos", "rank", "words").distinct(), "repeated")

    runs, length = lines.select(*DOCUMENT, "pos", "rank"), 1
    ranks = runs.withColumn("size", F.lit(1))
    while 2 * length <= words:
        runs = _doubled(runs, length)
        length *= 2
        if runs.isEmpty():
            break
        ranks = ranks.unionByName(runs.withColumn("size", F.lit(length)))

    # The shortest runs with enough words that begin or end at each line cover
    # every longer one.
    near = F.collect_list(F.struct("pos", "words"))
    ahead = Window.partitionBy(*DOCUMENT).orderBy("pos").rowsBetween(0, words - 1)
    behind = Window.partitionBy(*DOCUMENT).orderBy(F.desc("pos")).rowsBetween(0, words - 1)
    begun = lines.select(*DOCUMENT, "pos", _least_run(near.over(ahead), 1, words).alias("m"))
    ended = lines.select(*DOCUMENT, "pos", _least_run(near.over(behind), -1, words).alias("m")).select(
        *DOCUMENT, (F.col("pos") - F.col("m") + 1).alias("pos"), "m"
    )
    size = F.pow(F.lit(2), F.floor(F.log2("m"))).cast("int")
    spans = begun.unionByName(ended).where("m is not null").distinct().withColumn("size", size)
    head = ranks.select(*fresh(*DOCUMENT, "pos", "size"), F.col("rank").alias("head"))
    tail = ranks.select(*fresh(*DOCUMENT, "size"), F.col("pos").alias("end"), F.col("rank").alias("tail"))
    placed = written(
        spans.join(head, [*DOCUMENT, "pos", "size"])
        .withColumn("end", F.col("pos") + F.col("m") - F.col("size"))
        .join(tail, [*DOCUMENT, "end", "size"])
        .select(*DOCUMENT, "pos", "m", "head", "tail"),
        "spans",
    )
    interval = ["m", "head", "tail"]
    first = written(
        placed.groupBy(*interval)
        .agg(F.min(F.struct(*DOCUMENT, "pos")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "intervals",
    )
    other = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("own") != F.col("first.own"))
    apart = other | (F.col("pos") >= F.col("first.pos") + F.col("m"))
    return placed.join(first, interval).where(apart).select(*DOCUMENT, "pos", F.col("m").alias("length"))


def without_repeated_runs(docs: DataFrame, words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``.

    Runs have ``words`` words or more; their first copy, by ``doc_id`` and line,
    stays, so no line is lost from all documents. Every document stays, if need
    be with an empty text; null texts, texts without an id and other columns are
    unchanged. Rows with the same id and text are one document and are cut alike.
    """
    own, cut, all_lines = (new_name(docs, f"_{name}") for name in ("own", "cut", "lines"))
    runs = repeated_runs(docs, words)
    gone = runs.select(*DOCUMENT, F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("pos"))
    cuts = gone.groupBy("doc_id", F.col("own").alias(own)).agg(F.collect_set("pos").alias(cut))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut))
    kept = F.array_join(F.transform(left, lambda at: F.get(F.col(all_lines), at)), "\n")
    return (
        docs.withColumn(own, F.xxhash64("text"))
        .join(written(cuts, "cut").hint("merge"), ["doc_id", own], "left")
        .withColumn(all_lines, F.when(F.col(cut).isNotNull(), lines))
        .withColumn("text", F.when(F.col(cut).isNull(), F.col("text")).otherwise(kept))
        .select(*docs.columns)
    )
