"""Interleaving of sources by proportionate fair scheduling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewpay.llm.tables import new_name, written

# Slots given before they are joined to the rest, and characters of text in a block.
FRAME, BLOCK = 200, 1_000_000
# Rows of a schedule that are sent to every executor, at most.
SENT = 100_000


def _order(sources: Column) -> Column:
    """The number of the source that has each slot, for ``sources`` with their
    ``blocks`` and ``weight``.

    In the ideal mix all sources flow side by side, each at a rate that goes by
    its weight, and one that has run out leaves its rate to the rest. A block
    may start in the slot in which its own flow begins and must be done by the
    end of the slot in which it ends. Each slot goes to the released block with
    the earliest deadline, which keeps every source less than one block from
    the ideal mix at every slot, however many there are.
    """
    slots = F.aggregate(sources, F.lit(0).cast("long"), lambda n, s: n + s["blocks"])

    def flowed(source: Column, blocks: Column) -> Column:
        """Blocks of all sources in the ideal mix when ``source`` is at ``blocks``."""
        total = F.aggregate(
            sources, F.lit(0.0), lambda n, s: n + F.least(s["blocks"], blocks * (s["weight"] / source["weight"]))
        )
        return F.round(total, 6)  # whole numbers stay whole

    def block(source: Column, number: Column, start: Column) -> Column:
        end = flowed(source, number + 1)
        return F.struct(number.alias("number"), F.floor(start).alias("free"), start.alias("start"), end.alias("end"))

    def give(state: Column, slot: Column) -> Column:
        def due(block: Column, at: Column) -> Column:
            return F.when(block["free"] <= slot, F.struct(F.ceil(block["end"]).alias("due"), at.alias("at")))

        def given(chosen: Column) -> Column:
            def after(old: Column, at: Column) -> Column:
                source, number = F.get(sources, at), old["number"] + 1
                start = F.when(number < source["blocks"], old["end"])
                return F.when(at == chosen, block(source, number, start)).otherwise(old)

            return F.struct(
                F.transform(state["next"], after).alias("next"),
                F.concat(state["order"], F.array(chosen)).alias("order"),
            )

        return F.get(F.transform(F.array(F.array_min(F.transform(state["next"], due))["at"]), given), F.lit(0))

    def frame(state: Column, first: Column) -> Column:
        begin = F.struct(state["next"].alias("next"), F.array().cast("array<int>").alias("order"))
        inner = F.aggregate(F.sequence(first, F.least(first + FRAME, slots) - 1), begin, give)
        return F.get(
            F.transform(
                F.array(inner),
                lambda done: F.struct(
                    done["next"].alias("next"), F.concat(state["frames"], F.array(done["order"])).alias("frames")
                ),
            ),
            F.lit(0),
        )

    start = F.struct(
        F.transform(sources, lambda s: block(s, F.lit(0).cast("long"), F.lit(0.0))).alias("next"),
        F.array().cast("array<array<int>>").alias("frames"),
    )
    firsts = F.sequence(F.lit(0).cast("long"), slots - 1, F.lit(FRAME).cast("long"))
    return F.aggregate(firsts, start, frame, lambda state: F.flatten(state["frames"]))


def schedule(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """The slot of every block: ``source``, its number of ``blocks``, the
    ``block`` (0 to blocks - 1) and its ``slot``.

    ``weights`` are the sources' target shares; those not named, or of no
    weight, follow when all others have run out. They, and all sources if there
    are no weights, weigh as the square root of their text, which lifts small
    sources.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    weight = F.lit(0.0) if weights is not None else F.sqrt("size")
    for source, share in (weights or {}).items():
        weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    groups = (
        sizes.withColumn("weight", weight)
        .withColumn("late", F.col("weight") <= 0)
        .withColumn("weight", F.when(F.col("late"), F.sqrt("size")).otherwise(F.col("weight")))
        .groupBy("late")
        .agg(
            F.sort_array(F.collect_list(F.struct("source", F.ceil(F.col("size") / block).alias("blocks"), "weight"))).alias("sources"),
            F.sum(F.ceil(F.col("size") / block)).alias("slots"),
        )
        .withColumn("before", F.lag("slots", 1, 0).over(Window.partitionBy(F.lit(0)).orderBy("late")))
    )
    slots = groups.select("late", "before", "sources", F.posexplode(_order(F.col("sources"))).alias("slot", "at"))
    own = Window.partitionBy("late", "at").orderBy("slot")
    return slots.select(
        "late", "at", F.get("sources", F.col("at")).alias("s"), (F.col("before") + F.col("slot")).alias("slot")
    ).select("s.source", "s.blocks", (F.row_number().over(own) - 1).alias("block"), "slot")


def mixed(
    docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK, place: str = "place"
) -> DataFrame:
    """``docs`` with ``place``, their place in an order that mixes sources; a
    column of that name is replaced.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is one of
    its own. Each source's documents are dealt by a hash of their id into blocks
    of about ``block`` characters, and blocks follow each other as
    :func:`schedule` has them. Documents of a block share a place, repeated rows
    too. None is dropped or repeated: a source that has run out leaves its slots
    to the rest.
    """
    plan = written(schedule(docs, weights, block), "schedule")
    source, number, blocks, own, slot = (new_name(docs, f"_{n}") for n in ("source", "block", "blocks", "own", "slot"))
    slots = plan.select(F.col("source").alias(source), F.col("block").alias(number), F.col("slot").alias(slot))
    sources = plan.where("block = 0").select(F.col("source").alias(source), F.col("blocks").alias(blocks))
    slots, sources = (F.broadcast(t) if t.count() <= SENT else t for t in (slots, sources))
    dealt = (
        docs.join(sources, F.col("source").eqNullSafe(F.col(source)))
        .withColumn(own, F.pmod(F.xxhash64("doc_id"), F.col(blocks)))
        .drop(source, blocks)
    )
    same = F.col("source").eqNullSafe(F.col(source)) & (F.col(own) == F.col(number))
    return dealt.join(slots, same).select(*[c for c in docs.columns if c != place], F.col(slot).alias(place))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """All of ``docs``, sorted into the order of :func:`mixed`."""
    place = new_name(docs, "place")
    return mixed(docs, weights, block, place).orderBy(place, F.xxhash64("doc_id")).drop(place)
