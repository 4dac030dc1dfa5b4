"""Interleave sources so that every stretch of the corpus holds them in their target weights.

Each source is cut into blocks of documents. If all sources flowed at once, each at its target
weight, a block would begin to flow at one moment and be through at another: its release time and
its deadline. The corpus has one slot for each block, and a slot goes to the block with the earliest
deadline among those released. So every block keeps to its own window, and no source is ever a whole
block away from its target. When a source runs out, the others flow faster by their weights.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NO_SOURCE = "(none)"
UNITS = 2**8 * 3**3 * 5**6 * 7  # all weights together, in whole units: shares with up to six decimals are exact
LEAST_UNITS = UNITS // 10**6  # a source gets one slot in about a million at least
SLICE = 1024  # slots dealt by one row at least
CHUNK = 256  # slots collected in one array before it joins the others
DEALT = "array<struct<slot:bigint,place:bigint,block:bigint>>"


def target_shares(counts: dict[str, int], slots: int, temperature: float, weights: dict[str, float] | None) -> dict[str, float]:
    """Each source's share of the corpus: the given ``weights``, or document counts to the power 1 / ``temperature``.

    Sources without a weight share one slot in ``slots`` between them, so that their rows have a place.
    """
    weight = {s: float(n ** (1.0 / temperature) if weights is None else weights.get(s, 0.0)) for s, n in counts.items()}
    total = sum(weight.values()) or 1.0
    left_out = sum(not w for w in weight.values())
    return {s: w / total if w else 1.0 / slots / left_out for s, w in weight.items()}


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def deal_slots(spark: SparkSession, blocks: dict[str, int], shares: dict[str, float]) -> DataFrame:
    """(source, block, slot): the earliest deadline first, for all blocks of all sources.

    Slots are dealt in slices side by side. What a slice inherits depends only on the slots dealt
    within the longest window before it, so each deals those again, then its own. Windows are as
    long as the smallest share is rare: one slot in 1,000 makes slices of about 1,000 slots.
    """
    whole = sum(shares.values())
    units = {s: max(LEAST_UNITS, round(shares[s] / whole * UNITS)) for s in blocks}
    names = sorted(blocks, key=lambda s: (Fraction(blocks[s], units[s]), s))  # in the order in which they run out
    total, all_units = sum(blocks.values()), sum(units.values())
    longest = all_units // min(units.values(), default=1) + 3
    length = max(SLICE, longest)
    # Slots filled by a moment of the common flow: the least of these lines (slots before, slots per unit of time).
    before = [0, *accumulate(blocks[s] for s in names)]
    speed = [all_units - x for x in (0, *accumulate(units[s] for s in names))]
    flow = F.lit([[b, v] for b, v in zip(before[:-1], speed)]).cast("array<array<bigint>>")
    sources = F.lit([[i, units[s], blocks[s]] for i, s in enumerate(names)]).cast("array<array<bigint>>")

    def window(place: Column, block: Column, unit: Column, count: Column) -> Column:
        release = F.array_min(F.transform(flow, lambda x: x[0] + _div(x[1] * block, unit)))
        deadline = F.array_min(F.transform(flow, lambda x: x[0] + _div(x[1] * (block + 1) + unit - 1, unit)))
        return F.struct(deadline.alias("deadline"), place.alias("place"), block.alias("block"), release.alias("release"), unit.alias("unit"), count.alias("count"))

    def released(start: Column, source: Column) -> Column:
        """The number of a source's blocks released before a slot."""
        return F.least(source[2], F.array_max(F.transform(flow, lambda x: _div(source[1] * (start - x[0]) + x[1] - 1, x[1]))))

    def deal(state: Column, slot: Column) -> Column:
        ready = F.array_min(F.filter(state["next"], lambda x: (x["release"] <= slot) & (x["block"] < x["count"])))
        return _with(ready, lambda first: F.struct(
            F.transform(
                state["next"],
                lambda x: F.when(x["place"] == first["place"], window(x["place"], x["block"] + 1, x["unit"], x["count"])).otherwise(x),
            ).alias("next"),
            F.array_append(state["dealt"], F.struct(slot.alias("slot"), first["place"].alias("place"), first["block"].alias("block"))).alias("dealt"),
        ))

    def deal_chunk(state: Column, start: Column) -> Column:
        slots = F.sequence(start, F.least(start + CHUNK, F.col("end")) - 1)
        chunk = F.aggregate(slots, F.struct(state["next"].alias("next"), F.array().cast(DEALT).alias("dealt")), deal)
        return _with(chunk, lambda c: F.struct(c["next"].alias("next"), F.array_append(state["chunks"], c["dealt"]).alias("chunks")))

    start = F.greatest(F.col("begin") - longest, F.lit(0))
    # Blocks released before the start but not yet dealt take the first slots; which ones they are makes no difference later.
    waiting = F.aggregate("released", F.lit(0).cast("bigint"), lambda n, x: n + x) - F.col("start")
    first = F.transform(sources, lambda s: window(s[0], F.get("released", s[0].cast("int")), s[1], s[2]))
    empty = F.struct(first.alias("next"), F.array().cast(f"array<{DEALT}>").alias("chunks"))
    chunks = F.aggregate(F.sequence(F.col("start") + F.col("waiting"), F.col("end") - 1, F.lit(CHUNK).cast("bigint")), empty, deal_chunk, lambda s: s["chunks"])
    return (
        spark.range(-(-total // length))
        .select((F.col("id") * length).alias("begin"), F.least((F.col("id") + 1) * length, F.lit(total)).alias("end"))
        .withColumn("start", start)
        .withColumn("released", F.transform(sources, lambda s: released(F.col("start"), s)))
        .withColumn("waiting", waiting)
        .select("begin", F.inline(F.flatten(chunks)))
        .where("slot >= begin")
        .select(F.get(F.lit(names).cast("array<string>"), F.col("place").cast("int")).alias("source"), "block", "slot")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 2.0,
    block_rows: int = 16,
    slots: int = 1000,
    bins: int = 256,
    seed: int = 17,
) -> DataFrame:
    """Add ``mix_block`` (the slot of the row's block) and ``mix_row`` (its place in the block).

    Read in that order, any first part of the corpus, however long, holds each source in its target
    weight to within less than one block; once a source has run out, the others share its part by
    their weights. No row is dropped or repeated. ``weights`` names the targets; without it, shares
    follow document counts to the power 1 / ``temperature``. Sources that ``weights`` leaves out share
    one slot in ``slots``. Rows without a source form a source of their own. Rows of a source are
    shuffled by a hash of their id; equal rows tie and take neighbouring places. Columns of the input
    that are named like the new ones are replaced.

    A source of any size is numbered in ``bins`` parts side by side: rows rank within their part,
    and the parts' row counts give the offsets. One count a source goes to the driver, like the weights.
    """
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE)).alias("source"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order"),
    ).withColumn("bin", F.shiftrightunsigned("order", 40) % bins)
    parts = keyed.groupBy("source", "bin").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "bin", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    counts = {r["source"]: r["n"] for r in keyed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    dealt = deal_slots(docs.sparkSession, {s: -(-n // block_rows) for s, n in counts.items()}, target_shares(counts, slots, temperature, weights))
    rank = F.row_number().over(Window.partitionBy("source", "bin").orderBy("order", "row.doc_id")) - 1
    number = F.col("offset") + F.col("rank")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("mix_block", "mix_row")]
    return (
        keyed.withColumn("rank", rank)
        .join(offsets, ["source", "bin"])
        .select("row", "source", _div(number, F.lit(block_rows)).alias("block"), (number % block_rows).cast("int").alias("mix_row"))
        .join(dealt, ["source", "block"])
        .select(*kept, F.col("slot").alias("mix_block"), "mix_row")
    )


def in_mixed_order(docs: DataFrame, **settings) -> DataFrame:
    """The rows themselves, laid out in mixed order: written out, each file holds the target mixture."""
    mixed = mix_sources(docs, **settings)
    order = ["mix_block", "mix_row", "doc_id"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
