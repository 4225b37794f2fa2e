"""Mixing sources to target weights.

Every source is dealt into blocks by a hash of its rows, so a block is a random part of the source.
A source's target says how often each of its blocks is due: every block for each full pass, and
for the rest of the target the first blocks, the last of which gives single documents. Where these
leave a gap, because a long document doesn't fit, documents of the following blocks fill it.

The blocks that are due are shared out among output shards of equal size. A shard's share of a
source has to look drawn at random, yet all shares must add up. A splitting tree does both: the
blocks of all shards are dealt to the left and right half of the shards, without replacement, then
each half is dealt out in the same way until single shards are left. Within a source the shards then
take its blocks in order, and each shard shuffles what it got.
"""

from __future__ import annotations

from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.rows import SPACE_RUN, SPACES, packed, stored, unpacked

#: Words of an output shard.
SHARD_WORDS = 2_000_000
#: Least words of a block. Smaller sources are one block, so that all their documents are there to choose from.
BLOCK_WORDS = 20_000
#: Documents of a block whose subsets are all tried to meet a target.
LAST_CHOICE = 12


def n_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, 2, ... for the sources in order, NULL last. One row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    return sources.select("source").distinct().select("source", (number % cycle + 1).cast("double").alias("weight"))


def targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``source, size, weight``: shares of the total size by weight, none above
    ``max_repeats`` times its source's size.

    What a capped source can't take goes to the others by weight, so all others get the same amount
    per unit of weight. With sources ordered by size per weight, that amount is the greatest one
    that results from capping the first 0, 1, 2, ... of them.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = max_repeats * F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("size").over(Window.partitionBy())
    unit = F.max("unit").over(Window.partitionBy())
    return sizes.withColumn("unit", (total - capped) / weights).withColumn(
        "target", F.least(max_repeats * F.col("size").cast("double"), unit * F.col("weight"))
    ).drop("unit")


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` only."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def _left_halves(total: Column, left: Column, quotas: Column, node: Column) -> Column:
    """How many blocks of each source go to the left half, which takes ``left`` of ``total`` blocks.

    One block after another goes left with the probability that a random order gives it, so the
    counts follow the multivariate hypergeometric distribution and add up exactly.
    """
    def deal_source(state: Column, quota: Column) -> Column:
        def deal_block(seats: Column, i: Column) -> Column:
            goes_left = (_uniform(node, seats["total"]) * seats["total"] < seats["left"]).cast("long")
            return F.struct((seats["total"] - 1).alias("total"), (seats["left"] - goes_left).alias("left"))

        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        after = F.aggregate(blocks, F.struct(state["total"].alias("total"), state["left"].alias("left")), deal_block)
        return F.aggregate(
            F.array(after), state,
            lambda s, a: F.struct(
                a["total"].alias("total"), a["left"].alias("left"), F.concat(s["lefts"], F.array(s["left"] - a["left"])).alias("lefts")
            ),
        )

    start = F.struct(total.alias("total"), left.alias("left"), F.array().cast("array<bigint>").alias("lefts"))
    return F.aggregate(quotas, start, deal_source, lambda state: state["lefts"])


def shard_quotas(sources: DataFrame, n_shards: int) -> DataFrame:
    """``shard, number, blocks``: how many of the ``quota`` blocks of source ``number`` each shard gets."""
    by_number = F.array_sort(F.collect_list(F.struct("number", "quota")))
    nodes = sources.groupBy().agg(by_number.alias("all")).select(
        F.lit(0).alias("low"), F.lit(n_shards).alias("high"), F.col("all.quota").alias("quotas"), F.col("all.number").alias("numbers")
    )
    for _ in range(ceil(log2(n_shards))):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        middle = F.expr("(low + high) div 2").cast("int")
        nodes = nodes.withColumn("middle", middle).withColumn("total", total).withColumn(
            "left", F.expr("total * (middle - low) div (high - low)")
        ).withColumn("lefts", _left_halves(F.col("total"), F.col("left"), F.col("quotas"), F.struct("low", "high")))
        rights = F.zip_with("quotas", "lefts", lambda quota, left: quota - left)
        halves = F.array(
            F.struct(F.col("low"), F.col("middle").alias("high"), F.col("lefts").alias("quotas")),
            F.struct(F.col("middle").alias("low"), F.col("high"), rights.alias("quotas")),
        )
        nodes = nodes.select("numbers", F.inline(halves)).where("low < high")
    return nodes.select(F.col("low").alias("shard"), F.inline(F.arrays_zip("numbers", F.col("quotas").alias("blocks")))).select(
        "shard", F.col("numbers").alias("number"), "blocks"
    )


def _block(row_key: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(row_key, F.lit("block")), n_blocks)


def _fitting(documents: Column, need: Column) -> Column:
    """``keys`` of documents that together come near ``need`` words, and the ``need`` that they leave, which
    is below zero where going over comes nearer.

    Largest first, each that still fits, until few are left; of these, the best of all subsets.
    """
    ordered = F.reverse(F.array_sort(documents))
    n_large = F.greatest(F.size(documents) - LAST_CHOICE, F.lit(0))
    few = F.slice(ordered, n_large + 1, F.lit(LAST_CHOICE))

    def take(state: Column, document: Column) -> Column:
        fits = document["size"] <= state["need"]
        return F.struct(
            F.when(fits, state["need"] - document["size"]).otherwise(state["need"]).alias("need"),
            F.when(fits, F.concat(state["keys"], F.array(document["key"]))).otherwise(state["keys"]).alias("keys"),
        )

    def with_best_subset(state: Column) -> Column:
        # Document j takes part in the sums whose place has bit j.
        sums = F.aggregate(
            few, F.array(F.lit(0).cast("long")), lambda sums, d: F.concat(sums, F.transform(sums, lambda s: s + d["size"]))
        )
        left = F.transform(sums, lambda s, place: F.struct(
            F.abs(state["need"] - s).alias("distance"), place.alias("place"), (state["need"] - s).alias("need")
        ))
        return F.transform(F.array(F.array_min(left)), lambda best: F.struct(
            best["need"].alias("need"),
            F.concat(state["keys"], F.transform(F.filter(few, lambda _, j: F.getbit(best["place"], j) == 1), lambda d: d["key"])).alias("keys"),
        ))[0]

    start = F.struct(need.alias("need"), F.array().cast("array<bigint>").alias("keys"))
    return F.aggregate(F.slice(ordered, F.lit(1), n_large), start, take, with_best_subset)


def _filled_up(endings: DataFrame, in_blocks: DataFrame) -> DataFrame:
    """Fill what ``endings`` still need with documents of the blocks after their ``end_block``.

    Each round takes every document that fits from the next blocks, up to the block that has more
    than is needed. That at least halves the need, so rounds are few; they end when nothing fits.
    """
    while True:
        gaps = endings.select("number", "end_block", "need")
        fitting = in_blocks.select("number", "block", "key", "size").join(F.broadcast(gaps), "number").where(
            "block > end_block AND size > 0 AND size <= need"
        ).groupBy("number", "need", "block", "key").agg(F.sum("size").alias("size")).where("size <= need")
        before = F.coalesce(
            F.sum("words").over(Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        stops = fitting.groupBy("number", "need", "block").agg(F.sum("size").alias("words")).withColumn("before", before).where(
            "before < need"
        ).groupBy("number").agg(F.max("block").alias("stop"), F.min(F.col("need") - F.col("before")).alias("open"))
        is_last = F.col("block") == F.col("stop")
        more = stored(
            fitting.join(F.broadcast(stops), "number").where("block <= stop").groupBy("number", "stop", "open").agg(
                F.collect_list(F.when(~is_last, F.col("key"))).alias("whole"),
                F.collect_list(F.when(is_last, F.struct("size", "key"))).alias("documents"),
            ).select("number", "stop", "whole", _fitting(F.col("documents"), F.col("open")).alias("part")),
            "mix-fillings",
        )
        if more.isEmpty():
            return endings
        endings = stored(
            endings.join(more, "number", "left").select(
                "number", "last_block", F.coalesce("stop", "end_block").alias("end_block"), F.coalesce("part.need", "need").alias("need"),
                F.when(F.col("stop").isNull(), F.col("ending")).otherwise(F.concat("ending", "whole", "part.keys")).alias("ending"),
            ),
            "mix-endings",
        )


def draw(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``document`` (the whole row), ``key``, ``size``, ``source_size``, ``target`` and ``shards`` of every
    document: the output shards that take it, one entry for each time it is taken.

    ``weights`` has ``source, weight`` with a positive weight for every source, NULL included. Sizes are
    words. The words taken of a source come near its target: as near as any choice does where it has up to
    ``LAST_CHOICE`` documents, and otherwise they fall short by less than the smallest document that was left out.
    Repeated rows are taken together. NULL and empty texts have no words; they are taken with their
    block. The result depends on the rows only.
    """
    rows = packed(docs, source="source", text="text").select(
        "document", "source", n_words(F.col("text")).alias("size"), F.xxhash64("document.doc_id", "text").alias("key")
    )
    sizes = stored(rows.select("source", "size", "key"), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    total = totals.agg(F.sum("size")).first()[0] or 0
    # Both the number of blocks and their size grow with the square root of the input.
    block_words = max(8 * sqrt(total), BLOCK_WORDS)
    weighted = totals.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = stored(
        targets(weighted, max_repeats).select(
            "source", F.col("size").alias("source_size"), "target", number.alias("number"),
            F.greatest(F.ceil(F.col("size") / block_words), F.lit(1)).alias("n_blocks"),
            F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)).cast("int").alias("passes"),
        ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    in_blocks = sizes.join(sources.withColumnRenamed("source", "of"), same_source).withColumn(
        "block", _block(F.col("key"), F.col("n_blocks"))
    )
    blocks = in_blocks.groupBy("number", "rest", "block").agg(F.sum("size").alias("words"))
    before = F.coalesce(
        F.sum("words").over(Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    last = blocks.withColumn("before", before).where("before < rest").groupBy("number").agg(
        F.max_by(F.struct(F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("need")), "block").alias("last")
    ).select("number", "last.*")
    ending = in_blocks.join(last, "number").where("block = last_block").groupBy("number", "last_block", "need", "key").agg(
        F.sum("size").alias("size")
    ).groupBy("number", "last_block", "need").agg(F.collect_list(F.struct("size", "key")).alias("documents")).select(
        "number", "last_block", _fitting(F.col("documents"), F.col("need")).alias("part")
    ).select("number", "last_block", F.col("last_block").alias("end_block"), "part.need", F.col("part.keys").alias("ending"))
    ending = _filled_up(stored(ending, "mix-endings"), in_blocks).drop("need")
    due = stored(
        sources.join(ending, "number", "left").withColumn(
            "quota", F.col("passes") * F.col("n_blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0))
        ),
        "mix-quotas",
    )
    shares = stored(shard_quotas(due, max(ceil(total / shard_words), 1)), "mix-shares")
    # The shard with a source's last turn also takes the documents that fill its gap.
    closing = shares.where("blocks > 0").groupBy("number").agg(F.max("shard").alias("closing"))
    place = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("blocks") - 1)).alias("turn")
    taken = (
        shares.withColumn("start", F.coalesce(F.sum("blocks").over(place), F.lit(0))).where("blocks > 0").select("number", "shard", turn)
        .join(due.select("number", "n_blocks"), "number")
        .groupBy("number", (F.col("turn") % F.col("n_blocks")).alias("block"))
        .agg(F.collect_list(F.struct(F.floor(F.col("turn") / F.col("n_blocks")).alias("pass"), "shard")).alias("turns"))
    )
    dealt = rows.join(due.join(closing, "number", "left").withColumnRenamed("source", "of"), same_source).withColumn("block", _block(F.col("key"), F.col("n_blocks")))
    is_out = (F.col("block") == F.col("last_block")) & ~F.array_contains("ending", F.col("key"))
    turns = F.filter("turns", lambda t: (t["pass"] < F.col("passes")) | ~F.coalesce(is_out, F.lit(False)))
    fills_gap = (F.col("block") > F.col("last_block")) & (F.col("block") <= F.col("end_block")) & F.array_contains("ending", F.col("key"))
    none = F.array().cast("array<int>")
    shards = F.concat(
        F.coalesce(F.transform(turns, lambda t: t["shard"]), none), F.when(fills_gap, F.array("closing")).otherwise(none)
    )
    return dealt.join(taken, ["number", "block"], "left").select(
        "document", "key", "size", "source_size", "target", F.sort_array(shards).alias("shards")
    )


def mixed(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents of the mix with their own columns, as often as it takes them, shard by shard and
    in random order within a shard."""
    drawn = draw(docs, weights, max_repeats, shard_words).select("document", "key", F.posexplode("shards").alias("copy", "shard"))
    return unpacked(drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy")))
