"""Mixes documents of several sources to target weights by Pareto order sampling.

The size of the mix is that of all documents together.  Sources share it by
weight, but no source gives more than ``max_repeats`` times its own size; what
is over goes to the others.  Within a source longer documents are preferred, so
that each has an expected number of copies.  Its whole copies are certain.  For
the fraction left, documents are ranked by random odds divided by the odds of
their fraction, and the first ones are taken until the source has its words.

A source may hold most rows: what every row needs to know is summed up per
source and length class first, and only rows at the border of the sample, one in
some thousands, are ever put in order.  Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progress_analytics.plans.checkpoints import write_through

#: Ranks are cut into so many equal ranges; only rows of the range at the border are sorted.
RANGES = 4096
ADDED = ("source_size", "target", "copies", "taken")


def count_words(text: str) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def _share_out(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``share``: what a part gets of ``amount`` by ``weight``, at most its ``cap``.

    Parts that are full first stand first.  With all parts before it full, a part
    that stays below its cap gives the level up to which the rest is filled.
    """
    group, full = Window.partitionBy(*by), F.try_divide("cap", "weight")
    before = group.orderBy(full).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("amount") - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights = F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = parts.withColumns({"full": full, "level": F.try_divide(rest.cast("double"), weights)})
    level = F.max(F.when(F.col("full") > F.col("level"), F.col("level"))).over(group)
    share = F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap").cast("double"))
    return levels.withColumn("share", share).drop("full", "level")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources take the weights in turn, ordered by code point, a null source last.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    parts = sizes.select(
        "source",
        "source_size",
        F.sum("source_size").over(Window.partitionBy()).alias("amount"),
        F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap"),
    )
    return _share_out(parts, []).select("source", "source_size", F.col("share").alias("target"))


def _plan(rows: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Per source and length class: certain copies, the fraction left, and the words it must still give."""
    classes = write_through(rows.groupBy("source", "digits").agg(F.sum("size").alias("words")))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    joined = classes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    parts = joined.withColumns(
        {
            "amount": F.col("target"),
            "weight": F.col("words") * F.col("digits"),
            "cap": F.col("words") * max_repeats,
        }
    )
    expected = F.coalesce(F.try_divide("share", "words"), F.lit(0.0))
    shared = _share_out(parts, ["source"]).withColumns({"sure": F.floor(expected), "fraction": expected - F.floor(expected)})
    sure_words = F.sum(F.col("sure") * F.col("words")).over(Window.partitionBy("source"))
    return write_through(
        shared.select(
            F.col("source").alias("of"), F.col("digits").alias("class"), "source_size", "target", "sure", "fraction",
            (F.col("target") - sure_words).alias("wanted"),
        )
    )


def mix_sources(
    docs: DataFrame,
    source_weights: Sequence[int],
    max_repeats: int = 3,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``copies`` and ``taken``, the words of all its copies.

    Every row stays, with 0 copies if it isn't taken.  A null size counts as 0;
    a null source is a source of its own.  Draws depend on id, size and ``seed``
    only, so reruns agree.  New columns replace those of the same name.  Rows
    are kept in a table of their own, so pass ids and sizes rather than texts.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 12) + 0.5) / float(1 << 52)
    rows = write_through(
        docs.select(
            F.struct(*(f"`{c}`" for c in docs.columns if c not in ADDED)).alias("row"),
            F.col(source).alias("source"),
            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
            draw.alias("draw"),
        ).withColumn("digits", F.length(F.bin("size")))
    )
    plan = _plan(rows, source_weights, max_repeats)
    ranked = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("digits") == F.col("class")))
    odds = F.col("draw") * (1 - F.col("fraction")) / ((1 - F.col("draw")) * F.col("fraction"))
    # From 0 to 1, in the order of the odds; rows without a fraction can't be taken.
    rank = F.when(F.col("fraction") > 0, odds / (1 + odds))
    ranked = ranked.withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") * RANGES))

    sums = ranked.where("range is not null").groupBy("source", "range", "wanted").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("range")
    sums = sums.withColumn("upto", F.sum("words").over(so_far)).where("upto > wanted")
    first = F.min(F.struct("range", (F.col("upto") - F.col("words")).alias("before"))).alias("border")
    borders = write_through(sums.groupBy(F.col("source").alias("at")).agg(first))
    placed = ranked.join(borders, F.col("source").eqNullSafe(F.col("at")), "left")
    at_border = F.coalesce(F.col("range") == F.col("border.range"), F.lit(False))
    clear = placed.where(~at_border).withColumn(
        "extra", F.col("range").isNotNull() & F.coalesce(F.col("range") < F.col("border.range"), F.lit(True))
    )
    earlier = Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("border.before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    mixed = clear.union(placed.where(at_border).withColumn("extra", middle <= F.col("wanted")))
    copies = (F.col("sure") + F.col("extra").cast("long")).alias("copies")
    return mixed.select("row.*", "source_size", "target", copies, (copies * F.col("size")).alias("taken"))
