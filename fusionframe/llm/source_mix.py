"""Mix sources to target weights by Pareto order sampling.

The mix holds ``budget`` times the words of all documents. Sources share them by
weight; a source never gives more than ``copies`` times its own words, and what
it can't give goes to the others by weight. Within a source, longer documents
are wanted more often, by the bits of their word count. A document's expected
copies split into whole ones, which are certain, and a rest, its inclusion
probability. Documents of one source are ranked by random odds divided by
inclusion odds, and the first ones are taken until the source has its words.
The mix is measured in words, so the sample's fixed size is one of words too, and
one exchange per source at the cut brings it as close as a single document can.

The random odds come from a hash of the id and text: reruns agree, and rows that
are equal in both share their fate. A null or empty text has no words and isn't
taken; rows without a source form one of their own, the last. Ids may be null or
repeated. All steps are joins and sums over a narrow table: of ranked documents,
only those in a thin slice around the cut are ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusionframe.session import written
from fusionframe.sources.tables import read_table

SOURCE = ["unnamed", "name"]
#: Slices per unit of log odds, from coarse to fine. A unit holds a quarter of a source's documents at most.
SLICES = (1 << 6, 1 << 16)


def capped_shares(groups: DataFrame, keys: Sequence[str], total: Column, weight: Column, cap: Column, within: Sequence[str] = ()) -> Column:
    """What each group gets of ``total`` by weight when none gets more than its cap and the others share the excess.

    With groups in order of cap by weight, the last group that is filled raises
    the level for the rest, so the level reached is the highest one seen.
    """
    order = Window.partitionBy(*within).orderBy(cap / weight, *keys)
    filled = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max((total - filled) / open_weight).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.least(cap, weight * level)


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float, copies: int) -> DataFrame:
    """One row per source: its words and how many words the mix should take from it."""
    sources = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(*SOURCE)) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    total = F.sum("source_size").over(Window.partitionBy()) * budget
    return sources.select(*SOURCE, "source_size", capped_shares(sources, SOURCE, total, F.col("weight"), F.col("source_size") * float(copies)).alias("target"))


def expected_copies(sizes: DataFrame, targets: DataFrame, copies: int) -> DataFrame:
    """Per source and length band: certain whole copies and the inclusion probability of one more."""
    bands = sizes.where("size > 0").groupBy(*SOURCE, "band").agg(F.sum("size").cast("double").alias("words")).join(targets, SOURCE)
    share = capped_shares(bands, ["band"], F.col("target"), F.col("words") * F.col("band"), F.col("words") * copies, SOURCE)
    bands = bands.withColumn("expected", F.round(share / F.col("words"), 9))
    return bands.select(*SOURCE, "band", F.floor("expected").alias("whole"), (F.col("expected") - F.floor("expected")).alias("chance"), "words")


def cut_points(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each source's ranking is cut.

    ``cut`` is the rank of the first document that no longer fits into the
    ``wanted`` words, which leaves a gap. ``other`` is the rank of the document that
    closes it best: one from the cut on that is taken instead, or one before it that
    makes room for the one at the cut (null if none comes closer than the gap).
    """
    rest = ranked.join(wanted, SOURCE)
    for slice_of in [*(F.floor(F.col("rank") * n) for n in SLICES), F.col("rank")]:
        rest = rest.withColumn("slice", slice_of)
        slices = rest.groupBy(*SOURCE, "slice", "wanted").agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        cut = slices.withColumn("before", before).where("before <= wanted and wanted < before + words")
        cut = cut.select(*SOURCE, "slice", (F.col("wanted") - F.col("before")).alias("wanted"), "words")
        rest = rest.drop("wanted").join(cut.drop("words"), [*SOURCE, "slice"])
    gap = F.col("wanted")
    cut = written(cut.select(*SOURCE, F.col("slice").alias("cut"), gap.alias("gap"), (F.col("words") - gap).alias("excess")), "mix-cuts")
    miss = F.abs(F.col("size") - F.when(F.col("rank") < F.col("cut"), F.col("excess")).otherwise(F.col("gap")))
    closer = ranked.join(cut, SOURCE).where(miss < F.col("gap"))
    others = closer.groupBy(*SOURCE).agg(F.min(F.struct(miss.alias("miss"), "rank"))["rank"].alias("other"))
    return cut.join(others, SOURCE, "left").select(*SOURCE, "cut", "other")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), budget: float = 1.5, copies: int = 2, seed: int = 42) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, source, text).

    Sources take ``weights`` in turn, by name. Returns one row per input row:
    doc_id, source, size (words), source_size, target (words wanted of its
    source), copies and taken (words taken, repeats counted).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sizes = docs.select("doc_id", "source", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"), size.alias("size"), log_odds(draw).alias("draw"))
    sizes = written(sizes.withColumn("band", F.length(F.bin("size"))), "mix-sizes")
    targets = written(source_targets(sizes, weights, budget, copies), "mix-targets")
    plan = written(expected_copies(sizes, targets, copies), "mix-copies")
    wanted = plan.groupBy(*SOURCE).agg(F.sum(F.col("words") * F.col("chance")).alias("wanted"))

    chosen = sizes.join(plan.drop("words"), [*SOURCE, "band"], "left").withColumn("rank", F.when(F.col("chance") > 0, F.col("draw") - log_odds(F.col("chance"))))
    cuts = written(cut_points(chosen.where("size > 0 and rank is not null").select(*SOURCE, "rank", "size"), wanted), "mix-cuts")
    out = chosen.join(targets, SOURCE).join(cuts, SOURCE, "left")
    rank, cut, other = F.col("rank"), F.col("cut"), F.col("other")
    drawn = F.when(cut.isNull(), True).when(other < cut, (rank <= cut) & (rank != other)).otherwise((rank < cut) | rank.eqNullSafe(other))
    taken = F.when(F.col("size") > 0, F.col("whole") + (rank.isNotNull() & drawn).cast("long")).otherwise(0)
    return out.withColumn("copies", taken).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: one and a half times their words, sources weighing 3, 1 and 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))
