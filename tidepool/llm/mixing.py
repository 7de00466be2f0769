"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among
all rates that give each source its target, those of least relative entropy to
one copy each are an exponential of the document's size; its one factor per
source solves a convex problem, by Newton's method over counts of equal sizes.
The rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.store import saved

#: Weights of the sources in order, repeated; the size of the mix; the most copies of a document.
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2
#: Newton steps at most, and the relative error of a source at which it is solved.
STEPS, TOLERANCE = 60, 1e-4
#: Documents per source whose copies are changed by one after rounding.
REPAIRS = 2
#: Documents of one source that are rounded together.
ROUNDED = 500

#: Number of words of a text; a null text has none.
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The target of each source from ``source`` and ``source_size``.

    Sources in code-point order, null last, share ``share`` of all sizes by
    ``weights``; a target stops at ``most`` times its source's size and the rest
    goes to the others by weight, until none is above. With t the size a unit of
    weight gets, targets are min(most * size, weight * t); sources are capped in
    order of size over weight, so t follows from running totals in that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(all_rows) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = ranked.withColumn("level", left / open_weight).withColumn("turn", F.row_number().over(order))
    # The first source that its level does not fill gives the level of all after it.
    fits = F.col("weight") * F.col("level") <= most * F.col("source_size")
    level = F.min(F.when(fits, F.struct("turn", "level"))).over(all_rows)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(F.col("weight") * level, most * F.col("source_size")))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def _rate(tilt: Column, most: float) -> Column:
    """Copies of a document of relative size x: exp(tilt * x), at most ``most``."""
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), tilt * F.col("x"))))


def fit_tilts(cells: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """The tilt of each source, by Newton's method kept within shrinking bounds.

    ``cells`` has ``source``, ``size`` and ``n``, the number of its documents of
    that size. Each step sums the sizes and slopes that the present tilts give
    over all cells. Returns ``source``, ``source_size``, ``target``, ``mean`` and
    ``tilt``.
    """
    facts = cells.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    ratio, smallest = F.col("target") / F.col("source_size"), F.col("least") / F.col("mean")
    state = (
        targets.join(facts, targets.source.eqNullSafe(facts.source)).drop(facts.source)
        .withColumn("low", F.least(F.lit(0.0), F.log(ratio) / smallest))
        .withColumn("high", F.log(F.lit(float(most))) / smallest)
        .withColumn("tilt", F.when(ratio >= most, F.col("high")).otherwise(0.0))
        .withColumn("solved", ratio >= most)
    )
    state = saved(state, "mix-tilts")
    for _ in range(STEPS):
        if state.where(~F.col("solved")).isEmpty():
            break
        here = state.where(~F.col("solved"))
        rows = cells.join(here, cells.source.eqNullSafe(here.source)).drop(cells.source).withColumn("x", F.col("size") / F.col("mean"))
        rate = _rate(F.col("tilt"), most)
        words = rate * F.col("size") * F.col("n")
        sums = rows.groupBy(F.col("source").alias("of")).agg(
            F.sum(words).alias("got"), F.sum(F.when(rate < most, words * F.col("x")).otherwise(0.0)).alias("slope")
        )
        miss = F.col("got") - F.col("target")
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("of")) & ~F.col("solved"), "left")
        bounds = joined.withColumn("low", F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        )
        newton = F.col("tilt") - miss / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        done = F.abs(miss) <= TOLERANCE * F.col("target")
        step = F.when(F.col("solved") | done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(bounds.withColumn("next", step).withColumn("solved", F.col("solved") | done).withColumn("tilt", F.col("next")).select(state.columns), "mix-tilts")
    return state.select("source", "source_size", "target", "mean", "tilt")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How many copies of every document the mix takes, with ``content``, a hash of its id and text.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns also ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (both of its source),
    ``copies`` and ``taken`` (words), one row per input row. Rates are rounded
    among documents of like size, so that a source's rounding errors cancel, and
    the rest of the error is repaired with a document of fitting size;
    the same input gives the same copies. A null source is a source of its own;
    texts without words have size 0 and are taken as often as the rate says.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.xxhash64("doc_id", "text").alias("content"), F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    cells = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-cells")
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    tilts = fit_tilts(cells, targets.where("source_size > 0"), most)
    sources = saved(
        totals.join(tilts.drop("source_size").withColumnRenamed("source", "of"), totals.source.eqNullSafe(F.col("of")), "left").drop("of"), "mix-sources"
    ).withColumnRenamed("source", "of")
    rated = (
        sized.join(sources, sized.source.eqNullSafe(sources.of)).drop("of")
        .withColumn("x", F.col("size") / F.col("mean"))
        .withColumn("rate", F.coalesce(_rate(F.col("tilt"), most), F.lit(1.0)))
        .withColumn("luck", F.xxhash64("doc_id", "size"))
        .withColumn("part", F.pmod("luck", F.ceil(F.col("n_docs") / ROUNDED)))
    )
    order = Window.partitionBy("source", "part").orderBy("size", "luck")
    upto = F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = F.pmod(F.xxhash64("source", "part"), F.lit(1000)) / 1000
    total = F.floor(F.round(upto + start, 6))
    copies = F.least(F.lit(most), total - F.coalesce(F.lag("total").over(order), F.floor(start))).cast("long")
    rounded = saved(rated.withColumn("total", total).withColumn("copies", copies).select("row", "content", "doc_id", "source", "size", "source_size", "target", "copies"), "mix-copies")
    for _ in range(REPAIRS):
        rounded = _repair(rounded, most)
    return rounded.select("content", "doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it (see :func:`plan_mix`)."""
    plan = plan_mix(docs, weights, share, most).groupBy(F.col("content").alias("planned")).agg(F.min("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("content"), F.struct("*").alias("row"))
    taken = rows.join(saved(plan, "mix-plan"), F.col("content") == F.col("planned"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def _repair(rounded: DataFrame, most: int) -> DataFrame:
    """Take one document of each source once more or less, if that brings the source nearer to its target."""
    miss = rounded.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("miss")).withColumnRenamed("source", "of")
    miss = saved(miss, "mix-misses")
    step = F.signum("miss").cast("long")
    able = (F.col("copies") + step).between(0, most) & (F.abs(F.abs("miss") - F.col("size")) < F.abs("miss"))
    by = F.struct(F.abs(F.abs("miss") - F.col("size")), "doc_id", "row")
    moves = rounded.join(miss, rounded.source.eqNullSafe(miss.of)).where(able).groupBy("source").agg(F.min_by(F.struct("row", step.alias("step")), by).alias("move"))
    moves = moves.select(F.col("move.row").alias("moved"), F.col("move.step").alias("step"))
    changed = rounded.join(moves, rounded.row == moves.moved, "left")
    return saved(changed.withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).select(rounded.columns), "mix-copies")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all ``documents`` (see :func:`plan_mix`)."""
    return plan_mix(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("content")
