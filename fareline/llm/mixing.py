"""Mix sources to target weights with nested hash thresholds.

Every document gets a 60-bit hash. Words are summed by source and hash bucket, the bucket in which a source's budget
ends is found, and only that bucket is summed again by the next bits, until it holds a single hash. Documents below
the threshold are taken; nothing is sorted, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import documents, stored, word_count
from fareline.operators.joins import bounded_broadcast

HASH_BITS = 60
#: Bits resolved by one pass: 4,096 buckets a source.
STEP_BITS = 12


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with NULL last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(given, (place % len(weights)).cast("int")))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, at most ``max_repeats`` times its own words.

    What a full source cannot take goes to the others by weight, until none is above its limit. All limits are
    reached at a common level of words per unit of weight; sources are filled in the order in which they reach theirs.
    ``sources`` has one row per source: source, source_size, weight.
    """
    limit = F.col("source_size") * float(max_repeats)
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = sources.select(
        "*", limit.alias("_limit"),
        ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
         / F.sum("weight").over(later)).alias("_level"))
    # The level falls again behind the first source that stays below its limit, so the highest one is the common level.
    level = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))).over(every)
    return levels.withColumn("target", F.least("_limit", F.coalesce(level * F.col("weight"), F.col("_limit")))).drop("_limit", "_level")


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which rows are taken, and the words of its ``budget`` still open then.

    ``rows``: source, hash, size. ``budgets``: source, budget. ``prefix`` holds the hash bits found so far.
    """
    state = budgets.select("source", F.col("budget").alias("open"), F.lit(0).cast("long").alias("prefix"), F.lit(2).cast("long").alias("docs"))
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        left = HASH_BITS - bits
        known = state.select(F.col("source").alias("_source"), "open", "prefix")
        sums = (rows.withColumn("_bucket", F.shiftright("hash", left))
                .join(bounded_broadcast(known), F.col("source").eqNullSafe(F.col("_source"))
                      & (F.shiftright("_bucket", STEP_BITS) == F.col("prefix")))
                .groupBy("source", "_bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"), F.first("open").alias("open")))
        upto = Window.partitionBy("source").orderBy("_bucket")
        ends = sums.withColumn("upto", F.sum("words").over(upto)).where(F.col("upto") > F.col("open"))
        found = ends.groupBy("source").agg(F.min(F.struct("_bucket", (F.col("open") - F.col("upto") + F.col("words")).alias("open"), "docs")).alias("e"))
        # A source whose budget outlasts its rows has no such bucket: its threshold lies above every hash.
        step = known.join(found, F.col("_source").eqNullSafe(F.col("source")), "left").select(
            F.col("_source").alias("source"), F.coalesce("e.open", known["open"]).alias("open"),
            F.coalesce(F.col("e._bucket"), F.shiftleft(F.col("prefix") + 1, STEP_BITS)).alias("prefix"),
            F.coalesce("e.docs", F.lit(0)).alias("docs"))
        state = stored(step, "thresholds")
        if not state.where("docs > 1").head(1):
            break
    return state.select("source", "open", F.shiftleft("prefix", left).alias("threshold"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    The mix has as many words as the documents. A source whose target exceeds its words is repeated whole as often as
    it fits; the rest of its target is filled by hash threshold. The document at the threshold leaves a gap, which is filled
    likewise from documents no larger than it, and at last by the one document whose size is nearest to what is open. ``copies`` is how often the mix holds a document and ``taken``
    the words that makes. The choice depends on ids and texts only. Repeated rows share their hash and are taken or
    left together; NULL is a source of its own; a document without words counts nothing; no documents give no rows.
    """
    rows = stored(documents(docs, F.col(source_col).alias("source"), id_col=id_col, text_col=text_col).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets(cyclic_weights(sources, weights), max_repeats).select(
        "source", "source_size", "target", whole.cast("int").alias("whole")), "targets")
    budgets = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    cuts = _thresholds(rows, budgets).select(F.col("source").alias("_source"), F.col("open").alias("gap"), "threshold")
    rest = rows.join(bounded_broadcast(cuts), F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("hash") >= F.col("threshold")) & (F.col("size") <= F.col("gap"))).select(*rows.columns)
    second = _thresholds(rest, cuts.select(F.col("_source").alias("source"), F.col("gap").alias("budget"))).select(
        F.col("source").alias("_second"), "open", F.col("threshold").alias("second_threshold"))
    short = F.abs(F.col("size") - F.col("open"))
    last = (rest.join(bounded_broadcast(second), F.col("source").eqNullSafe(F.col("_second")))
            .where((F.col("hash") >= F.col("second_threshold")) & (short < F.col("open")))
            .groupBy(F.col("source").alias("_last")).agg(F.min_by("hash", F.struct(short, "hash")).alias("last")))
    choice = stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).join(
        second, F.col("source").eqNullSafe(F.col("_second"))).join(last, F.col("source").eqNullSafe(F.col("_last")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "whole", "threshold", "gap", "second_threshold", "last"), "choice")
    extra = ((F.col("hash") < F.col("threshold")) | ((F.col("size") <= F.col("gap")) & (F.col("hash") < F.col("second_threshold")))
             | F.coalesce(F.col("hash") == F.col("last"), F.lit(False)))
    return rows.join(bounded_broadcast(choice), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.least(F.col("whole") + extra.cast("int"), F.lit(max_repeats))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
