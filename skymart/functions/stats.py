"""Aggregate building blocks that stay distributed when groups are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.session import scratch_root


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], largest: bool = False
) -> DataFrame:
    """Keep one row per key: the one with the smallest (or, with ``largest``, the
    greatest) ``order`` tuple. NULL keys form their own group.

    Written as a grouped ``min``/``max`` over a struct whose leading fields are
    the order, so each map task reduces its share of a key to one row before the
    shuffle. A key holding a third of all rows (for example many reloaded
    copies) then moves one row per task through the exchange, not all of them.
    Columns of ``df`` that the order gives by name are moved once; expressions are
    moved beside the columns that they are made from.
    """
    cols = [c for c in df.columns if c not in keys]
    named = {o for o in order if isinstance(o, str)}
    order_fields = [F.col(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in cols if c not in named])
    pick = F.max if largest else F.min
    picked = df.groupBy(*keys).agg(pick(packed).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols]).select(*df.columns)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Values are first counted per ``(keys, value)``, which combines map-side, and
    ranks are then found with a distributed running sum over the distinct
    values of each group. Neither a group's rows nor all its distinct values
    are ever held by one task. NULLs (and NaN) are ignored; a group with no
    value gets no row.
    """
    v = F.col(value)
    counted = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    # Ranks come from a running count per group, computed range by range, so a
    # group with very many distinct values is spread over several tasks.
    ranked = running_sum(counted, [value], F.col("__c"), "__hi", partition_by=keys)
    totals = counted.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    ranked = null_safe_join(ranked, totals, keys, "inner") if keys else combine_single_rows(ranked, totals)
    ranked = ranked.withColumn("__lo", F.col("__hi") - F.col("__c") + 1)
    # The two middle ranks: floor((n + 1) / 2) and ceil((n + 1) / 2).
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.ceil((F.col("__n") + 1) / 2)
    hits_lo = (F.col("__lo") <= lo_rank) & (F.col("__hi") >= lo_rank)
    hits_hi = (F.col("__lo") <= hi_rank) & (F.col("__hi") >= hi_rank)
    picked = ranked.where(hits_lo | hits_hi).select(
        *keys,
        F.when(hits_lo, F.col(value)).alias("__vlo"),
        F.when(hits_hi, F.col(value)).alias("__vhi"),
    )
    agg = picked.groupBy(*keys).agg(
        ((F.max("__vlo") + F.max("__vhi")) / 2).alias(out)
    )
    return agg


def share_of_total(value: str, by: Sequence[str]) -> Column:
    """100 x value / the total of value over the rows sharing ``by``.

    Meant for already aggregated rows, where a partition holds one row per group.
    """
    w = Window.partitionBy(*by)
    return F.lit(100.0) * F.col(value) / F.sum(value).over(w)


def cross_group_variability(value: str, by: Sequence[str], sample: bool = False) -> Column:
    """Unweighted standard deviation of ``value`` over the rows sharing ``by``
    (population by default), for already aggregated rows."""
    std = F.stddev_samp if sample else F.stddev_pop
    return std(value).over(Window.partitionBy(*by))


def combine_single_rows(first: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregates to every row of ``first``.

    Each one-row frame becomes a scalar subquery returning a struct, which
    Spark computes once and passes to the tasks as a value, so no join (and no
    nested-loop plan) is involved. An empty frame gives NULL columns.
    """
    out = first
    for frame in one_row:
        packed = frame.select(F.struct(*frame.columns).alias("__s")).scalar()
        out = out.select("*", *[packed.getField(c).alias(c) for c in frame.columns])
    return out


def running_sum(
    df: DataFrame, order: Sequence[str], weight: Column, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the running sum of ``weight`` in ``order``, restarting for each
    ``partition_by`` group (over the whole frame when no group is given).

    The rows are range-partitioned by (group, order), a distributed sort in
    which one large group spans several tasks, and tagged with their
    partition, then checkpointed so the tag is fixed (the partitioning of an
    unmaterialised plan may differ between the two uses below). Each
    (partition, group) is summed, the small per-(partition, group) sums give
    each one's offset within its group, and the running sum is finished
    within each partition. No single task ever sees more than its own range.
    """
    scratch_root(df.sparkSession)
    groups = list(partition_by)
    tagged = (
        df.withColumn("__w", weight)
        .repartitionByRange(*groups, *order)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sums = tagged.groupBy("__pid", *groups).agg(F.sum("__w").alias("__part"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("__offset", F.coalesce(F.sum("__part").over(before), F.lit(0))).drop("__part")
    within = Window.partitionBy("__pid", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = tagged.withColumn("__run", F.sum("__w").over(within))
    return (
        null_safe_join(running, offsets, ["__pid", *groups], "inner")
        .withColumn(name, F.col("__offset") + F.col("__run"))
        .drop("__pid", "__w", "__run", "__offset")
    )


def consecutive_ids(df: DataFrame, order: Sequence[str], start, name: str = "id") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` and add ``start`` (a Column or int),
    using :func:`running_sum` of ones, so the numbering is distributed."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    counted = running_sum(df, order, F.lit(1).cast("bigint"), "__rn")
    return counted.withColumn(name, (start_col + F.col("__rn")).cast("bigint")).drop("__rn")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (so a NULL key is a value of its own).

    For inner, left, full and outer joins the key columns are coalesced into
    one; semi and anti joins return only the left columns.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    others = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    key_cols = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys]
    return joined.select(*key_cols, *others)
