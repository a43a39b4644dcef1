"""Peer-group statistics, distributed ranks and distribution profiles.

Exact ranks and quantiles are computed without a global sort and without
gathering a group into one task:

1. count rows per (group, value): a partial aggregate, so a value or a group
   holding a third of all rows is combined map-side. The counts are written
   once; all later steps read them and not the rows;
2. split the distinct values of large groups into buckets at approximate quantiles
   (the split points only balance work; they never change the result, because
   every distinct value is one row and lands in exactly one bucket);
3. running sums of the counts inside each (group, bucket) give the rows below
   a value within its bucket; per-bucket totals, prefix-summed over at most
   ``buckets`` rows per group, give the bucket offsets.

The result, one row per (group, value) with ``_c`` (rows equal), ``_below``
(rows strictly smaller) and ``_n`` (group size), yields average ranks,
competition ranks and linear-interpolation quantiles exactly, independent of
partitioning. Approximate variants use ``percentile_approx`` sketches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklens.functions.scores import safe_rate
from risklens.sources.sinks import stored

DEFAULT_BUCKETS = 64
#: Groups with more distinct values than this are split into buckets.
VALUES_PER_BUCKET = 10_000
APPROX_ACCURACY = 10000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def join_on_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group columns where null matches null; keeps the left's group columns."""
    if not groups:
        raise ValueError("groups must not be empty")
    r = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups],
                     *[F.col(c) for c in right.columns if c not in groups])
    cond = [left[g].eqNullSafe(r[f"_r_{g}"]) for g in groups]
    return left.join(r, cond, how).drop(*[f"_r_{g}" for g in groups])


def value_counts(df: DataFrame, value: Column | str, groups: Sequence[str] = (), weight: Column | str | None = None,
                 finite_only: bool = True) -> DataFrame:
    """Rows (or summed weights) per (groups, value) as a written table ``groups..., _v, _c``."""
    v = _c(value).cast("double")
    keep = _finite(v) if finite_only else v.isNotNull()
    w = F.count(F.lit(1)) if weight is None else F.sum(_c(weight)).cast("long")
    return stored(df.filter(keep).groupBy(*groups, v.alias("_v")).agg(w.alias("_c")), "value-counts")


def positions(counts: DataFrame, groups: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_below`` (rows with a smaller value in the group) and ``_n`` to written value counts."""
    groups = list(groups)
    fractions = [i / buckets for i in range(1, buckets)]
    if groups:
        large = counts.groupBy(*groups).agg(F.count(F.lit(1)).alias("_values")).filter(F.col("_values") > VALUES_PER_BUCKET)
        splits = join_on_groups(counts, large, groups, "left_semi").groupBy(*groups).agg(
            F.percentile_approx("_v", F.array(*[F.lit(f) for f in fractions]), APPROX_ACCURACY).alias("_splits"))
        with_splits = join_on_groups(counts, splits, groups, "left")
        bucket = F.coalesce(F.size(F.filter("_splits", lambda s: s < F.col("_v"))), F.lit(0))
        keyed = with_splits.withColumn("_b", bucket).drop("_splits")
    else:
        points = sorted(set(counts.approxQuantile("_v", fractions, 0.001))) if buckets > 1 else []
        bucket = F.size(F.filter(F.array(*[F.lit(float(p)) for p in points]), lambda s: s < F.col("_v"))) \
            if points else F.lit(0)
        keyed = counts.withColumn("_b", bucket)
    part = [*groups, "_b"]
    within = Window.partitionBy(*part).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in_bucket", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    totals = keyed.groupBy(*part).agg(F.sum("_c").alias("_bt"))
    if groups:
        before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.partitionBy(*groups)
    else:
        # At most `buckets` rows: a single-partition window here is bounded by design.
        before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.partitionBy()
    offsets = totals.select(*part, F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bt").over(everything).alias("_n"))
    if groups:
        out = join_on_groups(keyed, offsets, part)
    else:
        out = keyed.join(offsets, "_b")
    return out.select(*groups, "_v", "_c", (F.col("_off") + F.col("_in_bucket")).alias("_below"), "_n")


def _holds(i: Column) -> Column:
    """True when 0-based sorted position ``i`` falls on this (group, value) row."""
    return (F.col("_below") <= i) & (i < F.col("_below") + F.col("_c"))


def _quantile_frame(pos: DataFrame, groups: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Linear-interpolation quantiles at position (n-1)*q from a positions frame (one aggregate)."""
    groups = list(groups)
    aggs = [F.first("_n").alias("_n")]
    for name, q in probs.items():
        p = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        aggs.append(F.max(F.when(_holds(F.floor(p)), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(_holds(F.ceil(p)), F.col("_v"))).alias(f"_hi_{name}"))
    agg = pos.groupBy(*groups).agg(*aggs)
    out = []
    for name, q in probs.items():
        p = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((lo + (hi - lo) * (p - F.floor(p))).alias(name))
    return agg.select(*groups, "_n", *out)


def group_quantiles(df: DataFrame, value: Column | str, groups: Sequence[str] = (),
                    probs: Mapping[str, float] | None = None, buckets: int = DEFAULT_BUCKETS,
                    weight: Column | str | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation at (n-1)*q (0-based).

    Only finite non-null values count. Returns ``groups..., _n, <name>...``;
    groups with no values are absent.
    """
    probs = probs or {"median": 0.5}
    pos = positions(value_counts(df, value, groups, weight), groups, buckets)
    return _quantile_frame(pos, groups, probs)


def group_medians(df: DataFrame, groups: Sequence[str], columns: Mapping[str, str],
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact medians of several columns per group in one ranking pass.

    ``columns`` maps output names to value columns; the values are unpivoted
    to (groups..., measure, value) so one distributed-rank pipeline serves all
    of them. Groups keep null as their own value.
    """
    groups = list(groups)
    names = list(columns)
    long = df.select(*groups, *[F.col(c).cast("double").alias(n) for n, c in columns.items()]).unpivot(
        groups, names, "_measure", "_x")
    q = group_quantiles(long, "_x", [*groups, "_measure"], {"_med": 0.5}, buckets)
    return q.groupBy(*groups).agg(*[F.max(F.when(F.col("_measure") == n, F.col("_med"))).alias(n) for n in names])


def approx_group_quantiles(df: DataFrame, value: Column | str, groups: Sequence[str] = (),
                           probs: Mapping[str, float] | None = None,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quantiles from ``percentile_approx`` sketches: bounded memory for any group size.

    The rank error is at most 1/accuracy of the group's count; values are
    actual members of the group.
    """
    probs = probs or {"median": 0.5}
    v = _c(value).cast("double")
    sketch = F.percentile_approx(v, F.array(*[F.lit(float(q)) for q in probs.values()]), accuracy)
    agg = df.filter(_finite(v)).groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_qs"))
    return agg.select(*groups, "_n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])


#: A value that more than one in this many rows hold counts as frequent.
FREQUENT = 1000


def attach_by_value(df: DataFrame, value: str, table: DataFrame, out: str) -> DataFrame:
    """Add ``out`` from ``table`` (``_v``, ``_c`` rows of ``_n`` hold it, ``out``) to each row of ``df`` by its value.

    Frequent values, ``FREQUENT`` at most, are broadcast; their rows are spread
    over all tasks of the join that looks up the other values, so no task gets
    all rows of one value.
    """
    frequent = F.col("_c") * FREQUENT > F.col("_n")
    few = F.broadcast(table.filter(frequent).select(F.col("_v").alias("_few_v"), F.col(out).alias("_few")))
    rest = table.filter(~frequent).select(F.col("_v").alias("_rest_v"), F.lit(0).alias("_rest_spread"), F.col(out).alias("_rest"))
    settled = F.col("_few_v").isNotNull() | F.col(value).isNull()
    spread = F.when(settled, F.pmod(F.xxhash64(*df.columns), F.lit(FREQUENT)).cast("int") + 1).otherwise(0)
    looked_up = df.join(few, df[value].cast("double") == F.col("_few_v"), "left").withColumns(
        {"_key": F.coalesce(F.col(value).cast("double"), F.lit(0.0)), "_spread": spread})
    return looked_up.join(rest, (F.col("_key") == F.col("_rest_v")) & (F.col("_spread") == F.col("_rest_spread")), "left").select(
        *df.columns, F.coalesce("_few", "_rest").alias(out))


def average_rank_percentile(df: DataFrame, value: str, out: str, digits: int = 2,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """ECDF percentile with average ranks for ties: avg position / N * 100; null gives 0."""
    pos = positions(value_counts(df, value, finite_only=False), buckets=buckets)
    pct = (F.col("_below") + (F.col("_c") + 1) / F.lit(2.0)) / F.col("_n") * F.lit(100.0)
    ranked = attach_by_value(df, value, stored(pos.withColumn(out, F.round(pct, digits)), "percentiles"), out)
    return ranked.withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def competition_rank_desc(df: DataFrame, value: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Competition rank, highest first: 1 + number of rows with a strictly greater value.

    Equal values share the best rank and the next rank skips; a null value gets
    a null rank.
    """
    pos = positions(value_counts(df, value, finite_only=False), buckets=buckets)
    rank = (F.col("_n") - F.col("_below") - F.col("_c") + 1).cast("long")
    return attach_by_value(df, value, stored(pos.withColumn(out, rank), "ranks"), out)


def peer_statistics(df: DataFrame, measures: Mapping[str, str], group: Column | str,
                    approx: bool = False, accuracy: int = APPROX_ACCURACY,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per peer group and measure: n, Q1, median, Q3 and MAD, as one wide row per group.

    ``measures`` maps an output prefix to a value column. All measures are
    handled in one long-format pass: quantiles per (measure, group), then the
    median absolute deviation from a second pass over |x - median|. Returns
    ``_peer`` and, per prefix, ``<prefix>__n``, ``__q1``, ``__m``, ``__q3``,
    ``__mad``. Exact (distributed ranks) unless ``approx``.
    """
    prefixes = list(measures)
    long = (df.select(_c(group).alias("_peer"), *[F.col(v).cast("double").alias(p) for p, v in measures.items()])
            .unpivot(["_peer"], prefixes, "_measure", "_x"))
    keys = ["_measure", "_peer"]
    probs = {"_q1": 0.25, "_m": 0.5, "_q3": 0.75}
    if approx:
        first = approx_group_quantiles(long, "_x", keys, probs, accuracy)
        dev = join_on_groups(long.filter(_finite(F.col("_x"))), first.select(*keys, "_m"), keys)
        dev = dev.select(*keys, F.abs(F.col("_x") - F.col("_m")).alias("_dev"))
        mad = approx_group_quantiles(dev, "_dev", keys, {"_mad": 0.5}, accuracy)
    else:
        # Both passes work on rows per (measure, group, value): the deviations of the
        # second pass are weighted by those counts instead of re-reading every work.
        counts = value_counts(long, "_x", keys)
        first = stored(_quantile_frame(positions(counts, keys, buckets), keys, probs), "peer-quartiles")
        dev = join_on_groups(counts, first.select(*keys, "_m"), keys)
        dev = dev.groupBy(*keys, F.abs(F.col("_v") - F.col("_m")).alias("_dev")).agg(F.sum("_c").alias("_c"))
        dev = stored(dev.withColumnRenamed("_dev", "_v"), "peer-deviations")
        mad = _quantile_frame(positions(dev, keys, buckets), keys, {"_mad": 0.5})
    stats = join_on_groups(first, mad.drop("_n"), keys, "left")
    wide = []
    for p in prefixes:
        for name in ("_n", "_q1", "_m", "_q3", "_mad"):
            wide.append(F.max(F.when(F.col("_measure") == p, F.col(name))).alias(f"{p}_{name}"))
    return stats.groupBy("_peer").agg(*wide)


def peer_outliers(df: DataFrame, measures: Mapping[str, str], group: Column | str, min_n: int = 8,
                  scale: float = 2.0, approx: bool = False, accuracy: int = APPROX_ACCURACY,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Robust z and Tukey IQR flag of each measure within peer groups.

    For every ``prefix -> value column`` in ``measures``:
    ``z = 0.6745 (x - median) / MAD`` rounded to 4 dp when x is present, the
    group has at least ``min_n`` values and MAD > 0, else 0; the outlier score
    is ``100 (1 - exp(-|z| / scale))``; the IQR flag marks x outside
    ``[Q1 - 1.5 IQR, Q3 + 1.5 IQR]`` (n >= min_n, IQR > 0). Adds
    ``<prefix>_robust_z``, ``<prefix>_peer_group_n``, ``<prefix>_outlier_score``
    and ``<prefix>_iqr_flag``. The per-group table is written first: Spark then knows
    how small it is and sends it to the rows instead of shuffling them by group.
    """
    base = df.withColumn("_peer", _c(group))
    stats = stored(peer_statistics(base, measures, "_peer", approx, accuracy, buckets), "peer-statistics")
    full = join_on_groups(base, stats, ["_peer"], "left")
    new = {}
    for p, v in measures.items():
        x = F.col(v).cast("double")
        n = F.coalesce(F.col(f"{p}__n"), F.lit(0)).cast("long")
        m, mad, q1, q3 = (F.col(f"{p}_{k}") for k in ("_m", "_mad", "_q1", "_q3"))
        usable = x.isNotNull() & (n >= min_n)
        z = F.coalesce(F.when(usable & (mad > 0), F.round(F.lit(0.6745) * (x - m) / mad, 4)), F.lit(0.0))
        iqr = q3 - q1
        flag = usable & (iqr > 0) & ((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr))
        new[f"{p}_robust_z"] = z
        new[f"{p}_peer_group_n"] = n
        new[f"{p}_iqr_flag"] = F.coalesce(flag, F.lit(False))
        new[f"{p}_outlier_score"] = F.lit(100.0) * (F.lit(1.0) - F.exp(-F.abs(z) / F.lit(float(scale))))
    drop = ["_peer"] + [f"{p}_{k}" for p in measures for k in ("_n", "_q1", "_m", "_q3", "_mad")]
    return full.withColumns(new).drop(*drop)


PROFILE_QUANTILES = {"p10": 0.10, "p25": 0.25, "median": 0.50, "p75": 0.75, "p90": 0.90}


def long_measures(df: DataFrame, measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Unpivot numeric measures into (measure, value) rows; one scan of ``df``."""
    return df.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [], list(measures), name, value)


def numeric_profile(df: DataFrame, measures: Sequence[str], quantiles: Mapping[str, float] | None = None,
                    approx: bool = False, digits: int = 4, accuracy: int = APPROX_ACCURACY,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per measure over finite non-null values: count, min, quantiles, max, mean.

    Quantiles are exact linear interpolation at (count-1)*q, or sketch values
    with ``approx``. Every measure gets a row; with no values all figures are
    null (count 0). Figures are rounded to ``digits`` unless it is None
    (sketch quantiles are then actual values of the measure).
    """
    quantiles = dict(quantiles or PROFILE_QUANTILES)
    long = long_measures(df, measures)
    v = F.col("value")
    finite = long.filter(_finite(v))
    basic = finite.groupBy("measure").agg(F.count(F.lit(1)).alias("count"), F.min(v).alias("min"),
                                          F.max(v).alias("max"), F.avg(v).alias("mean"))
    if approx:
        qs = approx_group_quantiles(finite, "value", ["measure"], quantiles, accuracy).drop("_n")
    else:
        qs = group_quantiles(finite, "value", ["measure"], quantiles, buckets).drop("_n")
    names = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    out = names.join(basic, "measure", "left").join(qs, "measure", "left")
    figures = ["min", *quantiles, "max", "mean"]

    def shown(f: str) -> Column:
        return F.col(f) if digits is None else F.round(F.col(f), digits)

    return out.select("measure", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      *[shown(f).alias(f) for f in figures])


def null_profile(df: DataFrame, measures: Sequence[str], digits: int = 4) -> DataFrame:
    """Per measure: rows (nulls included), nulls, mean, median, min and max (finite values)."""
    long = long_measures(df, measures)
    v = F.col("value")
    finite = _finite(v)
    basic = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(~finite).alias("nulls"),
        F.avg(F.when(finite, v)).alias("mean"), F.min(F.when(finite, v)).alias("min"),
        F.max(F.when(finite, v)).alias("max"))
    med = group_quantiles(long, "value", ["measure"], {"median": 0.5}).drop("_n")
    out = basic.join(med, "measure", "left")
    return out.select("measure", "count", "nulls", *[F.round(F.col(c), digits).alias(c)
                                                      for c in ("mean", "median", "min", "max")])


def bucket_frame(spark, bucket_sets: Mapping[str, Sequence[tuple[str, float | None, float | None]]]) -> DataFrame:
    """Small literal dimension of (measure, bucket, bucket_order, lower, upper)."""
    rows = []
    for measure, buckets in bucket_sets.items():
        for i, (label, low, high) in enumerate(buckets, start=1):
            rows.append((measure, label, i, None if low is None else float(low), None if high is None else float(high)))
    return spark.createDataFrame(rows, "measure string, bucket string, bucket_order long, lower double, upper double")


def bucket_distribution(df: DataFrame, columns: Mapping[str, str],
                        bucket_sets: Mapping[str, Sequence[tuple[str, float | None, float | None]]],
                        digits: int = 3, denominator: str = "finite") -> DataFrame:
    """Zero-filled histograms over ordered half-open buckets ``[lower, upper)``.

    ``columns`` maps a measure name to the column it bins; a bucket bound of
    None is unbounded. share_pct divides by the finite non-null values of the
    measure (``denominator='finite'``) or by all rows (``'all'``). Rows are
    binned with one scan and one aggregate; the bucket dimension is a literal
    table of a few dozen rows joined to the counts.
    """
    spark = df.sparkSession
    dims = bucket_frame(spark, bucket_sets)
    measures = list(bucket_sets)
    long = long_measures(df.select(*[F.col(columns[m]).alias(m) for m in measures]), measures)
    binned = long.join(F.broadcast(dims), "measure").filter(
        _finite(F.col("value"))
        & (F.col("lower").isNull() | (F.col("value") >= F.col("lower")))
        & (F.col("upper").isNull() | (F.col("value") < F.col("upper"))))
    counts = binned.groupBy("measure", "bucket").agg(F.count(F.lit(1)).alias("count"))
    if denominator == "all":
        den = long.groupBy("measure").agg(F.count(F.lit(1)).alias("_den"))
    else:
        den = long.filter(_finite(F.col("value"))).groupBy("measure").agg(F.count(F.lit(1)).alias("_den"))
    out = dims.join(counts, ["measure", "bucket"], "left").join(den, "measure", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("measure", "bucket", "bucket_order", count.alias("count"),
                      safe_rate(count, F.coalesce(F.col("_den"), F.lit(0)), digits).alias("share_pct"))
