"""Exact and approximate quantiles that hold up on very large groups.

Spark's exact `percentile` aggregate keeps a map of every distinct value
of a group in one task. That is fine while groups are small, but a hot
group holding a third of a 100 TB table would not fit. `exact_quantiles`
therefore measures the largest group first and only uses `percentile`
below a proven size; above it, it finds each order statistic exactly by
bracketing:

1. `percentile_approx` gives, per group, values just below and above each
   target rank (rank error at most n / accuracy);
2. one pass counts, per group, the values below each bracket and inside it,
   which proves the bracket holds the target rank;
3. brackets still too large are split at approximate grid quantiles and
   re-counted until each holds at most `BRACKET_LIMIT` rows or a single
   repeated value;
4. the rows inside the brackets (a tiny fraction of the table) are reduced
   to (value, multiplicity) and the target ranks are read off a running
   sum, per group and fraction.

The result is the linearly interpolated quantile at 0-based position
p * (n - 1), the same definition as `percentile`, `median` and DuckDB's
`quantile_cont`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import attach_constants
from tablelens.workspace import cut_lineage

# percentile_approx accuracy used to place brackets: rank error <= n / ACCURACY.
ACCURACY = 10_000
# Largest group sent to Spark's exact `percentile` (its per-group value map).
SMALL_GROUP_ROWS = 1_000_000
# Most rows a bracket may hold before the final exact pick (the pick sorts
# one bracket's distinct values in one task); a bracket holding one repeated
# value is exempt.
BRACKET_LIMIT = 2_000_000
# Number of grid fractions used when a bracket must be split further.
SPLIT_GRID = 200
# Group tables up to this many rows are broadcast to the data; above it they
# are joined by shuffle (adaptive execution splits a hot group's partition).
BROADCAST_GROUP_ROWS = 200_000
# Per-group state is sized by the values it holds (rows times array
# lengths): up to BROADCAST_VALUES it is broadcast to the data, up to
# KEEP_VALUES state without groups is kept as collected rows instead of written out.
BROADCAST_VALUES = 2_000_000
KEEP_VALUES = 500_000
# Up to so many groups are bracketed together when one of them is large. It is
# the number of groups that Spark's object aggregation holds without sorting;
# sketches of many small groups cost as much as their value maps.
SHARED_GROUPS = 128


def _keep(df: DataFrame, by: Sequence[str], values: int) -> DataFrame:
    """Cut the lineage of a state table holding about `values` values.

    Small state without groups is rebuilt from its collected rows; other
    state is written to the shared folder, which keeps the groups' keys
    exactly as stored (collecting changes text that is not valid UTF-8).
    """
    if not by and values <= KEEP_VALUES:
        return df.sparkSession.createDataFrame(df.collect(), df.schema)
    return cut_lineage(df, "quantile-state")


def _key_cols(by: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in by]


def _attach(rows: DataFrame, groups: DataFrame, by: Sequence[str], values: int) -> DataFrame:
    """Join per-group state onto rows; broadcast only when the group table is small.

    Without groups the state is one row and enters the plan as constants.
    """
    if not by:
        return attach_constants(rows, groups)
    if values <= BROADCAST_VALUES:
        return rows.join(F.broadcast(groups), list(by), "inner")
    return rows.join(groups, list(by), "inner")


def _in_bracket(v: Column, i: Column) -> Column:
    """Row value inside bracket i; each end may be open (excluded) or closed."""
    lo, hi = F.col("_lo")[i], F.col("_hi")[i]
    above = lo.isNull() | (v > lo) | ((v == lo) & ~F.col("_lo_open")[i])
    under = hi.isNull() | (v < hi) | ((v == hi) & ~F.col("_hi_open")[i])
    return above & under


def _below_bracket(v: Column, i: Column) -> Column:
    lo = F.col("_lo")[i]
    return lo.isNotNull() & ((v < lo) | ((v == lo) & F.col("_lo_open")[i]))


def exact_quantiles(
    values: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    always_bracket: bool = False,
) -> DataFrame:
    """Exact interpolated quantiles of `value` per group.

    `values` must hold only present values of `value` and `by` (no NULL, no NaN).
    Returns one row per group that has values: the `by` columns, `n` and
    one DOUBLE column per fraction (named by `names`, default q0, q1, ...).
    `always_bracket` skips the small-group shortcut and always brackets.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    data = values.select(*_key_cols(by), F.col(value).cast("double").alias("_v"))

    # One cheap pass proves how large the largest group is.
    sizes = data.groupBy(*by).agg(F.count("*").alias("n"))
    summary = sizes.agg(F.count("*").alias("groups"), F.max("n").alias("largest"), F.min("n").alias("smallest")).first()
    group_count, largest = summary["groups"], summary["largest"] or 0

    if not largest or (largest <= SMALL_GROUP_ROWS and not always_bracket):
        return _percentiles(data, probs, by, names)

    if by and not always_bracket and group_count > SHARED_GROUPS and summary["smallest"] <= SMALL_GROUP_ROWS:
        # Few groups can be large: one per SMALL_GROUP_ROWS rows. Only they are bracketed.
        renamed = [F.col(k).alias(f"_g{i}") for i, k in enumerate(by)]
        large = cut_lineage(sizes.where(F.col("n") > SMALL_GROUP_ROWS).select(*renamed), "large-groups")
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(by)))
        small = _percentiles(data.join(large, same, "left_anti"), probs, by, names)
        return small.unionByName(exact_quantiles(data.join(large, same, "left_semi"), "_v", probs, by, names, always_bracket=True))

    # Approximate brackets around each target (rank error at most n / ACCURACY).
    margin = 2.0 / ACCURACY
    probes: list[float] = []
    for p in probs:
        probes += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = data.groupBy(*by).agg(F.count("*").alias("n"), F.percentile_approx("_v", probes, ACCURACY).alias("_probe"))
    return _bracketed(data, _keep(stats, by, group_count * (2 * len(probs) + 1)), probs, by, names, group_count)


def _percentiles(data, probs, by, names) -> DataFrame:
    """Quantiles of groups whose value maps are bounded by SMALL_GROUP_ROWS entries."""
    exact = data.groupBy(*by).agg(F.count("*").alias("n"), F.percentile("_v", probs).alias("_q"))
    return exact.select(*by, "n", *[F.col("_q")[i].alias(names[i]) for i in range(len(probs))])


def _bracketed(data, stats, probs, by, names, group_count) -> DataFrame:
    # Each fraction needs two order statistics (the ranks either side of
    # p * (n - 1)); each gets its own bracket, so every bracket can shrink to
    # a single value even when the two ranks hold different values.
    count = 2 * len(probs)
    positions = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ranks = [r for h in positions for r in (F.floor(h), F.ceil(h))]
    closed = F.array(*[F.lit(False) for _ in range(count)])
    state = stats.select(
        *by,
        "n",
        F.array(*ranks).alias("_rlo"),
        F.array(*ranks).alias("_rhi"),
        F.array(*[(h - F.floor(h)) for h in positions]).alias("_frac"),
        F.array(*[F.col("_probe")[2 * (t // 2)] for t in range(count)]).alias("_lo"),
        F.array(*[F.col("_probe")[2 * (t // 2) + 1] for t in range(count)]).alias("_hi"),
        closed.alias("_lo_open"),
        closed.alias("_hi_open"),
    )

    seen = set()
    while True:
        state = _measure(data, state, by, count, group_count)
        # A closed single-value bracket is done however many rows repeat that value.
        single = F.transform(
            F.sequence(F.lit(0), F.lit(count - 1)),
            lambda i: F.when(
                (F.col("_lo")[i] == F.col("_hi")[i]) & ~F.col("_lo_open")[i] & ~F.col("_hi_open")[i], F.lit(0)
            ).otherwise(F.col("_inside")[i]),
        )
        check = state.agg(
            F.max(F.array_max(single)).alias("widest"),
            F.sum(F.when(F.exists("_ok", lambda ok: ~ok), 1).otherwise(0)).alias("bad"),
        ).first()
        progress = (check["widest"], check["bad"])
        if progress in seen:
            raise RuntimeError("exact quantile brackets no longer shrink")
        seen.add(progress)
        if (check["bad"] or 0) > 0:
            continue  # some brackets were opened up; count them again
        if (check["widest"] or 0) <= BRACKET_LIMIT:
            return _pick(data, state, by, names, probs, count, group_count)
        state = _refine(data, state, by, count, group_count)


BOUNDS = ["_lo", "_hi", "_lo_open", "_hi_open"]


def _measure(data, state, by, count, group_count) -> DataFrame:
    """Count rows below and inside each bracket; open up brackets that miss their ranks."""
    joined = _attach(data, state.select(*by, *BOUNDS), by, group_count * 4 * count)
    v = F.col("_v")
    counts = joined.groupBy(*by).agg(
        F.array(*[F.count_if(_below_bracket(v, F.lit(i))) for i in range(count)]).alias("_below"),
        F.array(*[F.count_if(_in_bracket(v, F.lit(i))) for i in range(count)]).alias("_inside"),
    )
    base = state.drop("_below", "_inside", "_ok")
    merged = base.join(counts, by, "inner") if by else attach_constants(base, counts)
    ok = F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: (F.col("_below")[i] <= F.col("_rlo")[i]) & (F.col("_below")[i] + F.col("_inside")[i] > F.col("_rhi")[i]),
    )
    merged = merged.withColumn("_ok", ok)
    # A bracket that does not contain its ranks is opened up on the failing side.
    merged = merged.withColumn(
        "_lo",
        F.transform("_lo", lambda x, i: F.when(F.col("_below")[i] > F.col("_rlo")[i], F.lit(None).cast("double")).otherwise(x)),
    ).withColumn(
        "_hi",
        F.transform(
            "_hi",
            lambda x, i: F.when(F.col("_below")[i] + F.col("_inside")[i] <= F.col("_rhi")[i], F.lit(None).cast("double")).otherwise(x),
        ),
    )
    return _keep(merged, by, group_count * 10 * count)


def _bracket_rows(data, state, by, count, group_count, extra: Sequence[str] = ()) -> DataFrame:
    joined = _attach(data, state.select(*by, *BOUNDS, *extra), by, group_count * (4 + len(extra)) * count)
    # Nearly all rows lie outside the brackets: a plain range test drops them before any list is made.
    v = F.col("_v")
    near = (v.between(F.coalesce(F.col("_lo")[i], v), F.coalesce(F.col("_hi")[i], v)) for i in range(count))
    hits = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: _in_bracket(v, i))
    return joined.where(reduce(or_, near)).select(*by, "_v", *extra, F.explode(hits).alias("_i"))


def _refine(data, state, by, count, group_count) -> DataFrame:
    """Narrow wide brackets to one cell of a grid of approximate quantiles of their rows.

    Grid edges e0 <= e1 <= ... split a bracket into cells: values below e0,
    then for each edge the values equal to it and the values strictly
    between it and the next edge. Counting rows per cell locates the target
    ranks exactly; a heavily repeated value becomes a cell of its own, so
    a target sitting on it ends as a single-value bracket.
    """
    grid = [j / SPLIT_GRID for j in range(SPLIT_GRID + 1)]
    rows = _bracket_rows(data, state, by, count, group_count)
    edges = rows.groupBy(*by, "_i").agg(F.percentile_approx("_v", grid, ACCURACY).alias("_edges"))
    edge_values = group_count * count * (SPLIT_GRID + 1)
    edges = _keep(edges, by, edge_values)
    bucketed = _attach(rows, edges, [*by, "_i"], edge_values).select(
        *by, "_i", "_v", "_edges", F.size(F.filter("_edges", lambda e: e <= F.col("_v"))).alias("_bucket")
    )
    tie = F.when(F.col("_bucket") > 0, F.col("_v") == F.col("_edges")[F.col("_bucket") - 1]).otherwise(F.lit(False))
    cells = bucketed.groupBy(*by, "_i", "_bucket", tie.alias("_tie")).agg(F.count("*").alias("_c"))
    order = F.col("_bucket") * 2 + F.when(F.col("_tie"), 0).otherwise(1)
    w = Window.partitionBy(*by, "_i").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("_cum", F.sum("_c").over(w))
    target = state.select(
        *by,
        F.posexplode(
            F.arrays_zip(
                F.col("_rlo").alias("rlo"), F.col("_rhi").alias("rhi"), F.col("_below").alias("below"),
                F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.col("_lo_open").alias("lo_open"), F.col("_hi_open").alias("hi_open"),
            )
        ).alias("_i", "_t"),
    )
    located = cells.join(target, [*by, "_i"])
    before = F.col("_cum") - F.col("_c")
    local_lo = F.col("_t.rlo") - F.col("_t.below")
    local_hi = F.col("_t.rhi") - F.col("_t.below")
    chosen = located.groupBy(*by, "_i").agg(
        F.max(F.when((before <= local_lo) & (local_lo < F.col("_cum")), F.struct("_bucket", "_tie"))).alias("_at_lo"),
        F.max(F.when((before <= local_hi) & (local_hi < F.col("_cum")), F.struct("_bucket", "_tie"))).alias("_at_hi"),
        F.first("_t").alias("_t"),
    ).join(edges, [*by, "_i"])
    e = F.col("_edges")
    b_lo, t_lo = F.col("_at_lo._bucket"), F.col("_at_lo._tie")
    b_hi, t_hi = F.col("_at_hi._bucket"), F.col("_at_hi._tie")
    bounds = chosen.select(
        *by,
        "_i",
        F.when(b_lo > 0, e[b_lo - 1]).otherwise(F.col("_t.lo")).alias("lo"),
        F.when(t_lo, F.lit(False)).when(b_lo > 0, F.lit(True)).otherwise(F.col("_t.lo_open")).alias("lo_open"),
        F.when(t_hi, e[b_hi - 1]).when(b_hi < F.size(e), e[b_hi]).otherwise(F.col("_t.hi")).alias("hi"),
        F.when(t_hi, F.lit(False)).when(b_hi < F.size(e), F.lit(True)).otherwise(F.col("_t.hi_open")).alias("hi_open"),
    )
    entries = bounds.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_i", "lo", "hi", "lo_open", "hi_open"))).alias("_new"))
    packed = entries.select(
        *by,
        F.col("_new.lo").alias("_lo"),
        F.col("_new.hi").alias("_hi"),
        F.col("_new.lo_open").alias("_lo_open"),
        F.col("_new.hi_open").alias("_hi_open"),
    )
    base = state.select(*by, "n", "_rlo", "_rhi", "_frac")
    merged = base.join(packed, by) if by else attach_constants(base, packed)
    refined = merged.select(*by, "n", "_rlo", "_rhi", "_frac", *BOUNDS)
    return _keep(refined, by, group_count * 8 * count)


def _pick(data, state, by, names, probs, count, group_count) -> DataFrame:
    """Read the target order statistics off the (small) bracket contents."""
    local = state.select(
        *by,
        *BOUNDS,
        F.transform("_rlo", lambda r, i: r - F.col("_below")[i]).alias("_klo"),
        F.transform("_rhi", lambda r, i: r - F.col("_below")[i]).alias("_khi"),
    )
    rows = _bracket_rows(data, local, by, count, group_count, extra=["_klo", "_khi"])
    rows = rows.select(*by, "_i", "_v", F.col("_klo")[F.col("_i")].alias("_klo"), F.col("_khi")[F.col("_i")].alias("_khi"))
    distinct = rows.groupBy(*by, "_i", "_klo", "_khi", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct = distinct.withColumn("_cum", F.sum("_c").over(w))
    before = F.col("_cum") - F.col("_c")
    hit_lo = (before <= F.col("_klo")) & (F.col("_klo") < F.col("_cum"))
    picked = distinct.groupBy(*by, "_i").agg(F.max(F.when(hit_lo, F.col("_v"))).alias("_x"))
    values = picked.groupBy(*by).agg(*[F.max(F.when(F.col("_i") == t, F.col("_x"))).alias(f"_x{t}") for t in range(count)])
    frac = state.select(*by, "n", "_frac")
    joined = values.join(frac, by) if by else attach_constants(values, frac)
    quantiles = []
    for i, name in enumerate(names):
        low, high, h = F.col(f"_x{2 * i}"), F.col(f"_x{2 * i + 1}"), F.lit(probs[i]) * (F.col("n") - 1)
        # The same arithmetic as Spark's percentile, so group size never changes a result.
        between = (F.ceil(h) - h) * low + (h - F.floor(h)) * high
        quantiles.append(F.when(low == high, low).otherwise(between).alias(name))
    return joined.select(*by, "n", *quantiles)


def approx_quantiles(values: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    """Quantile estimates (actual data values) with rank error at most n / accuracy."""
    return values.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_q"),
    ).select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
