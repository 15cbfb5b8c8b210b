"""Group summaries of subject scores.

Most summaries start from a score frequency table: one row per group,
subject and distinct score with its number of sittings.  Its partial
aggregation runs map-side, so however skewed the groups are (one school can
hold a large share of all rows), each task ships at most one row per
(group, subject, score) it saw, and the final table has at most
groups x subjects x distinct-scores rows.  Counts, sums, exact deviations,
distinct counts and exact quantiles all follow from it without revisiting
the sittings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.scores import PASS_MARK, SUBJECTS, score_column
from scorelens.operators.prepare import scores_long


def score_frequencies(df: DataFrame, by: Sequence[str] = (),
                      subjects: Sequence[str] = SUBJECTS) -> DataFrame:
    """(by..., subject, score, n): sittings per group, subject and score.
    NULL scores form their own row, so sum(n) per group and subject is the
    group's number of sittings."""
    long = scores_long(df.select(*by, *[score_column(s) for s in subjects]),
                       list(by), subjects)
    return long.groupBy(*by, "subject", "score").agg(F.count("*").alias("n"))


def _exact_stddev(n: Column, sx: Column, sxx: Column) -> Column:
    """Sample standard deviation of integer values from count, sum and sum of
    squares.  The numerator n*sxx - sx^2 is formed exactly in DECIMAL(38,0)
    before the one conversion to double, so there is no cancellation error;
    NULL below two values."""
    dn = n.cast("decimal(38,0)")
    num = dn * sxx.cast("decimal(38,0)") - sx.cast("decimal(38,0)") * sx.cast("decimal(38,0)")
    var = num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def summarize_frequencies(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and subject: n_rows, n_scored, n_distinct, total, mean,
    lowest, highest, stddev, from a score frequency table."""
    scored_n = F.when(F.col("score").isNotNull(), F.col("n"))
    agg = freq.groupBy(*by, "subject").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(scored_n), F.lit(0)).cast("bigint").alias("n_scored"),
        F.count("score").alias("n_distinct"),
        F.sum(F.col("score").cast("bigint") * F.col("n")).alias("total"),
        F.sum(F.col("score").cast("decimal(38,0)") * F.col("score") * F.col("n")).alias("sxx"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )
    return agg.select(
        *by, "subject", "n_rows", "n_scored", "n_distinct", "total",
        F.try_divide(F.col("total").cast("double"), F.col("n_scored")).alias("mean"),
        "lowest", "highest",
        _exact_stddev(F.col("n_scored"), F.col("total"), F.col("sxx")).alias("stddev"),
    )


def score_summary(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
                  by: Sequence[str] = (), having: Column | None = None) -> DataFrame:
    """Per group and subject: n_rows, n_scored, n_distinct, total, mean,
    lowest, highest and sample stddev.  `having` filters the result."""
    out = summarize_frequencies(score_frequencies(df, by, subjects), by)
    return out.where(having) if having is not None else out


def group_share(df: DataFrame, attribute: str, by: Sequence[str] = ()) -> DataFrame:
    """Head count of each attribute value within each group and its share of
    the group.  The window runs over the aggregated counts only."""
    counts = df.groupBy(*by, attribute).agg(F.count("*").alias("n_sittings"))
    group_total = F.sum("n_sittings").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n_sittings") / group_total)


def pass_rate(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
              by: Sequence[str] = (), pass_mark: int = PASS_MARK) -> DataFrame:
    """Per group and subject: n_scored, n_passed and their ratio (NULL when
    nobody sat).  Missing scores are neither passes nor failures."""
    long = scores_long(df.select(*by, *[score_column(s) for s in subjects]),
                       list(by), subjects)
    agg = long.groupBy(*by, "subject").agg(
        F.count("score").alias("n_scored"),
        F.count(F.when(F.col("score") >= pass_mark, True)).alias("n_passed"))
    return agg.withColumn(
        "pass_rate", F.try_divide(F.col("n_passed").cast("double"), F.col("n_scored")))


def _every_subject(agg: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Add a row of NULLs for each subject that `agg` lacks."""
    listed = agg.sparkSession.createDataFrame([(s,) for s in subjects], "subject string")
    return listed.join(agg, "subject", "left")


def score_quantiles(df: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75),
                    subjects: Sequence[str] = SUBJECTS, by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles per group and subject; without
    groups every subject has its row, even if there are no sittings.

    Computed by Spark's `percentile` over the frequency table, weighting each
    distinct score by its count, so the aggregation buffer holds one entry
    per distinct score rather than every score."""
    names = list(names or [f"q{round(p * 100):02d}" for p in probs])
    # NULL scores are kept so a subject nobody sat still has its row (of
    # NULLs); percentile itself skips them.
    freq = score_frequencies(df, by, subjects)
    agg = freq.groupBy(*by, "subject").agg(
        F.percentile(F.col("score"), list(probs), F.col("n")).alias("_q"))
    if not by:
        agg = _every_subject(agg, subjects)
    return agg.select(*by, "subject",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def percentile_table(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
                     by: Sequence[str] = (), percentiles: Sequence[int] = range(1, 100)
                     ) -> DataFrame:
    """Norm table: one row per group, subject and whole percentile with the
    interpolated score at it."""
    ks = list(percentiles)
    freq = score_frequencies(df, by, subjects).where(F.col("score").isNotNull())
    agg = freq.groupBy(*by, "subject").agg(
        F.percentile(F.col("score"), [k / 100.0 for k in ks], F.col("n")).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(k) for k in ks]).alias("percentile"),
                         F.col("_q").alias("score"))
    return (agg.select(*by, "subject", F.inline(pairs)))


def score_histogram(df: DataFrame, score: str, lo: int = 0, hi: int = 100,
                    bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts per equal-width bin numbered from 1; the last bin also holds
    `hi`.  NULL and out-of-range scores are left out; empty bins have no
    row."""
    width = (hi - lo) / bins
    s = F.col(score)
    b = F.least(F.floor((s - lo) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    binned = df.where(s.between(lo, hi)).select(*by, b.alias("bin"))
    out = binned.groupBy(*by, "bin").agg(F.count("*").alias("n"))
    bin_lo = (F.lit(lo) + (F.col("bin") - 1) * F.lit(width))
    if float(width).is_integer() and float(lo).is_integer():
        bin_lo = bin_lo.cast("int")
    return out.select(*by, "bin", bin_lo.alias("bin_lo"), "n")


def subtotals(df: DataFrame, keys: Sequence[str], measures: Sequence[Column],
              mode: str = "rollup", sets: Sequence[Sequence[str]] | None = None
              ) -> DataFrame:
    """Aggregates with subtotals by rollup, cube or explicit grouping sets.
    `grouping_id` (bit i set when keys[i] is rolled up) tells a subtotal row
    from a real NULL group.  One scan feeds an Expand, so every grouping
    shares one shuffle.  A grand total that is asked for is there even without
    rows, for which Spark itself gives none."""
    gid = F.grouping_id(*keys).cast("bigint").alias("grouping_id")
    if mode == "rollup":
        grouped = df.rollup(*keys)
    elif mode == "cube":
        grouped = df.cube(*keys)
    elif mode == "sets":
        if sets is None:
            raise ValueError("grouping sets mode needs `sets`")
        grouped = df.groupingSets([[F.col(k) for k in s] for s in sets], *keys)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    out = grouped.agg(gid, *measures)
    if mode == "sets" and [] not in [list(s) for s in sets]:
        return out
    nothing = df.where(F.lit(False)).agg(*measures).select(
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit((1 << len(keys)) - 1).cast("bigint").alias("grouping_id"), "*")
    same = F.col("o.grouping_id") == F.col("t.grouping_id")
    for k in keys:
        same = same & F.col(f"o.{k}").eqNullSafe(F.col(f"t.{k}"))
    both = out.alias("o").join(nothing.alias("t"), same, "full_outer")
    found = F.col("o.grouping_id").isNotNull()
    return both.select(*[F.when(found, F.col(f"o.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in out.columns])


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[str],
             score: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Two-way table: one row per `row` value, one column per listed
    `column` value.  Without `score` cells are counts (0 when empty);
    with it, the mean score (NULL when empty).  With the values listed up
    front this is a pivot computed as one conditional aggregation: a single
    shuffle, and no pass to discover the values."""
    names = list(names or values)
    cells = []
    for v, n in zip(values, names):
        hit = F.col(column) == v
        if score is None:
            cells.append(F.count(F.when(hit, True)).alias(n))
        else:
            cells.append(F.avg(F.when(hit, F.col(score))).alias(n))
    return df.groupBy(row).agg(*cells)


def group_gap(df: DataFrame, attribute: str, a: str, b: str,
              subjects: Sequence[str] = SUBJECTS, by: Sequence[str] = ()) -> DataFrame:
    """Per group and subject: size and mean of cohorts `a` and `b` of
    `attribute` and mean_a - mean_b.  One aggregation computes both
    cohorts.  Without groups every subject has its row, even if there are no
    sittings."""
    long = scores_long(df.select(*by, attribute, *[score_column(s) for s in subjects]),
                       [*by, attribute], subjects)
    in_a = F.col(attribute) == a
    in_b = F.col(attribute) == b
    agg = long.groupBy(*by, "subject").agg(
        F.count(F.when(in_a, F.col("score"))).alias("n_a"),
        F.avg(F.when(in_a, F.col("score"))).alias("mean_a"),
        F.count(F.when(in_b, F.col("score"))).alias("n_b"),
        F.avg(F.when(in_b, F.col("score"))).alias("mean_b"))
    if not by:
        agg = _every_subject(agg, subjects).fillna(0, ["n_a", "n_b"])
    return agg.withColumn("gap", F.col("mean_a") - F.col("mean_b"))


def subject_correlation(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
                        by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation per group and pair of subjects, over sittings
    with both scores; NULL below two pairs or without variance.

    Sums of x, y, x^2, y^2 and xy are exact integers, so the coefficient is
    formed from exact centred moments."""
    pairs = [(subjects[i], subjects[j]) for i in range(len(subjects))
             for j in range(i + 1, len(subjects))]
    stack = []
    for a, b in pairs:
        x, y = F.col(score_column(a)), F.col(score_column(b))
        both = x.isNotNull() & y.isNotNull()
        stack.append(F.struct(F.lit(a).alias("subject_a"), F.lit(b).alias("subject_b"),
                              F.when(both, x).alias("x"), F.when(both, y).alias("y")))
    long = df.select(*by, F.explode(F.array(*stack)).alias("_p")).select(*by, "_p.*")
    d = lambda c: c.cast("decimal(38,0)")
    agg = long.groupBy(*by, "subject_a", "subject_b").agg(
        F.count("x").alias("n_pairs"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x").cast("bigint") * F.col("x")).alias("sxx"),
        F.sum(F.col("y").cast("bigint") * F.col("y")).alias("syy"),
        F.sum(F.col("x").cast("bigint") * F.col("y")).alias("sxy"))
    n = d(F.col("n_pairs"))
    cxy = n * d(F.col("sxy")) - d(F.col("sx")) * d(F.col("sy"))
    cxx = n * d(F.col("sxx")) - d(F.col("sx")) * d(F.col("sx"))
    cyy = n * d(F.col("syy")) - d(F.col("sy")) * d(F.col("sy"))
    corr = F.when((F.col("n_pairs") >= 2) & (cxx > 0) & (cyy > 0),
                  cxy.cast("double") / F.sqrt(cxx.cast("double") * cyy.cast("double")))
    return agg.select(*by, "subject_a", "subject_b", "n_pairs", corr.alias("correlation"))
