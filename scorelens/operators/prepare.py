"""Row-level preparation: de-duplication, label cleaning, score validation and
per-sitting derivations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.labels import LABELS, clean_label
from scorelens.functions.scores import (
    PASS_MARK, SUBJECTS, parse_score, score_column, score_issue,
)

# Rows that a single task compares for copies, about.
COMPARED_ROWS = 1_000_000


def drop_copies(df: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows of `df`, in which copies agree in `keys`.

    Few rows have copies, so a task that compares rows holds nearly all that it
    gets.  They are therefore counted, dealt by `keys` into parts of about
    COMPARED_ROWS, and compared only there.  The result stays partitioned by
    `keys`, which spares later joins and groups a shuffle."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Never one part, which would leave all later steps to a single task.
    parts = max(rows // COMPARED_ROWS + 1, min(cores, rows // 10_000), 2)
    return df.repartition(parts, *keys).distinct()


def one_per_sitting(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies.

    Copies of a sitting are identical rows, so a distinct over the columns
    the caller kept is one row per sitting.  Callers project first, so only the
    needed columns are shuffled."""
    return drop_copies(df, "sitting_id")


def normalize_labels(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Replace each label column by its cleaned form (see clean_label)."""
    return df.withColumns({c: clean_label(c) for c in columns})


def _scores(subjects: Sequence[str]) -> list[Column]:
    return [F.col(score_column(s)) for s in subjects]


def composite_score(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
                    weights: Sequence[float] | None = None) -> DataFrame:
    """Add `total` (sum, NULL if any score is NULL), weighted `average`
    (equal weights by default; NULL if any score is NULL), and `best` and
    `worst` of the scores that are present."""
    scores = _scores(subjects)
    total = scores[0].cast("bigint")
    for s in scores[1:]:
        total = total + s
    if weights is None:
        average = total.cast("double") / float(len(scores))
    else:
        if len(weights) != len(scores):
            raise ValueError("one weight per subject")
        norm = float(sum(weights))
        average = sum((s.cast("double") * float(w) for s, w in zip(scores, weights)),
                      F.lit(0.0)) / norm
    return df.withColumns({
        "total": total,
        "average": average,
        "best": F.greatest(*scores),
        "worst": F.least(*scores),
    })


def pass_flags(subjects: Sequence[str] = SUBJECTS,
               pass_mark: int = PASS_MARK) -> dict[str, Column]:
    """Per-subject pass flags (NULL when not sat) and `passed_all`: false if
    any subject failed, else NULL if any is missing, else true.  Three-valued
    AND gives exactly that rule."""
    flags = {f"{s}_pass": F.col(score_column(s)) >= pass_mark for s in subjects}
    passed_all = None
    for flag in flags.values():
        passed_all = flag if passed_all is None else passed_all & flag
    return {**flags, "passed_all": passed_all}


def pass_fail(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
              pass_mark: int = PASS_MARK) -> DataFrame:
    return df.withColumns(pass_flags(subjects, pass_mark))


def sitting_fails(subjects: Sequence[str] = SUBJECTS,
                  pass_mark: int = PASS_MARK) -> Column:
    """True when any present score is below the pass mark (missing scores
    are ignored); false otherwise, never NULL."""
    below = [F.coalesce(F.col(score_column(s)) < pass_mark, F.lit(False))
             for s in subjects]
    out = below[0]
    for b in below[1:]:
        out = out | b
    return out


def scores_long(df: DataFrame, ids: Sequence[str],
                subjects: Sequence[str] = SUBJECTS) -> DataFrame:
    """One (subject, score) row per input row and subject; NULL scores keep
    their row.  The score columns are renamed to their subjects first, so
    the reshape is a single Expand inside the scan's codegen stage with the
    subject names as constants."""
    renamed = df.select(*ids, *[F.col(score_column(s)).alias(s) for s in subjects])
    return renamed.unpivot(list(ids), list(subjects), "subject", "score")


def validate_scores(df: DataFrame, subjects: Sequence[str] = SUBJECTS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw score text columns into INT 0..100 and add `issues`, the
    comma-joined `subject:kind` problems in subject order ('' when none).
    Invalid scores become NULL; no row is dropped."""
    values, issues = {}, []
    for s in subjects:
        value, issue = parse_score(score_column(s))
        values[score_column(s)] = value
        issues.append(score_issue(s, issue))
    return df.select(*keep, *[v.alias(k) for k, v in values.items()],
                     F.concat_ws(",", *issues).alias("issues"))


def select_students(df: DataFrame, columns: Sequence[str], where: Column | str | None = None
                    ) -> DataFrame:
    """Project `columns` of the rows matching `where` (a Column or a SQL
    predicate: comparisons, AND/OR/NOT, BETWEEN, IN, LIKE, IS NULL).  A row
    whose predicate is NULL is not kept.  Filters on stored columns reach
    the Parquet scan."""
    out = df.where(F.expr(where) if isinstance(where, str) else where) if where is not None else df
    return out.select(*columns)


def distinct_values(df: DataFrame, columns: Sequence[str], count: str | None = None
                    ) -> DataFrame:
    """The combinations of `columns` that occur (NULL is a value), with
    their number of rows in `count` when a name is given."""
    if count is None:
        return df.select(*columns).distinct()
    return df.groupBy(*columns).agg(F.count("*").alias(count))
