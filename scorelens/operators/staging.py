"""Materializing small derived tables and choosing how to join them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.session import work_dir

# Largest derived table that is shipped whole to every task.  Group
# statistics, score frequency tables and reference lists sit far below it;
# anything larger is joined with a shuffle instead.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None,
                       materialize: bool = True) -> DataFrame:
    """Return `df` ready to join: broadcast when its rows take at most
    `max_bytes` as JSON text, else left for a shuffle (sort-merge) join.

    A derived table (`materialize`) is first checkpointed to the shared
    checkpoint folder, which both measures it exactly and cuts its lineage,
    so the measurement and the later join do not recompute it; the checkpoint
    survives executor loss.  A reference list read from files is simply
    measured: re-reading it for the join is cheaper than copying it."""
    staged = df
    if materialize:
        work_dir(df.sparkSession)
        staged = df.checkpoint(eager=True)
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in staged.columns]))
    size = staged.select(F.sum(F.octet_length(text) + 16)).first()[0] or 0
    return F.broadcast(staged) if size <= (BROADCAST_MAX_BYTES if max_bytes is None else max_bytes) else staged


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and cut its lineage,
    for a derived table that an iterative algorithm reads many times."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
