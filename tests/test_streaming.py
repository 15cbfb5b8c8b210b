import os

import pyarrow.parquet as pq
import pytest

from scorelens.operators.prepare import one_per_sitting
from scorelens.operators.uploads import MERGED_COLUMNS
from scorelens.plans import summaries, uploads
from scorelens.plans.common import exam_table
from scorelens.streaming import jobs
from tests.oracle import assert_same


def _split(src: str, dest_dir: str, parts: int) -> list[str]:
    """Copy a table into `parts` files in stored order; return their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest_dir)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(source_folder: str, staging: str, name: str, parts: int) -> str:
    """Split the table into `parts` files under `staging`, to be moved into
    the streamed folder one phase at a time."""
    return _split(f"{source_folder}/{name}.parquet", os.path.join(staging, name), parts)


def _publish(paths: list[str], folder: str, name: str) -> None:
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(target, os.path.basename(p)))


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last batch finished, so a restart runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_in_phases(spark, start_job, src_folder, scratch, name):
    staged = _stage(src_folder, f"{scratch}/staged", name, 6)
    live = f"{scratch}/live"
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(staged[:3], live, name)
    start_job(spark, live, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    # A stop just before the last batch committed: on restart it is re-run.
    _drop_last_commit(ckpt)
    _publish(staged[3:], live, name)
    start_job(spark, live, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    return sink


def test_ingest_stream_resumes_without_loss_or_double_application(spark, odd, scratch_dir):
    sink = _run_in_phases(spark, jobs.ingest_stream, odd, scratch_dir, "score_uploads")
    stored = one_per_sitting(exam_table(spark, odd))
    got = jobs.merged_scores(spark, stored, sink)
    want = uploads.upsert_score_uploads(spark, odd).select(*MERGED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    published = spark.read.parquet(jobs.publish_merged(spark, stored, sink, f"{scratch_dir}/t"))
    assert published.select(*MERGED_COLUMNS).exceptAll(want).count() == 0


def test_term_pass_rate_resume(spark, odd, scratch_dir):
    sink = _run_in_phases(spark, jobs.term_pass_rate_stream, odd, scratch_dir, "exam_scores")
    assert_same(jobs.term_pass_rate(spark, sink), odd, summaries.PASS_RATE_SQL)


def test_late_uploads_drop_only_lines_behind_the_watermark(spark, odd, scratch_dir):
    sink = _run_in_phases(spark, jobs.late_uploads_stream, odd, scratch_dir, "score_uploads")
    windows = jobs.late_upload_windows(spark, sink).collect()
    assert windows
    total = sum(r.n_lines for r in windows)
    distinct_lines = spark.read.parquet(f"{odd}/score_uploads.parquet").select(
        "upload_id", "line_no").distinct().count()
    assert 0 < total <= distinct_lines
    for r in windows:
        assert (r.window_end - r.window_start).total_seconds() == 3600


def test_single_batch_windows_match_a_brute_force_count(spark, sf01, scratch_dir):
    import datetime

    jobs.late_uploads_stream(spark, sf01, f"{scratch_dir}/w", f"{scratch_dir}/wk",
                             lateness="1 day").awaitTermination()
    got = {r.window_start: r.n_lines for r in jobs.late_upload_windows(
        spark, f"{scratch_dir}/w").collect()}
    lines = pq.read_table(f"{sf01}/score_uploads.parquet",
                          columns=["upload_id", "line_no", "received_at"]).to_pandas()
    lines = lines.drop_duplicates(["upload_id", "line_no"])
    # One batch: nothing is late yet, so every line counts.
    want = lines.received_at.dt.floor("h").value_counts()
    assert got and {k.to_pydatetime(): int(v) for k, v in want.items()} == got


def test_lines_behind_the_watermark_are_dropped(spark, scratch_dir):
    import datetime

    from scorelens.sources.tables import SCHEMAS

    # Made-up upload lines in three files landing one after another; the last
    # holds four lines stamped nine days before the others (too late) and one
    # line two days after them.
    def line(upload, n, ts):
        return (upload, n, ts, 1000 + n, "1", "SC1", "2024-01-01", None, None, None, None,
                None, "50", "50", "50", None)
    t = datetime.datetime
    files = [
        [line("a", i, t(2024, 1, 10, 5, 10)) for i in range(3)]
        + [line("a", 10 + i, t(2024, 1, 10, 6, 30)) for i in range(2)]
        + [line("a", 0, t(2024, 1, 10, 5, 10))],
        [line("c", 0, t(2024, 1, 10, 7, 15))],
        [line("b", i, t(2024, 1, 1, 8, 0)) for i in range(4)]
        + [line("b", 10, t(2024, 1, 12, 9, 0))],
    ]
    folder = f"{scratch_dir}/src"
    target = f"{folder}/score_uploads.parquet"
    os.makedirs(target)
    for i, rows in enumerate(files):
        part = f"{scratch_dir}/part{i}"
        spark.createDataFrame(rows, SCHEMAS["score_uploads"]).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        dest = f"{target}/part-{i}.parquet"
        os.link(f"{part}/{name}", dest)
        os.utime(dest, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    jobs.late_uploads_stream(spark, folder, f"{scratch_dir}/w", f"{scratch_dir}/wk",
                             lateness="1 day", max_files_per_trigger=1).awaitTermination()
    got = {r.window_start: r.n_lines for r in jobs.late_upload_windows(
        spark, f"{scratch_dir}/w").collect()}
    # The repeated line of file a counts once; file b's old lines are dropped,
    # and its newest line counts though its window is still open.
    assert got == {t(2024, 1, 10, 5, 0): 3, t(2024, 1, 10, 6, 0): 2, t(2024, 1, 10, 7, 0): 1,
                   t(2024, 1, 12, 9, 0): 1}


def test_stream_source_is_checked_against_the_declared_schema(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    from scorelens.sources.tables import SchemaMismatch

    bad = f"{scratch_dir}/src/score_uploads.parquet"
    spark.read.parquet(f"{sf001}/score_uploads.parquet").withColumn(
        "line_no", F.col("line_no").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        jobs.upload_counts_stream(spark, f"{scratch_dir}/src", f"{scratch_dir}/o",
                                  f"{scratch_dir}/c")
