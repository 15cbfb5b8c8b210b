import datetime
import os
from itertools import permutations

from pyspark.sql import functions as F

from scorelens.plans import results as r
from scorelens.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same


def test_results_equal_a_computation_from_scratch(spark, sf01, odd):
    for folder in (sf01, odd):
        assert assert_same(r.refresh_school_results(spark, folder), folder, r.REFRESH_SCHOOL_RESULTS_SQL) > 0


def _rows(spark, root):
    return sorted(map(tuple, r.read_school_results(spark, root).collect()), key=str)


def test_files_apply_in_any_order_and_again(spark, scratch_dir):
    t = datetime.datetime

    # Made-up sittings and files: sitting 9 is known from files only and moves
    # to another school and year; file 4 corrects sitting 1 only.
    def loaded(sitting, school):
        return (sitting, 7, school, "2024-T1", t(2024, 1, 5), None, None, None, None, None, 70, 60, 50, t(2024, 1, 6))

    def line(month, sitting, school, day, math):
        return (f"up-{month}", 1, t(2024, month, 1), sitting, "7", school, day, *[None] * 5, math, "60", "60", None)

    stored = spark.createDataFrame([loaded(1, "A"), loaded(1, "A"), loaded(2, "B")], SCHEMAS["exam_scores"])
    none = spark.createDataFrame([], SCHEMAS["score_uploads"])
    files = [spark.createDataFrame([f], SCHEMAS["score_uploads"]) for f in [
        line(2, 9, "C", "2023-05-01", "90"), line(3, 9, "A", None, "absent"), line(4, 1, "A", "2024-01-05", "90")]]
    want = [("A", 2024, 1, 1, 70.0, 1, 1.0), ("A", None, 1, 0, None, 0, None), ("B", 2024, 1, 1, 60.0, 0, 0.0)]
    for i, order in enumerate(permutations(files)):
        root = f"{scratch_dir}/{i}"
        r.start_school_results(stored, none, root)
        for f in order:
            r.apply_to_school_results(f, root)
        assert _rows(spark, root) == want
    steps = sorted(os.listdir(root))
    assert [r.apply_to_school_results(f, root) for f in files] == [0, 0, 0]
    assert sorted(os.listdir(root)) == steps
    r.compact_school_results(spark, root, f"{scratch_dir}/compact")
    assert _rows(spark, f"{scratch_dir}/compact") == want
    assert r.apply_to_school_results(files[0], f"{scratch_dir}/compact") == 0


def test_a_file_adds_only_what_it_touches_and_a_lost_step_is_redone(spark, sf001, scratch_dir):
    uploads = read_table(spark, sf001, "score_uploads")
    stored = read_table(spark, sf001, "exam_scores")
    root = f"{scratch_dir}/results"
    r.start_school_results(stored, uploads.limit(0), root)
    one = uploads.where(F.col("sitting_id").isNotNull()).orderBy("upload_id", "line_no").limit(1)
    # A step without its marker stands for a job that was stopped while writing.
    spark.read.parquet(f"{root}/v=000001/sittings").limit(5).write.parquet(f"{root}/v=000002/sittings")
    assert r.apply_to_school_results(one, root) == 1
    assert spark.read.parquet(f"{root}/v=000003/sittings").count() == 1
    assert spark.read.parquet(f"{root}/v=000003/results").count() == 1


def test_results_follow_arriving_files_across_a_restart(spark, sf001, scratch_dir):
    uploads = read_table(spark, sf001, "score_uploads")
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/results"
    r.start_school_results(read_table(spark, sf001, "exam_scores"), uploads.limit(0), root)
    part = F.pmod(F.hash("upload_id"), F.lit(2))
    for half in (1, 0):
        uploads.where(part == half).coalesce(1).write.mode("append").parquet(f"{folder}/score_uploads.parquet")
        r.follow_uploads(spark, folder, root, f"{scratch_dir}/progress").awaitTermination()
    assert len(os.listdir(root)) == 3
    assert assert_same(r.read_school_results(spark, root), sf001, r.REFRESH_SCHOOL_RESULTS_SQL) > 0
