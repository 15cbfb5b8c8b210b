import os

import pytest
from pyspark.sql import functions as F

from scorelens.functions.scores import parse_score
from scorelens.plans import uploads as p
from scorelens.sources.sinks import current_version, write_new_version
from scorelens.sources.tables import SCHEMAS, SchemaMismatch, load_table, read_table
from scorelens.operators.uploads import MERGED_COLUMNS


def test_parse_score_rules(spark):
    # Made-up score texts covering each rule.
    texts = [("72", 72, None), (" 072 ", 72, None), ("+80", 80, None), ("-0", 0, None),
             ("0", 0, None), ("100", 100, None), ("101", None, "out_of_range"),
             ("-1", None, "out_of_range"), ("0000000000000000000000072", 72, None),
             ("99999999999999999999999", None, "out_of_range"), ("72.0", None, "unparseable"),
             ("7 2", None, "unparseable"), ("1e2", None, "unparseable"),
             ("８５", None, "unparseable"), ("absent", None, "unparseable"),
             ("", None, "missing"), ("   ", None, "missing"), (None, None, "missing"),
             ("\t55\n", 55, None)]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    value, issue = parse_score("t")
    got = [(r.v, r.i) for r in df.select(value.alias("v"), issue.alias("i")).collect()]
    assert got == [(v, i) for _, v, i in texts]


def test_declared_schema_is_enforced(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/score_uploads.parquet")
    bad_type = f"{scratch_dir}/bad_type"
    raw.withColumn("line_no", F.col("line_no").cast("string")).write.parquet(bad_type)
    missing = f"{scratch_dir}/missing"
    raw.drop("comment").write.parquet(missing)
    extra = f"{scratch_dir}/extra"
    raw.withColumn("note", F.lit("x")).write.parquet(extra)
    for path in (bad_type, missing, extra):
        with pytest.raises(SchemaMismatch):
            load_table(spark, path, "parquet", SCHEMAS["score_uploads"])
    reordered = f"{scratch_dir}/reordered"
    raw.select(*reversed(raw.columns)).write.parquet(reordered)
    ok = load_table(spark, reordered, "parquet", SCHEMAS["score_uploads"])
    assert ok.columns == SCHEMAS["score_uploads"].fieldNames()
    assert ok.count() == raw.count()


def test_csv_binds_by_name(spark, scratch_dir):
    from pyspark.sql import types as T
    # A made-up score file whose headers need renaming; line b is unparseable.
    path = os.path.join(scratch_dir, "scores.csv")
    with open(path, "w") as f:
        f.write('"group/label","math score","reading score"\n"a","72","10"\n"b","abc","20"\n')
    schema = T.StructType([T.StructField("label", T.StringType()),
                           T.StructField("math_score", T.StringType()),
                           T.StructField("reading_score", T.StringType())])
    rename = {"group/label": "label", "math score": "math_score", "reading score": "reading_score"}
    df = load_table(spark, path, "csv", schema, rename)
    assert df.columns == ["label", "math_score", "reading_score"]
    assert [tuple(r) for r in df.collect()] == [("a", "72", "10"), ("b", "abc", "20")]
    swapped = T.StructType([schema.fields[0], schema.fields[2], schema.fields[1]])
    with pytest.raises(Exception):
        load_table(spark, path, "csv", swapped, rename).collect()


def test_ingest_job_writes_typed_and_rejects(spark, odd, scratch_dir):
    typed = p.ingest_uploads(spark, f"{odd}/score_uploads.parquet",
                             f"{scratch_dir}/typed", f"{scratch_dir}/rejects")
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert typed.count() == p.ingest_score_uploads(spark, odd).count()
    assert rejects.count() == typed.where(F.col("sitting_id").isNull()).count() > 0
    assert rejects.where(~F.col("issues").contains("sitting_id:missing")).count() == 0


def test_upsert_job_is_idempotent(spark, odd, scratch_dir):
    root = f"{scratch_dir}/exam"
    stored = read_table(spark, odd, "exam_scores").distinct()
    write_new_version(stored, root)
    uploads = read_table(spark, odd, "score_uploads")
    first = p.upsert_into_table(spark, root, uploads)
    second = p.upsert_into_table(spark, root, uploads)
    assert current_version(spark, root) == second
    a = spark.read.parquet(first).select(*MERGED_COLUMNS)
    b = spark.read.parquet(second).select(*MERGED_COLUMNS)
    assert a.count() == b.count() == p.upsert_score_uploads(spark, odd).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    want = p.upsert_score_uploads(spark, odd).select(*MERGED_COLUMNS)
    assert a.exceptAll(want).count() == 0


def test_upload_files_merge_alike_in_any_order(spark, scratch_dir):
    import datetime
    from itertools import permutations

    t = datetime.datetime

    # Made-up sittings and upload files: sitting 1 is corrected by all three,
    # the last without a math score; sitting 9 is known from two files only.
    def loaded(sitting):
        return (sitting, 7, "SC1", "2024-T1", t(2024, 1, 5), "female", None, None, None, "none",
                70, 60, 50, t(2024, 1, 6))

    def line(month, sitting, math, reading):
        return (f"up-{month}", 2, t(2024, month, 1), sitting, "7", "SC1", "2024-01-05", None, None,
                None, None, None, math, reading, None, None)

    stored = spark.createDataFrame([loaded(1), loaded(1), loaded(2)], SCHEMAS["exam_scores"])
    files = [[line(2, 1, "51", "41"), line(2, 9, "30", "31")],
             [line(3, 1, "90", None), line(3, 9, None, "33")],
             [line(4, 1, None, "80")]]
    files = [spark.createDataFrame(f, SCHEMAS["score_uploads"]) for f in files]
    for i, order in enumerate([*permutations(files), [files[0].union(files[1]).union(files[2])]]):
        root = f"{scratch_dir}/exam-{i}"
        write_new_version(stored, root)
        for f in order:
            path = p.upsert_into_table(spark, root, f)
        got = {r.sitting_id: (r.math_score, r.reading_score, r.writing_score, r.updated_at.month)
               for r in spark.read.parquet(path).collect()}
        assert got == {1: (70, 80, 50, 4), 2: (70, 60, 50, 1), 9: (None, 33, None, 3)}
        assert spark.read.parquet(path).count() == 3


def test_partitioned_write_refuses_existing_target(spark, sf001, scratch_dir):
    df = read_table(spark, sf001, "exam_scores").distinct()
    target = f"{scratch_dir}/by_term"
    back = p.write_and_read_partitioned(spark, df, target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    terms = {n for n in os.listdir(target) if n.startswith("term=")}
    assert len(terms) == df.select("term").distinct().count()
    with pytest.raises(Exception):
        p.write_and_read_partitioned(spark, df, target)
