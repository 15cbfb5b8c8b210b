import glob

import pytest
from pyspark.sql import functions as F

from scorelens.operators.json_lines import read_json_lines
from scorelens.sources.sheets import DamagedSheet, read_sheets, stream_sheets, streamed_sheets, write_sheets
from scorelens.sources.tables import read_table



def month():
    return F.date_format("received_at", "yyyy-MM")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_round_trip_as_batch_and_stream(spark, odd, scratch_dir):
    # Line breaks, quotes and separators are added to the texts for the test.
    lines = read_table(spark, odd, "score_uploads").distinct().withColumn(
        "comment", F.when(F.col("line_no") % 3 == 0, F.lit('a\r\nb\t"c"\\,;\u2028é🙂 ')).otherwise(F.col("comment")))
    early = lines.where("received_at < '2024-06-01'").withColumn("school_code", F.lit(""))
    later = lines.where("received_at >= '2024-06-01'")
    path, sink, checkpoint = (f"{scratch_dir}/{x}" for x in ("sheets", "out", "checkpoint"))
    write_sheets(early, f"{path}/1", month())
    assert same(read_sheets(spark, path), early)
    files = glob.glob(f"{path}/1/sheet=*/*.txt")
    assert len(files) == early.select(month()).distinct().count()
    stream_sheets(spark, path, sink, checkpoint, max_files_per_trigger=3).awaitTermination()
    assert same(streamed_sheets(spark, sink), early)
    write_sheets(later, f"{path}/2", month())
    stream_sheets(spark, path, sink, checkpoint).awaitTermination()
    assert same(streamed_sheets(spark, sink), early.unionByName(later))
    assert same(read_sheets(spark, path), early.unionByName(later))


@pytest.mark.parametrize("damage", [lambda t: t[:-1], lambda t: t[1:], lambda t: t[:-2] + t[-1:],
                                    lambda t: [t[0][:40], *t[1:]], lambda t: [], lambda t: t + t[:1]])
def test_damaged_sheets_are_refused(spark, sf001, scratch_dir, damage):
    path = f"{scratch_dir}/sheets"
    write_sheets(read_table(spark, sf001, "score_uploads").distinct(), path, month())
    victim = sorted(glob.glob(f"{path}/sheet=*/*.txt"))[3]
    kept = damage(open(victim, encoding="utf-8").read().splitlines())
    # A copy of the sheet, damaged for the test.
    with open(f"{path}/copied.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(kept) + "\n")
    with pytest.raises(DamagedSheet, match="copied.txt"):
        read_sheets(spark, path)
    with pytest.raises(Exception, match="copied.txt"):
        stream_sheets(spark, path, f"{scratch_dir}/out", f"{scratch_dir}/c").awaitTermination()
    assert not glob.glob(f"{scratch_dir}/out/*.parquet")


def test_json_fields_that_differ(spark):
    rows = ['{"sitting_id": 5, "math_score": 101, "gender": " F", "zeta": "", "a new one": [1, {"b": null}]}',
            '{"math_score": "72", "reading_score": true, "writing_score": null, "sitting_id": {"x": 1}}',
            '{"math_score": 99999999999, "reading_score": 72.5}', "{}"]
    df = spark.createDataFrame(list(enumerate(rows)), "line_no int, body string")
    got = [tuple(r) for r in read_json_lines(df, "body").orderBy("line_no").collect()]
    assert got[0][:6] == (0, 5, 101, None, None, "")
    assert [tuple(e) for e in got[0][6]] == [("a new one", '[1,{"b":null}]'), ("gender", " F"), ("zeta", "")]
    assert got[1] == (1, None, None, None, None, "sitting_id,math_score,reading_score", [])
    assert got[2][2] is None and "math_score" in got[2][5]
    assert got[3] == (3, None, None, None, None, "", [])
    with pytest.raises(Exception):
        read_json_lines(df.selectExpr("'no json' body"), "body").collect()
