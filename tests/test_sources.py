import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.kernels import resize_udf
from squall.plans import catalog as C
from squall.schemas import ENRICHED
from squall.sources import catalog_files as cf
from squall.sources import samples


def test_load_table_modes_and_failfast(spark, small, tmp_path):
    shards = str(tmp_path / "shards")
    cf.write_delimited(C.enriched_rows(spark, small), shards)
    table = str(tmp_path / "table")
    _, n = cf.load_table(spark, shards, ENRICHED, table, mode="overwrite")
    _, again = cf.load_table(spark, shards, ENRICHED, table, mode="overwrite")
    assert again == n
    _, doubled = cf.load_table(spark, shards, ENRICHED, table, mode="append")
    assert doubled == 2 * n
    bad = tmp_path / "bad"
    bad.mkdir()
    # A deliberately malformed line, made up for the test: too few fields and a non-numeric index.
    (bad / "part-0.csv").write_text("S1^vil/x.h5^not-a-number\n")
    with pytest.raises(Exception):
        cf.load_table(spark, str(bad), ENRICHED, table, mode="overwrite")
    assert spark.read.parquet(table).count() == 2 * n


def test_list_files_reads_only_metadata(spark, tmp_path):
    root = tmp_path / "store"
    (root / "vil" / "2019").mkdir(parents=True)
    (root / "vil" / "2019" / "a.h5").write_bytes(b"x" * 10)
    (root / "vil" / "2019" / "b.H5").write_bytes(b"x")
    (root / "vil" / "2019" / "c.h5.part").write_bytes(b"x")
    (root / "vil" / "2019" / "empty.h5").write_bytes(b"")
    got = {r.path: r.size_bytes for r in cf.list_files(spark, str(root), ".h5").collect()}
    assert got.get("vil/2019/a.h5") == 10
    assert "vil/2019/b.H5" not in got and "vil/2019/c.h5.part" not in got


def test_catalog_csv_round_trip(spark, small, tmp_path):
    rows = C.cleaned_catalog(spark, small)
    for header in (True, False):
        out = str(tmp_path / f"cat-{header}")
        cf.write_catalog(rows, out, header=header)
        back = cf.read_catalog(spark, out, header=header)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_delimited_text_keeps_every_string(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "\n", "", None, '"', '""', "\t", "^", " x ", "\\", "a\"^\nb"]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, s string, u string")
    cf.write_delimited(df, str(tmp_path / "d"))
    assert sorted(map(tuple, cf.read_delimited(spark, str(tmp_path / "d"), df.schema).collect())) == rows


def test_staged_runs_keep_their_id_as_text(spark, tmp_path):
    out = samples.stage_result(spark.range(2), str(tmp_path / "s"), "001")
    assert {r.run_id for r in out.collect()} == {"001"}
    assert samples.append_chunks(lambda c: spark.range(0).withColumn("k", F.lit("a")), str(tmp_path / "c"), 2, ["k"]).count() == 0


def test_chunks_resume_and_follow_their_input(spark, tmp_path):
    source, target, made = str(tmp_path / "in"), str(tmp_path / "out"), []

    def chunk(c):
        made.append(c)
        return spark.read.schema("id long, k string").parquet(source).where(F.col("id") % 3 == c)

    spark.range(30).withColumn("k", F.when(F.col("id") < 9, "a").otherwise("b")).write.parquet(source)
    first = samples.append_chunks(chunk, target, 3, ["k"])
    assert sorted(r.id for r in first.collect()) == list(range(30))
    assert samples.chunk_count(chunk(0)) == 1 < samples.chunk_count(chunk(0), 1000)
    os.remove(glob.glob(f"{target}/build=*/_chunks/1.done")[0])  # as if the job had stopped before its second piece
    made.clear()
    assert samples.append_chunks(chunk, target, 3, ["k"]).count() == 30 and made == [0, 1]
    spark.range(100, 110).withColumn("k", F.lit("b")).write.mode("overwrite").parquet(source)
    assert sorted(r.id for r in samples.append_chunks(chunk, target, 3, ["k"]).collect()) == list(range(100, 110))


def test_frames_of_mixed_sizes_are_resized(spark):
    frames = spark.createDataFrame([(8, 8, [3.0] * 64), (2, 4, [5.0] * 8)], "h int, w int, pixels array<double>")
    assert [set(r[0]) for r in frames.select(resize_udf(16)("pixels", "h", "w")).collect()] == [{3.0}, {5.0}]


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Deliberately damaged lines, made up for the test: a missing field, a spare field and a word for a number.
    (tmp_path / "in.csv").write_text('1,a\n2\n3,c,d\nfour,e\n5,"x,\ny"\n6,""\n7,\n')
    rows, rejected = cf.read_whole_lines(spark, str(tmp_path / "in.csv"), T.StructType.fromDDL("i int, s string"), str(tmp_path / "bad"))
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (5, "x,\ny"), (6, ""), (7, None)]
    assert sorted(r.line.strip() for r in rejected.collect()) == ["2", "3,c,d", "four,e"]
    assert rows.count() == 4
