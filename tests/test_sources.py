"""Readers and writers: round trips through fresh folders."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from coverwise.sources import sinks, tables

SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("start", T.DateType()),
])
NL = "\n"
# Names, EINs and profiles below are made up for the tests.


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(NL.join(lines) + NL)


def test_typed_csv_binds_by_trimmed_name(spark, tmp_dir):
    path = os.path.join(tmp_dir, "e.csv")
    write_text(path, [" full_name , person_id ,start,extra", " Ann ,1,2022-01-05,x"])
    row = tables.read_csv_typed(spark, path, SCHEMA).first()
    assert (row["person_id"], row["full_name"], row["start"], row["extra"]) == (
        1, " Ann ", dt.date(2022, 1, 5), "x")


def test_strict_csv_fails_on_a_bad_date(spark, tmp_dir):
    path = os.path.join(tmp_dir, "e.csv")
    write_text(path, ["person_id,full_name,start", "1,Ann,2022-13-45"])
    with pytest.raises(Exception):
        tables.read_csv_typed(spark, path, SCHEMA).collect()
    assert tables.read_csv_typed(spark, path, SCHEMA, strict=False).first()["start"] is None


def test_ordered_csv_numbers_rows_in_file_order(spark, tmp_dir):
    header = "person_id,full_name,start"
    body = [f"{i},n{i},{'NA' if i % 7 == 0 else '2022-01-01'}" for i in range(1, 2001)]
    write_text(os.path.join(tmp_dir, "a.csv"), [header] + body[:1000])
    write_text(os.path.join(tmp_dir, "b.csv"), [header] + body[1000:])
    schema = T.StructType(SCHEMA.fields + [T.StructField("line_no", T.LongType())])
    rows = sorted((r["line_no"], r["person_id"], r["start"])
                  for r in tables.read_csv_ordered(spark, tmp_dir, schema).collect())
    assert [r[0] for r in rows] == list(range(1, 2001))
    assert [r[1] for r in rows] == list(range(1, 2001))
    assert all((r[2] is None) == (r[1] % 7 == 0) for r in rows)


def test_inferred_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "c.csv")
    write_text(path, ["claim_id,amount", "1,2.5"])
    assert dict(tables.read_csv_inferred(spark, path).dtypes) == {"claim_id": "int", "amount": "double"}


def test_json_lookup_and_record(spark, tmp_dir):
    lk = os.path.join(tmp_dir, "lookup.json")
    write_text(lk, [json.dumps({"oakmill.example": "71-4028813", "tidewell.example": "38-9005216"})])
    got = {r["domain"]: r["company_ein"] for r in tables.read_json_lookup(spark, lk).collect()}
    assert got == {"oakmill.example": "71-4028813", "tidewell.example": "38-9005216"}
    rec = os.path.join(tmp_dir, "profile.json")
    write_text(rec, [json.dumps({"endpoint": "/p", "sample_response": {
        "industry": "Forestry", "revenue": "42M", "headcount": "187"}}, indent=2)])
    row = tables.read_json_record(spark, rec).first()
    assert (row["industry"], row["revenue"], row["headcount"]) == ("Forestry", "42M", "187")


def test_csv_sink_keeps_spaces_and_order(spark, tmp_dir):
    df = spark.createDataFrame([("b", 2), (" a ", 1), (None, 3)], "k string, v int")
    out = os.path.join(tmp_dir, "out")
    sinks.write_csv(df, out, sinks.nulls_last("k"), single_file=True)
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(out).collect())
    assert [r["k"] for r in back] == [" a ", "b", None]


def test_partitioned_parquet_replaces_only_written_partitions(spark, tmp_dir):
    out = os.path.join(tmp_dir, "p")
    sinks.write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "v int, part string"), out,
                        partition_by=["part"])
    sinks.write_parquet(spark.createDataFrame([(3, "a")], "v int, part string"), out,
                        partition_by=["part"])
    got = sorted((r["part"], r["v"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", 3), ("b", 2)]


def test_gap_report_from_csv_export(spark, tmp_dir, small_root):
    from coverwise.plans import reports
    plans = reports.load(spark, small_root, "plans")
    out = os.path.join(tmp_dir, "plans_csv")
    sinks.write_csv(plans, out)
    from_csv = reports.coverage_gaps_from_csv(spark, out)
    from_parquet = reports.coverage_gaps(spark, small_root)
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_gap_report_fails_on_a_bad_date(spark, tmp_dir):
    from coverwise.plans import reports
    path = os.path.join(tmp_dir, "plans.csv")
    write_text(path, ["company_ein,plan_type,carrier_name,start_date,end_date",
                      "1,Medical,A,2022-01-01,2022-01-31", "1,Medical,B,2022-02-30,2022-03-31"])
    with pytest.raises(Exception):
        reports.coverage_gaps_from_csv(spark, path).collect()


def test_quoted_values_survive_a_round_trip(spark, tmp_dir):
    values = ['A "B", Inc', "two\nlines", "back\\slash", '"', "a,b", " x "]
    out = os.path.join(tmp_dir, "quoted")
    sinks.write_csv(spark.createDataFrame([(i, v, dt.date(2022, 1, 5)) for i, v in enumerate(values)], SCHEMA), out)
    ordered = tables.read_csv_ordered(spark, out, T.StructType(SCHEMA.fields + [T.StructField("line_no", T.LongType())]))
    for back in (tables.read_csv_typed(spark, out, SCHEMA), ordered):
        assert {r.person_id: (r.full_name, r.start) for r in back.collect()} == {i: (v, dt.date(2022, 1, 5)) for i, v in enumerate(values)}


def test_partial_dates_are_no_dates(spark, tmp_dir):
    path = os.path.join(tmp_dir, "part.csv")
    write_text(path, ["person_id,full_name,start", "1,Ann,2022-03"])
    with pytest.raises(Exception, match="no yyyy-MM-dd date"):
        tables.read_csv_typed(spark, path, SCHEMA).collect()
    assert tables.read_csv_typed(spark, path, SCHEMA, strict=False).first()["start"] is None


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 100_000, 1, 8).selectExpr("id", "uuid() AS v", "1 AS month")
        sinks.write_parquet(rows, f"{tmp_dir}/months", partition_by=["month"])
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{tmp_dir}/months/month=1") if f.endswith(".parquet")]) > 3
