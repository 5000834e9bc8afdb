"""Stored tables that change part by part."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from coverwise.plans.claims import current_claims, run_upsert_claims
from coverwise.sources.stored import StoredTable
from coverwise.sources.tables import CLAIMS
from coverwise.streaming import feeds


@pytest.fixture()
def table(spark, tmp_dir):
    schema = spark.createDataFrame([], "id long, n long").schema
    return StoredTable(spark, f"{tmp_dir}/table", schema, {"part": F.col("id") % 3})


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def files(df):
    return {row[0] for row in df.select(F.input_file_name()).distinct().collect()}


def claim(number, day, amount, arrived=1):
    """A made-up claim of one company."""
    return number, "11-1111111", day, decimal.Decimal(amount), "Medical", dt.datetime(2024, 6, arrived)


def test_a_change_leaves_other_parts_alone(spark, table):
    assert rows(table.read()) == []
    table.change(spark.createDataFrame([(i, 0) for i in range(9)] + [(None, 5)], "id long, n long"))
    before, old_view = files(table.read()), table.read()
    touched = table.merge(spark.createDataFrame([(1, 7)], "id long, n long"), lambda stored, new: stored.where("id != 1").unionByName(new))
    assert touched == ["part=1"] and rows(table.read(["part=1"])) == [(1, 7), (4, 0), (7, 0)]
    assert len(files(table.read()) - before) == 1 and len(rows(table.read())) == 10
    assert (1, 0) in {tuple(row) for row in old_view.collect()}  # readers that began earlier keep their view


def test_an_unfinished_change_is_not_seen(spark, table):
    table.change(spark.createDataFrame([(1, 1)], "id long, n long"))
    table._write(spark.createDataFrame([(2, 2)], "id long, n long"))  # stops before it stores its view
    assert rows(table.read()) == [(1, 1)]
    with open(f"{table.root}/views/0000000002.json", "w") as out:
        out.write('{"folders": {"pa')  # stops while it does
    assert rows(table.read()) == [(1, 1)]
    table.change(spark.createDataFrame([(3, 3)], "id long, n long"))
    assert rows(table.read()) == [(1, 1), (3, 3)]


def test_batches_count_once_and_are_merged_into_few_files(spark, table):
    for batch in (*range(10), 9, 3):
        table.change(spark.createDataFrame([(0, 1)], "id long, n long"), batch=batch)
    assert len(rows(table.read())) == 10 == len(files(table.read()))
    during = table.read()
    table.compact(lambda stored: stored.groupBy("id").agg(F.sum("n").alias("n")))
    assert rows(table.read()) == [(0, 10)] and len(files(table.read())) == 1 and len(rows(during)) == 10
    table.change(spark.createDataFrame([(0, 1)], "id long, n long"), batch=9)
    assert rows(table.read()) == [(0, 10)]


def test_claims_of_one_bucket(spark, tmp_dir):
    first = spark.createDataFrame([claim(i, dt.date(2024, 1 + i % 5, 1), "10") for i in range(200)], CLAIMS)
    before = files(run_upsert_claims(spark, first, tmp_dir, buckets=5))
    moved = spark.createDataFrame([claim(3, dt.date(2023, 12, 1), "20", arrived=2)], CLAIMS)
    after = run_upsert_claims(spark, moved, tmp_dir)
    assert rows(after.where("claim_id = 3").select("service_date", "amount")) == [(dt.date(2023, 12, 1), decimal.Decimal("20.00"))]
    assert after.count() == 200
    bucket, = current_claims(spark, tmp_dir, moved).touched(moved)
    assert {f for f in before if f"/{bucket}/" not in f} == {f for f in files(after) if f"/{bucket}/" not in f}


def test_far_apart_claims_read_only_their_months(spark, tmp_dir, monkeypatch):
    """Claims dated 1900 and 2099 arrive together; the months between are neither read nor written."""
    os.makedirs(f"{tmp_dir}/in")
    old = [claim(i, dt.date(2023, 1, 1) + dt.timedelta(days=10 * i), "10") for i in range(60)]
    spark.createDataFrame(old, CLAIMS).coalesce(1).write.parquet(f"{tmp_dir}/in/first")
    stream = lambda: spark.readStream.schema(CLAIMS).parquet(f"{tmp_dir}/in/*")
    feeds.maintain_spike_alerts(spark, stream(), tmp_dir)
    before, read = files(feeds.stored_alerts(spark, tmp_dir).read()), []
    plain_read = StoredTable.read
    monkeypatch.setattr(StoredTable, "read", lambda self, values=None: read.extend(values or ["all"]) or plain_read(self, values))
    absurd = [claim(900, dt.date(1900, 1, 1), "5"), claim(901, dt.date(2099, 12, 31), "5")]
    spark.createDataFrame(absurd, CLAIMS).coalesce(1).write.parquet(f"{tmp_dir}/in/second")
    feeds.maintain_spike_alerts(spark, stream(), tmp_dir)
    assert read and all(value[6:10] in ("1899", "1900", "2099", "2100") for value in read)
    alerts = plain_read(feeds.stored_alerts(spark, tmp_dir))
    assert before <= files(alerts) and rows(alerts.select("window_end"))[0] == (dt.date(1900, 1, 1),)
