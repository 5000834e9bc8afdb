"""Streams split into several files and restarted from their checkpoints."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from coverwise.plans.common import load
from coverwise.plans.reports import cost_spikes
from coverwise.streaming import feeds
from coverwise.sources.stored import StoredTable
from coverwise.sources.tables import CLAIMS, EMPLOYEES


def split_table(spark, df, folder, key, parts=4):
    """Write ``df`` as ``parts`` Parquet files in ``folder`` (in key order)."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("__p", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        (ordered.filter(F.col("__p") == i).drop("__p").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}-parts/tmp{i}"))
        part = [f for f in os.listdir(f"{folder}-parts/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}-parts/tmp{i}/{part}", f"{folder}/part{parts - i}.parquet")  # the latest rows come first


def test_claims_ingest_across_batches_and_restart(spark, small_root, tmp_dir):
    src = f"{tmp_dir}/src"
    raw = load(spark, small_root, "claims")
    split_table(spark, raw, src, "ingested_at")
    sink, ck = f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    feeds.ingest_claims(spark, feeds.file_stream(spark, src, CLAIMS), sink, ck)
    feeds.ingest_claims(spark, feeds.file_stream(spark, src, CLAIMS), sink, ck)
    got = feeds.stored_claims(spark, sink).read()
    want = raw.distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_spike_alerts_equal_batch_report(spark, small_root, tmp_dir):
    src = f"{tmp_dir}/src"
    raw = load(spark, small_root, "claims")
    split_table(spark, raw, src, "claim_id", parts=3)
    base = f"{tmp_dir}/alerts"
    feeds.maintain_spike_alerts(spark, feeds.file_stream(spark, src, CLAIMS), base)
    got = feeds.stored_alerts(spark, base).read()
    want = cost_spikes(spark, small_root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_employee_upserts_replay_changes_nothing(spark, small_root, tmp_dir):
    src = f"{tmp_dir}/src"
    raw = load(spark, small_root, "employees")
    split_table(spark, raw, src, "line_no", parts=3)
    base = f"{tmp_dir}/up"
    feeds.apply_employee_upserts(spark, feeds.file_stream(spark, src, EMPLOYEES), base)
    first = StoredTable(spark, f"{base}/current", EMPLOYEES).read()
    feeds.apply_employee_upserts(spark, feeds.file_stream(spark, src, EMPLOYEES), base)
    second = StoredTable(spark, f"{base}/current", EMPLOYEES).read()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.count() == raw.select("person_id").distinct().count()


def test_validation_stream_keeps_each_line_once(spark, small_root, tmp_dir):
    src = f"{tmp_dir}/src"
    raw = load(spark, small_root, "employees")
    split_table(spark, raw.unionByName(raw), src, "line_no", parts=3)
    base = f"{tmp_dir}/val"
    feeds.validate_roster_stream(spark, feeds.file_stream(spark, src, EMPLOYEES), base)
    feeds.validate_roster_stream(spark, feeds.file_stream(spark, src, EMPLOYEES), base)
    got = feeds.stored_lines(spark, base, "staged").read().unionByName(feeds.stored_lines(spark, base, "quarantine").read()).select("line_no")
    assert got.count() == raw.select("line_no").distinct().count()
    assert got.distinct().count() == got.count()


def test_streams_read_folder_tables(spark, small_root, tmp_dir):
    """Each streaming job over tables kept as folders of unordered files."""
    for table, key in (("claims", "ingested_at"), ("employees", "line_no")):
        split_table(spark, load(spark, small_root, table), f"{tmp_dir}/{table}.parquet", key)
    for job in (feeds.stream_claims_ingest, feeds.stream_daily_claim_cost, feeds.stream_cost_spike_alerts,
                feeds.stream_employee_upserts, feeds.stream_employee_validation):
        got, want = job(spark, tmp_dir), job(spark, small_root)
        assert got.count() == want.count() > 0, job.__name__
        assert got.exceptAll(want).count() == 0, job.__name__
