"""A roster that arrives in several files, cleaned file by file."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from coverwise.plans import deliveries
from coverwise.plans.roster import read_ledger, run_clean_employees
from coverwise.sources import state
from coverwise.sources.tables import EMPLOYEES, SCHEMAS, table_path

COLUMNS = [name for name in EMPLOYEES.names if name != "line_no"]


def line(person, title, email="ann@made-up.example", start="2024-01-01", notes="a: 1"):
    """A made-up roster line."""
    return [person, f"Person {person}", title, email, None, start, notes, "2024-01-02 03:04:05"]


FILES = [
    [line(1, None), line(2, "Clerk"), line(2, "Clerk"), line(3, "Cook", email="nobody"), line(4, "Pilot", start="2025-05-05")],
    [line(5, None), line(2, "Clerk"), line(3, "Cook", email="nobody"), line(6, "NA", start="unknown"), line(2, "Clerk", notes="a: 2")],
    [line(1, None), line(7, None, start="2023-01-01")],
]


@pytest.fixture()
def files(tmp_dir):
    for number, lines in enumerate(FILES):
        with open(f"{tmp_dir}/{number}.csv", "w", newline="") as out:
            csv.writer(out).writerows([COLUMNS, *lines])
    return [f"{tmp_dir}/{number}.csv" for number in range(len(FILES))]


@pytest.fixture()
def root(spark, small_root, files, tmp_dir):
    """The tables, with all files' lines as one numbered roster."""
    os.makedirs(f"{tmp_dir}/root")
    for name in SCHEMAS:
        if name != "employees":
            os.symlink(table_path(small_root, name), table_path(f"{tmp_dir}/root", name))
    lines = [[None if value == "NA" else value for value in line] + [number] for number, line in enumerate(sum(FILES, []), 1)]
    typed = [(*line[:7], *line[7:]) for line in lines]
    texts = spark.createDataFrame(typed, "person_id long, full_name string, title string, email string, company_ein string, start_date string, notes string, updated_at string, line_no long")
    texts.withColumn("updated_at", F.to_timestamp_ntz("updated_at")).write.parquet(f"{tmp_dir}/root/employees.parquet")
    return f"{tmp_dir}/root"


def rows(df):
    return sorted((tuple(map(str, row)) for row in df.collect()))


def check(spark, root, store, tmp_dir, clean):
    """All files taken one by one equal one cleaning of all lines."""
    whole = run_clean_employees(spark, root, f"{tmp_dir}/out", f"{tmp_dir}/whole")
    want = spark.read.parquet(whole.clean_path).withColumnRenamed("line_no", "position")
    assert rows(clean.select(sorted(want.columns))) == rows(want.select(sorted(want.columns)))
    assert rows(read_ledger(spark, f"{store}/validation_errors/*")) == rows(read_ledger(spark, whole.ledger_path))
    assert rows(state.read_latest(spark, f"{store}/load_marks")) == rows(spark.read.parquet(whole.marks_path))


def test_files_one_by_one_equal_one_cleaning(spark, root, files, tmp_dir):
    store = f"{tmp_dir}/store"
    for number, path in enumerate(files):
        clean = deliveries.take_delivery(spark, path, root, store)
        os.rename(path, f"{path}.taken")  # a later run can't read it
    assert {(r.position, r.run, r.title) for r in clean.collect()} == {
        (1, 1, None), (2, 1, "Clerk"), (5, 1, "Pilot"), (6, 2, "Pilot"), (9, 2, "Pilot"), (10, 2, "Clerk"), (12, 3, "Clerk")}
    check(spark, root, store, tmp_dir, clean)
    assert rows(deliveries.take_delivery(spark, files[0], root, store)) == rows(clean)


def test_a_stopped_run_is_made_good(spark, root, files, tmp_dir, monkeypatch):
    store = f"{tmp_dir}/store"
    for step in ("refresh_cache", "write_csv", "marks_with"):
        deliveries_done = len(deliveries.clean_table(spark, store).view()["notes"].get("deliveries", []))
        with monkeypatch.context() as patch:
            patch.setattr(deliveries, step, lambda *args, **kw: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                deliveries.take_delivery(spark, files[deliveries_done], root, store)
        clean = deliveries.take_delivery(spark, files[deliveries_done], root, store)
    check(spark, root, store, tmp_dir, clean)
