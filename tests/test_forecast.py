"""The forecast of employers' claim cost."""

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from coverwise.plans.forecast import next_year_claim_cost
from coverwise.sources.tables import CLAIMS


def rows_of(frame):
    return {r.company_ein: (r.last_year_amount, r.forecast_amount, r.actual_amount) for r in frame.collect()}


def written(spark, folder, rows):
    """A claims table of rows made up for these tests."""
    spark.createDataFrame(rows, CLAIMS).write.parquet(f"{folder}/claims.parquet")
    return folder


def claim(number, company, day, amount, arrived):
    return {"claim_id": number, "company_ein": company, "service_date": day, "amount": None if amount is None else Decimal(amount),
            "claim_type": "Dental", "ingested_at": arrived}


def test_hand_worked_rows(spark, tmp_dir):
    early, late = datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1)
    rows = [claim(1, " A ", date(2023, 5, 1), "90.00", early), claim(1, "A", date(2023, 5, 1), "5000.00", late),
            claim(2, "A", date(2021, 1, 1), "30.00", early), claim(3, "A", date(2020, 12, 31), "999.00", early),
            claim(4, "A", date(2024, 12, 31), "7.50", late), claim(4, "A", date(2024, 12, 31), "7.50", late),
            claim(5, "B", date(2023, 5, 1), None, early), claim(6, "C", date(2023, 5, 1), "10.00", late),
            claim(7, "", date(2023, 5, 1), "10.00", early), claim(8, None, date(2023, 5, 1), "10.00", early), claim(9, "A", None, "10.00", early)]
    got = rows_of(next_year_claim_cost(spark, written(spark, f"{tmp_dir}/few", rows)))
    assert set(got) == {"A", "B"}
    assert got["A"][::2] == (Decimal("90.00"), Decimal("7.50")) and got["B"][::2] == (0, 0)
    mean = 120 / 3
    assert abs(got["A"][1] - 2 / 3 * (120 + 1000 * mean) / 1002) < 1e-9
    assert abs(got["B"][1] - 1 / 3 * 1000 * mean / 1001) < 1e-9
    assert rows_of(next_year_claim_cost(spark, written(spark, f"{tmp_dir}/none", []))) == {}


def test_later_arrivals_leave_the_forecast_alone_and_it_beats_last_year(spark, tmp_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    whole = rows_of(next_year_claim_cost(spark, root))
    claims = spark.read.parquet(f"{root}/claims.parquet")
    known = claims.where(F.col("ingested_at") < "2024-01-01")
    known.unionByName(known.sample(0.2, 1)).write.parquet(f"{tmp_dir}/claims.parquet")
    before = rows_of(next_year_claim_cost(spark, tmp_dir))
    assert before.keys() == whole.keys()
    assert all(before[c][1] == whole[c][1] for c in whole)
    missed = sum(abs(forecast - float(actual)) for _, forecast, actual in whole.values())
    assert missed < 0.85 * sum(abs(float(last) - float(actual)) for last, _, actual in whole.values())
