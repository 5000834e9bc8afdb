"""Column functions on hand-built rows, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from coverwise.functions import metrics, text


# Email addresses, names and notes below are made up for the tests.


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("email, ok", [
    ("a@b.com", True), ("abc", False), ("no-at-symbol", False),
    ("a@b.com@c", True), ("a b@c.d", True), ("  a@b.com  ", True),
    ("a@b@c.com", False), ("a@b.", False), ("", False), (None, False), ("@b.com", False),
    ("a@.com", False), ("a@com.", False), ("a@x.y.", True),
])
def test_email_valid(spark, email, ok):
    assert one(spark, text.email_valid("x"), email) is ok


@pytest.mark.parametrize("email, domain", [
    ("user@acme.com", "acme.com"), ("a@b.com@C", "c"), ("abc", None), ("a@", ""),
    ("x@ ACME.Com \t", "acme.com"), (None, None),
])
def test_email_domain(spark, email, domain):
    assert one(spark, text.email_domain("x"), email) == domain


def test_bad_email_reason(spark):
    assert one(spark, text.bad_email_reason("x"), None) == "bad_email:nan"
    assert one(spark, text.bad_email_reason("x"), "  bad ") == "bad_email:bad"
    assert one(spark, text.bad_email_reason("x"), "") == "bad_email:"


@pytest.mark.parametrize("raw, want", [
    ("2023-01-05", "2023-01-05"), (" 2023-01-05\t", "2023-01-05"), ("2023-02-30", None),
    ("01/05/2023", None), ("unknown", None), ("TBD", None), ("2023-01-05 10:00:00", None),
    ("", None), (None, None), ("2023-1-5", None),
])
def test_coerce_iso_date(spark, raw, want):
    got = one(spark, text.coerce_iso_date("x"), raw)
    assert (None if got is None else got.isoformat()) == want


@pytest.mark.parametrize("name, want", [
    ("o'neil MARY-jane 3rd", "O'Neil Mary-Jane 3Rd"), ("  ann   LEE ", "Ann Lee"),
    ("   ", ""), ("", None), (None, None), ("éLODIE  ñuñez", "Élodie Ñuñez"),
])
def test_title_case(spark, name, want):
    assert one(spark, text.title_case("x"), name) == want


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("o'neil MARY-jane 3rd",), ("x  y",)], "x string")
    once = df.select(text.title_case("x").alias("x"))
    twice = once.select(text.title_case("x").alias("x"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("raw, want", [
    ("  granite   RIDGE health ", "Granite Ridge Health"), ("   ", ""), (None, None),
    ("ACME", "Acme"),
])
def test_carrier_norm(spark, raw, want):
    assert one(spark, text.carrier_norm("x"), raw) == want


def python_notes(notes):
    """Plain Python statement of the note rule, for comparison."""
    import re
    if notes is None:
        return {}
    out = {}
    for part in re.split(r"[;|,]", notes):
        if ":" in part:
            k, v = part.split(":", 1)
            out[k.strip()] = v.strip()
    return out


@pytest.mark.parametrize("notes", [
    "a:1; b ;c: x:y,a:2,:z", None, "no colon here", "", "k:v|k:w|j: 1 ", "x::y,,;",
])
def test_parse_notes(spark, notes):
    got = one(spark, text.parse_notes("x"), notes)
    assert dict(got) == python_notes(notes)
    keys = one(spark, F.map_keys(text.parse_notes("x")), notes)
    assert keys == list(python_notes(notes))


@pytest.mark.parametrize("notes", [
    "a:1; b ;c: x:y,a:2,:z", None, "no colon here", "", "k:v|k:w|j: 1 ", "x::y,,;",
    ";".join(f"k{i % 50}:{i}" for i in range(3000)),
])
def test_notes_map_column(spark, notes):
    df = text.with_notes_map(spark.createDataFrame([(notes,)], "x string"), "x", "m")
    got = df.select("m", F.map_keys("m").alias("keys")).first()
    assert dict(got["m"]) == python_notes(notes)
    assert got["keys"] == list(python_notes(notes))


def test_parse_notes_example(spark):
    got = one(spark, text.parse_notes("x"), "a:1; b ;c: x:y,a:2,:z")
    assert dict(got) == {"a": "2", "c": "x:y", "": "z"}


def test_parse_notes_matches_python_on_roster(spark, small_root):
    from coverwise.sources.tables import read_table
    rows = read_table(spark, small_root, "employees").select(
        "notes", text.parse_notes("notes").alias("m")).collect()
    for r in rows:
        assert dict(r["m"]) == python_notes(r["notes"]), r["notes"]


def test_strip_unicode_space(spark):
    assert one(spark, text.strip("x"), "   a b \t\n") == "a b"


def test_in_vocabulary(spark):
    assert one(spark, text.in_vocabulary("x", text.CLAIM_TYPES), " medical ") is True
    assert one(spark, text.in_vocabulary("x", text.CLAIM_TYPES), None) is False
    assert one(spark, text.in_vocabulary("x", text.CLAIM_TYPES), "Dentl") is False


@pytest.mark.parametrize("obs, band", [(9, "Low"), (8, "Medium"), (5, "High"), (0, "High"),
                                       (20, "High"), (21, "Critical"), (12, "Medium"),
                                       (11, "Low")])
def test_severity_band(spark, obs, band):
    df = spark.createDataFrame([(obs, 10)], "o long, e long")
    assert df.select(metrics.severity_band(F.col("o"), F.col("e"))).first()[0] == band


def test_severity_unknown(spark):
    df = spark.createDataFrame([(3, 0), (3, None)], "o long, e long")
    assert [r[0] for r in df.select(metrics.severity_band(F.col("o"), F.col("e"))).collect()] == [
        "Unknown", "Unknown"]


def test_percent_change(spark):
    df = spark.createDataFrame([(None, 5), (0, 5), (0, 0), (100, 301), (0, -1)], "p long, c long")
    got = [r[0] for r in df.select(metrics.percent_change(F.col("c"), F.col("p"))).collect()]
    assert got == [None, 999.0, 0.0, pytest.approx(201.0), 0.0]


def python_title(name):
    """Plain Python statement of the name rule, for comparison."""
    if name is None or name == "":
        return None
    out, run = [], False
    for ch in " ".join(name.split()):
        if ch.isalpha():
            out.append(ch.lower() if run else ch.upper())
            run = True
        else:
            out.append(ch)
            run = False
    return "".join(out)


def test_title_case_matches_python_on_roster(spark, small_root):
    from coverwise.plans import roster
    for r in roster.normalize_employee_names(spark, small_root).collect():
        assert r["name_normalized"] == python_title(r["full_name"]), r["full_name"]
