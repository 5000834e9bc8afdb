"""Declared schemas of the raw tables and readers that bind columns by name.

Raw tables live as ``<root>/<name>.parquet``.  Reading with a declared schema
keeps types stable whatever the writer inferred, and lets Spark prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("company_ein", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("claim_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

EMPLOYEES = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("company_ein", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
])

PLANS = T.StructType([
    T.StructField("company_ein", T.StringType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

COMPANY_LOOKUP = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("company_ein", T.StringType()),
])

EXPECTED_HEADCOUNT = T.StructType([
    T.StructField("company_ein", T.StringType()),
    T.StructField("expected", T.LongType()),
])

PROFILE = T.StructType([
    T.StructField("industry", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("headcount", T.StringType()),
])

ENRICHMENT_CACHE = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("headcount", T.StringType()),
    T.StructField("cached_at", T.TimestampNTZType()),
])

ENRICHMENT_TEMPLATE = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("sample_response", PROFILE),
])

LOAD_MARKS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("last_ts", T.StringType()),
])

SCHEMAS = {
    "claims": CLAIMS,
    "employees": EMPLOYEES,
    "plans": PLANS,
    "company_lookup": COMPANY_LOOKUP,
    "expected_headcount": EXPECTED_HEADCOUNT,
    "enrichment_cache": ENRICHMENT_CACHE,
    "enrichment_template": ENRICHMENT_TEMPLATE,
    "load_marks": LOAD_MARKS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | dict[str, str], name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema.

    ``root`` is the folder of all tables, or names the folder of each.
    """
    folder = root if isinstance(root, str) else root[name]
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# How exports quote: a quote inside a value is doubled, and quoted values may
# hold line breaks, so one file is read by one task.
QUOTING = {"escape": '"', "multiLine": True}


def typed(field: T.StructField, strict: bool) -> Column:
    """The text column of ``field`` in its declared type.

    A value that does not parse fails the query when ``strict``, else it is
    null.  Dates must be written in full, as ``yyyy-MM-dd``.
    """
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.cast(field.dataType) if strict else text.try_cast(field.dataType)
    if not isinstance(field.dataType, T.DateType):
        return value
    bad = F.raise_error(F.concat(F.lit(f"{field.name} is no yyyy-MM-dd date: "), text)) if strict else F.lit(None)
    return F.when(text.isNull() | text.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), value).otherwise(bad.cast("date"))


def csv_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """The column names in the header of a CSV, without outer spaces."""
    return [c.strip() for c in spark.read.option("header", True).option("sep", sep).csv(path).columns]


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", strict: bool = True) -> DataFrame:
    """Read a CSV with a header, binding columns by trimmed name.

    Every field is read as text, header names are stripped of surrounding
    spaces, and each declared column is cast by name.  With ``strict`` a value
    that does not parse fails the query (ANSI cast); otherwise it becomes null.
    Columns missing from the file are null; extra columns pass through.
    """
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .options(**QUOTING).csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(typed(field, strict).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in declared]
    return raw.select(*cols, *extra)


# Texts that mean a missing value in roster exports.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_csv_ordered(spark: SparkSession, path: str, schema: T.StructType, order_col: str = "line_no",
                     sep: str = ",", null_tokens: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Read a CSV export with known missing-value tokens as null and
    ``order_col`` numbering the data rows in file order (1, 2, ...).

    ``path`` is a file or a folder of files whose names sort in their order.

    Spark packs file splits into tasks by size, so task order is not file
    order.  Each row instead carries its file, the start of its split and a
    row id taken at the scan (consecutive inside a split).  A summary with one
    row per split gives each split its starting number through a window over
    the splits (a few rows per file), joined back by split.  A value
    that does not parse is null, or fails the query with ``strict``.
    """
    from pyspark.sql import Window

    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .options(**QUOTING).csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name == order_col:
            continue
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cols.append(F.when(~F.col(f"`{field.name}`").isin(tokens), typed(field, strict)).alias(field.name))
    rows = raw.select(*cols, F.col("_metadata.file_path").alias("__file"),
                      F.col("_metadata.file_block_start").alias("__block"),
                      F.monotonically_increasing_id().alias("__id"))
    splits = rows.groupBy("__file", "__block").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.min("__id").alias("__first"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = rows.join(splits.drop("__n"), ["__file", "__block"])
    number = (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("long")
    return joined.withColumn(order_col, number).drop("__file", "__block", "__id", "__first", "__offset")


def without_tokens(df: DataFrame, tokens: list[str]) -> DataFrame:
    """``df`` with text values that equal one of ``tokens`` as null."""
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)} if tokens else set()
    return df.select(*(F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV letting Spark infer the column types."""
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", True).options(**QUOTING).csv(path))


def read_json_lookup(spark: SparkSession, path: str, key: str = "domain",
                     value: str = "company_ein") -> DataFrame:
    """Read one JSON object ``{key: value, ...}`` as a two-column table."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string,string>").alias("m"))
    return parsed.select(F.explode("m").alias(key, value))


def read_json_record(spark: SparkSession, path: str, field: str = "sample_response",
                     schema: T.StructType = ENRICHMENT_TEMPLATE) -> DataFrame:
    """Read a JSON document and return the columns of its ``field`` object."""
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(f"{field}.*")


def require_single_row(df: DataFrame, what: str):
    """Return the only row of a fixed one-row table, failing otherwise."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"{what} must hold exactly one row, found {len(rows)}")
    return rows[0]
