"""Clean a roster that arrives as one file after another.

Each run reads the new file only.  What it must know of the files before is stored:
a fingerprint of every distinct line, the last title, the number of lines and the latest
start date.  All files taken one by one give the table, ledger and load mark that one
cleaning of all their lines gives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.operators import roster
from coverwise.operators.enrichment import PROFILE_FIELDS
from coverwise.plans.common import load, template_profile
from coverwise.plans.roster import marks_with, refresh_cache, stored_marks
from coverwise.session import work_dir
from coverwise.sources import state
from coverwise.sources.sinks import write_csv, write_parquet
from coverwise.sources.stored import MOST_FOLDERS, StoredTable
from coverwise.sources.tables import EMPLOYEES, NULL_TOKENS, read_csv_ordered

CLEAN_SCHEMA = T.StructType(
    [T.StructField("position", T.LongType()), T.StructField("run", T.IntegerType()), T.StructField("employee_id", T.LongType())]
    + [EMPLOYEES[name] for name in ("full_name", "title", "email", "company_ein")]
    + [T.StructField("start_date", T.DateType()), EMPLOYEES["notes"], EMPLOYEES["updated_at"],
       T.StructField("notes_parsed", T.MapType(T.StringType(), T.StringType()))]
    + [T.StructField(name, T.StringType()) for name in PROFILE_FIELDS])
SEEN_SCHEMA = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("line", T.BinaryType())])


def clean_table(spark: SparkSession, store: str) -> StoredTable:
    """The clean rows of all files taken so far, by run."""
    return StoredTable(spark, f"{store}/clean", CLEAN_SCHEMA, {"taken": F.col("run")})


def _runs(last: int) -> list[str]:
    return [f"taken={run}" for run in range(last + 1)]


def _new_lines(spark: SparkSession, store: str, staged: DataFrame, run: int) -> DataFrame:
    """The lines that no earlier run has seen; stores the fingerprints of all lines of this one.

    Fingerprints of earlier runs are kept together under run 0 once they are many.
    """
    others = [name for name in staged.columns if name != "line_no"]
    marked = staged.withColumn("line", F.unhex(F.md5(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}))))
    seen = StoredTable(spark, f"{store}/seen", SEEN_SCHEMA, {"taken": F.col("run")})
    earlier = _runs(run - 1)
    if sum(part in earlier for part in seen.view()["folders"]) > MOST_FOLDERS:
        seen.change(seen.read(earlier).withColumn("run", F.lit(0)), earlier)
    new = marked.join(seen.read(earlier).select("line"), "line", "left_anti")
    seen.change(new.select(F.lit(run).alias("run"), "line"), [f"taken={run}"])
    return new.drop("line")


def take_delivery(spark: SparkSession, path: str, root: str | dict[str, str], store: str, name: str | None = None, resolver=None) -> DataFrame:
    """Clean the roster file ``path`` and add it to what is stored below ``store``; return all clean rows.

    ``path`` is a CSV file, or a folder of parts in the order of their names, with a
    header and no line numbers.  ``name`` tells deliveries apart, by default the path;
    one that was taken before changes nothing.  The lookup and profile tables come from
    ``root``; new profiles join the cache, errors of each run go to a folder of
    ``validation_errors``, and the employees load mark follows after both.  A run that
    stops half way is made good by running it again.
    """
    table, name = clean_table(spark, store), name or path
    past = {"deliveries": [], "lines": 0, "title": None, "latest_start": None, **table.view()["notes"]}
    if name in past["deliveries"]:
        return table.read()
    run, folder = len(past["deliveries"]) + 1, work_dir(spark, "roster_delivery")
    write_parquet(read_csv_ordered(spark, path, EMPLOYEES, null_tokens=NULL_TOKENS, strict=True), f"{folder}/lines")
    lines = spark.read.schema(EMPLOYEES).parquet(f"{folder}/lines")
    staged = roster.staged_roster(lines.withColumn("line_no", F.col("line_no") + past["lines"])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(_new_lines(spark, store, staged, run), f"{folder}/new")
    finally:
        staged.unpersist()
    kept, rejected = roster.split_emails(spark.read.parquet(f"{folder}/new"))
    template = template_profile(spark, root)
    cache, _ = refresh_cache(spark, root, kept, store, resolver, template)
    repaired = roster.repair(kept, load(spark, root, "company_lookup")).withColumn("title", F.coalesce("title", F.lit(past["title"])))
    clean = roster.finish(repaired, cache, template).withColumnRenamed("line_no", "position").withColumn("run", F.lit(run))
    added = table.change(clean, [f"taken={run}"])
    write_csv(roster.email_ledger(rejected).unionByName(roster.start_date_ledger(added)), f"{store}/validation_errors/run={run}")
    last = added.agg(F.max_by("title", "position").alias("title"), F.max("start_date").cast("string").alias("start")).first()
    latest = max(filter(None, (past["latest_start"], last["start"])), default=None)
    mark = spark.createDataFrame([(f"{latest} 00:00:00",)] if latest else [], "last_ts string")
    state.write_version(spark, f"{store}/load_marks", marks_with(stored_marks(spark, root, store), "employees", mark))
    table.note(deliveries=[*past["deliveries"], name], lines=past["lines"] + lines.count(), title=last["title"] or past["title"], latest_start=latest)
    return table.read()
