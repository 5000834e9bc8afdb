"""coverwise: Spark jobs for employee-benefits data.

The package turns raw benefit plans, claim deliveries and roster exports into
reports (coverage gaps, cost spikes, headcount reconciliation), a cleaned and
enriched employee table with a row-level error ledger, and the state that
keeps repeated loads incremental.  Every job is a lazy DataFrame plan; Spark
decides how to run it.

Layout:

- ``sources``: table schemas, readers, writers and versioned state folders.
- ``functions``: column expressions (text cleaning, percentages, bands).
- ``operators``: DataFrame -> DataFrame building blocks (intervals, rolling
  sums, dedupe, validation ledgers, enrichment, latest-version merges ...).
- ``plans``: the jobs themselves, each a function of ``(spark, root)`` that
  reads the raw tables under ``root`` and returns the result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
