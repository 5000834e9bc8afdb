"""The jobs: each public function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs
with outputs or stored state write them below a fresh folder from
:func:`coverwise.session.work_dir` and return what they wrote, read back.
"""
