"""Jobs: one function per published result, each taking ``(spark, root)``.

``root`` is the folder holding the raw extracts and the vocabulary as ``<name>.parquet``. Every
job reads whole tables and returns a lazy DataFrame; jobs that write tables put them under the
session's checkpoint folder (``spark.checkpoint.dir``).
"""
