"""End-to-end jobs and reports.  Each public query function takes
``(spark, root)``, where ``root`` holds one Parquet file per source table, and
returns a DataFrame; jobs that load targets write under the shared folder
named by ``spark.checkpoint.dir``."""
