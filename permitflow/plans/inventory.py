"""Inventory checks over every source table: counts, key ranges, schemas and
key uniqueness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.aggregate import key_profile as profile_of
from permitflow.operators.quality import describe_schema, duplicate_keys
from permitflow.sources.tables import SOURCE_TABLES, SourceTables, read_table

REPLICATED = ["arms_licences", "arms_mirror", "driving_licences", "driving_mirror"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and id range of each replicated table and its mirror."""
    t = SourceTables(spark, root)
    return _union([profile_of(t.get(n), "id").select(F.lit(n).alias("table_name"), "*") for n in REPLICATED])


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct non-NULL first-column values and repeated rows of every source table."""
    t = SourceTables(spark, root)
    frames = []
    for name in SOURCE_TABLES:
        df = t.get(name)
        first = df.columns[0]
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(first).alias("distinct_keys"))
                      .select(F.lit(name).alias("table_name"), "rows", "distinct_keys",
                              (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows")))
    return _union(frames)


def table_schema_listing(spark: SparkSession, root: str) -> DataFrame:
    """Column position, name and type of each source table as found in its files."""
    return _union([describe_schema(spark, read_table(spark, root, n, declared=False), n) for n in SOURCE_TABLES])


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one row in the history and voucher tables."""
    t = SourceTables(spark, root)
    return _union([duplicate_keys(t.get(n), "id").select(F.lit(n).alias("table_name"), "*")
                   for n in ("application_histories", "vouchers")])


# ------------------------------------------------ reference SQL (DuckDB dialect)

KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows, COALESCE(MIN(id), 0) AS min_id, COALESCE(MAX(id), 0) AS max_id FROM {n}"
    for n in REPLICATED)

SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT {k}) AS distinct_keys, "
    f"COUNT(*) - COUNT(DISTINCT {k}) AS repeated_rows FROM {n}"
    for n, k in [("applications", "id"), ("application_histories", "id"), ("vouchers", "id"), ("owners", "id"),
                 ("arms_licences", "id"), ("arms_mirror", "id"), ("driving_licences", "id"),
                 ("driving_mirror", "id"), ("licences", "licence_id"), ("districts", "district_id"),
                 ("statuses", "id"), ("services", "id")])

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, id AS key_value, COUNT(*) AS occurrences, COUNT(DISTINCT t) = 1 AS identical "
    f"FROM (SELECT id, t FROM {n} t) GROUP BY id HAVING COUNT(*) > 1"
    for n in ("application_histories", "vouchers"))

# DuckDB's type names as Spark's short names.
_SPARK_TYPE = """CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
  WHEN data_type = 'SMALLINT' THEN 'smallint' WHEN data_type = 'FLOAT' THEN 'float'
  WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'BOOLEAN' THEN 'boolean'
  WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BLOB' THEN 'binary' WHEN data_type = 'DATE' THEN 'date'
  WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN starts_with(data_type, 'DECIMAL') THEN lower(replace(data_type, ' ', '')) ELSE data_type END"""

TABLE_SCHEMA_LISTING_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name, {_SPARK_TYPE} AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{n}'" for n in SOURCE_TABLES)})
"""
