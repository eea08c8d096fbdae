"""Load checks: schema listings and gates, key profiles, reconciliation,
before/after audits and uniqueness violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.aggregate import key_profile


def describe_schema(spark: SparkSession, df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Column position (1-based), name and Spark short type name of a table."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def check_schema(spark: SparkSession, source: DataFrame, target: DataFrame | None,
                 extra: Sequence[str] = ("source_table",)) -> DataFrame:
    """Schema gate: the target's names must equal the source's followed by
    ``extra``, in order (types ignored, case matters).  One row per name on
    either side with both positions and a status of ok, moved, missing or
    extra; ``passed`` is true on every row when all are ok.  A missing target
    lists every expected name as missing."""
    expected = list(source.columns) + list(extra)
    actual = list(target.columns) if target is not None else []
    exp = spark.createDataFrame([(n, i + 1) for i, n in enumerate(expected)], "column_name string, expected_position int")
    act = spark.createDataFrame([(n, i + 1) for i, n in enumerate(actual)], "column_name string, actual_position int")
    both = exp.join(act, "column_name", "full_outer")
    status = (F.when(F.col("expected_position").isNull(), "extra")
              .when(F.col("actual_position").isNull(), "missing")
              .when(F.col("expected_position") == F.col("actual_position"), "ok").otherwise("moved"))
    listed = both.withColumn("status", status)
    passed = listed.agg(F.min(F.col("status") == "ok")).scalar()
    return listed.select("column_name", "expected_position", "actual_position", "status",
                         F.coalesce(passed, F.lit(True)).alias("passed"))


def schema_gate_passes(source: DataFrame, target: DataFrame | None, extra: Sequence[str] = ("source_table",)) -> bool:
    """The gate's verdict without building a table (column names only, decided on the Spark driver)."""
    return target is not None and list(target.columns) == list(source.columns) + list(extra)


def reconcile(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Count and key range of both sides, the count difference and a verdict:
    in_sync (equal counts, two empty tables included), missing or extra."""
    s = key_profile(source, key).select(F.struct("*")).scalar()
    t = key_profile(target, key).select(F.struct("*")).scalar()
    delta = s["rows"] - t["rows"]
    one = source.sparkSession.range(1)
    return one.select(
        s["rows"].alias("source_rows"), s["min_id"].alias("source_min_id"), s["max_id"].alias("source_max_id"),
        t["rows"].alias("target_rows"), t["min_id"].alias("target_min_id"), t["max_id"].alias("target_max_id"),
        delta.alias("delta"),
        F.when(delta == 0, "in_sync").when(delta > 0, "missing").otherwise("extra").alias("verdict"))


def _range_start(key: str, width: int) -> Column:
    return (F.floor(F.col(key) / width) * width).alias("range_start")


def _row_hash(columns: Sequence[str]) -> Column:
    """A hash of the values of ``columns``."""
    # Hashes skip NULLs, so each value is hashed with whether it is one.
    return F.xxhash64(F.lit(0), *[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def range_checksums(rows: DataFrame, key: str, width: int) -> DataFrame:
    """``range_start, rows, low, high`` per range of ``width`` keys: the number of rows and two sums over hashes of
    their values, equal for equal rows in any order."""
    values = _row_hash(rows.columns)
    return rows.groupBy(_range_start(key, width)).agg(
        F.count("*").alias("rows"), F.bit_xor(values).alias("low"),
        F.sum(F.pmod(F.xxhash64(values), F.lit(2 ** 31))).alias("high"))


def differing_ranges(source: DataFrame, mirror: DataFrame, key: str, width: int) -> DataFrame:
    """``range_start, source_rows, mirror_rows`` of the ranges whose rows are not the same on both sides."""
    s, m = range_checksums(source, key, width).alias("s"), range_checksums(mirror, key, width).alias("m")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("rows", "low", "high")]
    return (s.join(m, "range_start", "full_outer").where(~(same[0] & same[1] & same[2]))
            .select("range_start", F.coalesce("s.rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("m.rows", F.lit(0)).alias("mirror_rows")))


def differing_rows(source: DataFrame, mirror: DataFrame, key: str, width: int, ranges: DataFrame) -> DataFrame:
    """``range_start, kind, source, mirror`` for each key in ``ranges(range_start)`` whose row is missing in the mirror,
    extra there, or changed.  NULLs are equal, and so are NaNs."""
    lo, hi = ranges.agg(F.min("range_start"), F.max("range_start")).first()
    # The bounds reach the Parquet scan; the join leaves out the ranges in between.
    within = F.lit(False) if lo is None else F.col(key).between(lo, hi + width - 1)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where(within).select(_range_start(key, width), key, F.struct("*").alias(name))
                .join(ranges.select("range_start"), "range_start", "left_semi"))

    kind = (F.when(F.col("mirror").isNull(), "missing").when(F.col("source").isNull(), "extra")
            .when(F.col("source") != F.col("mirror"), "changed"))
    return (side(source, "source").join(side(mirror, "mirror"), ["range_start", key], "full_outer")
            .select("range_start", kind.alias("kind"), "source", "mirror").where("kind is not null"))


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many keys (NULLs equal) were ``inserted``, ``updated`` and ``removed`` between two states of a table.

    A key is updated if its other values differ; NULLs are equal, and so are NaNs.  Repeated rows of a key are compared
    as a whole, in any order.  Both states are grouped together, and of the values only hashes are shuffled."""
    columns = [*keys, *[c for c in before.columns if c not in keys]]
    names = [f"column_{i}" for i in range(len(columns))]
    # The union gives both sides the same types, so equal values have equal hashes.
    both = (before.select(*columns).toDF(*names).withColumn("change", F.lit(-1))
            .union(after.select(*columns).toDF(*names).withColumn("change", F.lit(1))))
    key_names = names[:len(keys)]
    hashed = both.select(*key_names, "change", _row_hash(names[len(keys):]).alias("hash"))
    # Equal rows cancel out in both sums: one holds all bits of the hash, the other tells how often a row occurs.
    states = hashed.groupBy(*key_names).agg(
        F.count_if(F.col("change") < 0).alias("old"), F.count_if(F.col("change") > 0).alias("new"),
        F.bit_xor("hash").alias("bits"),
        F.sum(F.col("change") * F.pmod(F.xxhash64("hash"), F.lit(2 ** 31))).alias("balance"))
    same = (F.col("old") == F.col("new")) & (F.col("bits") == 0) & (F.col("balance") == 0)
    return states.select(F.count_if(F.col("old") == 0).alias("inserted"),
                         F.count_if((F.col("old") > 0) & (F.col("new") > 0) & ~same).alias("updated"),
                         F.count_if(F.col("new") == 0).alias("removed"))


def load_audit(spark: SparkSession, before: int, extracted: int, loaded: int, after: int,
               failed: int = 0, sent: int | None = None) -> DataFrame:
    """Before/after audit of one load from its counts.

    ``skipped = max(0, extracted − loaded − failed)``, ``net_new = after − before``,
    ``duplicate_skips = sent − net_new``; ``shrank`` warns that the target lost rows."""
    sent = extracted if sent is None else sent
    row = (before, extracted, sent, loaded, failed, max(0, extracted - loaded - failed), after,
           after - before, sent - (after - before), after < before)
    return spark.createDataFrame([row], "before bigint, extracted bigint, sent bigint, loaded bigint, failed bigint, "
                                        "skipped bigint, after bigint, net_new bigint, duplicate_skips bigint, "
                                        "shrank boolean")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (what a unique index would reject),
    with their row count and whether those rows are identical.  Rows are
    compared through the smallest and largest whole-row struct, so a hot key
    needs no more memory than any other."""
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"),
                                  F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    return grouped.where(F.col("occurrences") > 1).select(
        F.col(key).alias("key_value"), "occurrences", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))
