"""Load modes: each is a pure function from (target, batch) to the new target.

Keys are compared null-safely (two NULL key parts are equal), so reruns of a
load are idempotent.  The planner picks the joins: callers pass batches read
from written tables, whose size it knows, so a small batch is broadcast and
the target is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.functions.columns import ceil_div, col_


def _keys_of(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    return batch.select(*[F.col(c).alias(f"__k_{c}") for c in keys]).distinct()


def _key_match(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in keys:
        cond = cond & df[c].eqNullSafe(F.col(f"__k_{c}"))
    return cond


def full_refresh(source: DataFrame) -> DataFrame:
    """The new target is the source, every column unchanged."""
    return source


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys; on a match every non-key column is overwritten, NULLs
    included.  The batch must hold one row per key."""
    kept = target.join(_keys_of(batch, keys), _key_match(target, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Insert only keys the target lacks; stored rows win.  Returns
    ``(new target, inserted rows)``.

    The stored rows that the batch collides with are found first: they are no
    more than the batch's keys, whatever the size of the target."""
    collisions = _keys_of(target.join(_keys_of(batch, keys), _key_match(target, keys), "left_semi"), keys)
    fresh = batch.join(collisions, _key_match(batch, keys), "left_anti").select(*target.columns)
    return target.unionByName(fresh), fresh


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   update_cols: Sequence[str] | None = None) -> DataFrame:
    """Composite-key upsert that sets only ``update_cols`` (default: every
    non-key column) on a match, taking the batch value even when it is NULL;
    other columns keep the stored value."""
    non_key = [c for c in target.columns if c not in keys]
    update = list(update_cols) if update_cols is not None else non_key
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("__t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in target.columns], F.lit(True).alias("__b"))
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(f"t_{c}").eqNullSafe(F.col(f"b_{c}"))
    joined = t.join(b, cond, "full_outer")
    matched = F.col("__b").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(matched, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif c in update:
            out.append(F.when(matched, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("__t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return joined.select(*out)


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Plain append without a key."""
    return target.unionByName(batch.select(*target.columns))


def upsert_summary(target: DataFrame, summary: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Replace measures per group (never add to them); groups absent from the
    new summary stay as stored."""
    return upsert(target, summary, dims)


def reject_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason a row is rejected for, NULL for a good row.

    ``rules`` are ``(reason, violated)`` pairs checked in order; a row takes the
    reason of the first rule it violates."""
    reason = F.lit(None).cast("string")
    for name, violated in reversed(rules):
        reason = F.when(violated, F.lit(name)).otherwise(reason)
    return reason


def load_with_rejects(batch: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into good rows and rejects instead of failing it.

    Rejects carry the ``reject_reason`` of ``rules``.  Good rows plus rejects
    equal the batch, with no overlap."""
    tagged = batch.withColumn("__reason", reject_reason(rules))
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    rejects = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, rejects


def batches(rows: str | Column, batch_size: int) -> Column:
    """Number of batches of ``batch_size`` rows (0 when nothing is pending)."""
    return ceil_div(col_(rows), batch_size)
