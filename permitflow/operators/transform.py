"""Projections, filters and row-level clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from permitflow.functions.columns import is_paid

ALL = "ALL"


def typed_null(dtype: DataType | str) -> Column:
    return F.lit(None).cast(dtype)


def null_placeholders(df: DataFrame, fields: Mapping[str, DataType | str]) -> DataFrame:
    """Add constant NULL columns of the given types (fields the source cannot supply)."""
    return df.withColumns({name: typed_null(t) for name, t in fields.items()})


def column_or_null(df: DataFrame | None, name: str, dtype: DataType | str) -> Column:
    """``df[name]`` cast to ``dtype`` when the table and the column exist, else a typed NULL."""
    if df is not None and name in df.columns:
        return df[name].cast(dtype)
    return typed_null(dtype)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder to ``schema``, drop extra columns, cast, and fill absent ones with NULL."""
    return df.select(*[column_or_null(df, f.name, f.dataType).alias(f.name) for f in schema.fields])


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL; whitespace and other values are kept."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in names})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into NULL."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in names})


def add_lineage(df: DataFrame, name: str, column: str = "source_table") -> DataFrame:
    """Append a constant column naming the table the rows came from."""
    return df.withColumn(column, F.lit(name))


def unique_names(names: Sequence[str]) -> list[str]:
    """Rename repeated names to ``x``, ``x_2``, ``x_3`` ..., skipping names already taken."""
    taken = set(names)
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name not in seen:
            seen[name] = 1
            out.append(name)
            continue
        k = seen[name]
        while True:
            k += 1
            candidate = f"{name}_{k}"
            if candidate not in taken:
                break
        seen[name] = k
        taken.add(candidate)
        out.append(candidate)
    return out


def unique_columns(df: DataFrame) -> DataFrame:
    """Give repeated column names unique suffixes so the table can be written."""
    return df.toDF(*unique_names(df.columns))


def filter_paid(vouchers: DataFrame, lenient: bool = False) -> DataFrame:
    """Vouchers with status 'paid' and a payment date (exact status unless ``lenient``)."""
    return vouchers.where(is_paid(lenient=lenient))


def resolve_party(applicant_cnic: Column, owner_cnic: Column, applicant: Column, owner: Column) -> Column:
    """The applicant's value when the two national ids are equal, else the owner's.

    Plain equality: a NULL id on either side, or no owner at all, selects the
    owner's value (NULL without an owner)."""
    return F.when(applicant_cnic == owner_cnic, applicant).otherwise(owner)


def slice_cube(cube: DataFrame, system: str = ALL, period: str = ALL, gender: str = ALL,
               service: str = ALL, payment: str = ALL, district: str = ALL) -> DataFrame:
    """The dashboard's six optional filters; ``ALL`` disables one.  ``period`` is
    a prefix of ``ym`` (a year or a month); ``payment`` is the dashboard's
    "status" control, which compares with the payment column."""
    cond = F.lit(True)
    for column, value in (("system", system), ("gender", gender), ("service", service),
                          ("payment", payment), ("district", district)):
        if value != ALL:
            cond = cond & (F.col(column) == F.lit(value))
    if period != ALL:
        cond = cond & F.col("ym").startswith(F.lit(period))
    return cube.where(cond)


def search_rows(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` literally, ignoring case; '' keeps all."""
    if not text:
        return df
    return df.where(F.lower(F.col(column)).contains(F.lit(text.lower())))


def default_measures(df: DataFrame, columns: Iterable[str], value=0) -> DataFrame:
    """Missing or NULL measures become 0."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)) if c in df.columns else F.lit(value))
    return out
