"""The wide arms fact: the arms register with the titles of its codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import decode_gender
from permitflow.session import new_work_dir
from permitflow.sources.tables import SourceTables, read_table


def with_titles(register: DataFrame, titles: DataFrame, districts: DataFrame) -> DataFrame:
    """Every register row, with each code's title (NULL if it has none) after the code."""
    lookups = [(titles, "id", "weapon_type_title", "weapon_type_id", "weapon_type_title"),
               (titles, "id", "bore_type_title", "bore_type_id", "bore_type_title"),
               (districts, "district_id", "title", "district_id", "district_title")]
    wide, after = register, {"applicant_gender_id": decode_gender("applicant_gender_id").alias("applicant_gender_title")}
    for lookup, key, title, code, name in lookups:
        named = lookup.select(F.col(key).alias(f"__{code}"), F.col(title).alias(name))
        wide = wide.join(named, F.col(code) == F.col(f"__{code}"), "left")
        after[code] = F.col(name)
    columns = [column for name in register.columns for column in (F.col(name), after.get(name)) if column is not None]
    return wide.select(*columns)


def arms_register_denormal(spark: SparkSession, root: str) -> DataFrame:
    """Writes the wide arms fact; fails if it has not as many rows as the register."""
    tables = SourceTables(spark, root)
    path = new_work_dir(spark, "arms_register") + "/wide"
    titles = read_table(spark, root, "arms_titles")
    with_titles(tables.arms_licences, titles, tables.districts).write.parquet(path)
    wide = spark.read.parquet(path)
    written, expected = wide.count(), tables.arms_licences.count()
    if written != expected:
        raise ValueError(f"the wide arms fact has {written} rows, the register {expected}")
    return wide


ARMS_REGISTER_DENORMAL_SQL = """
SELECT a.* EXCLUDE (applicant_gender_id, weapon_type_id, bore_type_id, district_id),
       a.applicant_gender_id, CASE applicant_gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender'
       END AS applicant_gender_title,
       a.weapon_type_id, w.weapon_type_title, a.bore_type_id, b.bore_type_title, a.district_id, d.title AS district_title
FROM arms_licences a LEFT JOIN arms_titles w ON w.id = a.weapon_type_id
LEFT JOIN arms_titles b ON b.id = a.bore_type_id LEFT JOIN districts d ON d.district_id = a.district_id
"""
