"""A stored table whose source gains columns.

The columns of the first delivery are stored as they are.  Any column that a
later delivery brings is kept in one VARIANT column, under its name, so stored
files and their schema never change.  A small list beside the table remembers
every column with its type and the delivery that brought it; reading turns the
kept values into ordinary typed columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.load import upsert
from permitflow.operators.transform import column_or_null
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.snapshots import SnapshotTable

LATER = "later_columns"


class GrowingTable:
    """A table at ``path`` with one row per ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self._columns = SnapshotTable(spark, self.path + "__columns")

    def columns(self) -> DataFrame:
        """``position, name, type, delivery`` of every column, in the order of the latest delivery that grew the table."""
        return self._columns.read()

    def _known(self) -> list:
        listed = self.columns()
        return [] if listed is None else listed.orderBy("position").collect()  # one row a column

    def _rows(self, known: list) -> KeyRangeTable:
        first = [f"{c['name']} {c['type']}" for c in known if c["delivery"] == 1]
        return KeyRangeTable(self.spark, self.path, self.key, ", ".join([*first, f"{LATER} variant"]))

    def load(self, delivery: DataFrame) -> list[str]:
        """Take over the rows of ``delivery``, one per key, each replacing the stored row of that key as a whole.
        Returns the names of the columns that appeared."""
        known = self._known()
        types = {c["name"]: c["type"] for c in known}
        appeared = [f for f in delivery.schema.fields if f.name not in types]
        if appeared:
            brought_by = {c["name"]: c["delivery"] for c in known}
            number = 1 + max(brought_by.values(), default=0)
            types |= {f.name: f.dataType.simpleString() for f in appeared}
            order = delivery.columns + [name for name in types if name not in delivery.columns]
            rows = [(i, name, types[name], brought_by.get(name, number)) for i, name in enumerate(order)]
            self._columns.write(self.spark.createDataFrame(rows, "position int, name string, type string, delivery int"))
            known = self._known()
        first = [c["name"] for c in known if c["delivery"] == 1]
        later = [c["name"] for c in known if c["delivery"] > 1]
        kept = F.to_variant_object(F.struct(*[column_or_null(delivery, name, types[name]).alias(name) for name in later])) \
            if later else F.lit(None).cast("variant")
        batch = delivery.select(*[column_or_null(delivery, name, types[name]).alias(name) for name in first],
                                kept.alias(LATER))
        self._rows(known).merge(batch, lambda stored, rows: upsert(stored, rows, [self.key]))
        return [f.name for f in appeared]

    def read(self) -> DataFrame:
        """All rows with all columns; NULL where a row's delivery lacked the column."""
        known = self._known()
        return self._rows(known).read().select(*[
            F.col(c["name"]) if c["delivery"] == 1
            else F.variant_get(LATER, f"$.{c['name']}", c["type"]).alias(c["name"]) for c in known])
