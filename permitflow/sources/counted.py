"""Merge targets that count what each load changes in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from permitflow.operators.quality import count_changes
from permitflow.sources.ranged import KeyRangeTable


class CountedTable(KeyRangeTable):
    """A ``KeyRangeTable`` that adds up the rows inserted, updated and removed by ``row_key`` in ``changes``.

    Old and new content are compared after the new rows are staged and before they replace the old ones, so a load is
    computed once and only the ranges that it touches are compared."""

    def __init__(self, *args, row_key: Sequence[str], **kwargs):
        super().__init__(*args, **kwargs)
        self.row_key = row_key
        self.changes = {"inserted": 0, "updated": 0, "removed": 0}

    def _publish(self, full: bool) -> None:
        if not self.exists():
            before = self.initial if self.initial is not None else self.spark.createDataFrame([], self.schema)
        elif full:
            before = self._stored().select(*self._columns())
        else:
            before = self._stored_in(self.spark.read.parquet(self.touched))
        after = self.spark.read.schema(self.schema).parquet(self.full_staging if full else self.staging)
        counts = count_changes(before, after, self.row_key).first()
        self.changes = {name: total + counts[name] for name, total in self.changes.items()}
        super()._publish(full)
