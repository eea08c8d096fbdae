"""Key-range targets: merges rewrite only the ranges they touch, and a
publish interrupted after staging is completed before the next read."""

from __future__ import annotations

import glob
import os

from permitflow.operators.load import upsert
from permitflow.sources.ranged import KeyRangeTable
from tests.compare import rows_of


def _files(path):
    return {d: sorted(os.listdir(d)) for d in glob.glob(path + "/key_range=*")}


def test_merge_rewrites_only_touched_ranges(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=10)
    table.replace(spark.createDataFrame([(i, "old") for i in range(100)], "id bigint, v string"))
    before = _files(scratch + "/t")
    assert len(before) == 10
    batch = spark.createDataFrame([(5, "new"), (95, "new"), (100, "added")], "id bigint, v string")
    out = table.merge(batch, lambda stored, b: upsert(stored, b, ["id"]))
    after = _files(scratch + "/t")
    changed = {d for d in after if before.get(d) != after[d]}
    assert changed == {scratch + "/t/key_range=0", scratch + "/t/key_range=9", scratch + "/t/key_range=10"}
    rows = dict(rows_of(out))
    assert len(rows) == 101 and rows[5] == "new" and rows[95] == "new" and rows[100] == "added" and rows[6] == "old"


def test_interrupted_publish_is_completed(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=10)
    table.replace(spark.createDataFrame([(1, "a"), (11, "b")], "id bigint, v string"))
    # Stage a merge result but stop before publishing it.
    table._stage(spark.createDataFrame([(11, "b2"), (12, "c")], "id bigint, v string"))
    assert sorted(rows_of(table.read())) == [(1, "a"), (11, "b2"), (12, "c")]
    assert sorted(rows_of(table.read())) == [(1, "a"), (11, "b2"), (12, "c")]


def test_null_keys_have_their_own_range(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=10)
    table.replace(spark.createDataFrame([(None, "n"), (3, "x")], "id bigint, v string"))
    out = table.merge(spark.createDataFrame([(None, "m")], "id bigint, v string"),
                      lambda stored, b: upsert(stored, b, ["id"]))
    assert sorted(rows_of(out), key=str) == sorted([(None, "m"), (3, "x")], key=str)


def test_interrupted_full_replacement_leaves_only_new_rows(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=10)
    table.replace(spark.createDataFrame([(1, "a"), (11, "b"), (21, "c")], "id bigint, v string"))
    table._stage(spark.createDataFrame([(11, "new")], "id bigint, v string"), full=True)
    assert rows_of(table.read()) == [(11, "new")]


def test_ranges_get_few_files_whatever_the_number_of_tasks(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=100)
    table.replace(spark.range(2000).selectExpr("id", "'x' AS v").repartition(16))
    assert all(len([f for f in names if f.startswith("part-")]) == 1 for names in _files(scratch + "/t").values())


def test_width_follows_row_density_and_is_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr("permitflow.sources.ranged.ROWS_PER_RANGE", 50)
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string")
    # Ids step by 100: 50 rows span 5,000 key values.
    table.replace(spark.range(200).selectExpr("id * 100 AS id", "'x' AS v"))
    assert 4 <= len(_files(scratch + "/t")) <= 5
    again = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string")
    out = again.merge(spark.createDataFrame([(100, "new")], "id bigint, v string"),
                      lambda stored, b: upsert(stored, b, ["id"]))
    assert out.count() == 200 and out.where("v = 'new'").count() == 1


def test_merge_reads_only_touched_ranges(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, v string", width=10)
    table.replace(spark.range(100).selectExpr("id", "'old' AS v"))
    seen = []

    def keep_all(stored, batch):
        seen.extend(r.id for r in stored.collect())
        return upsert(stored, batch, ["id"])

    table.merge(spark.createDataFrame([(5, "new"), (95, "new")], "id bigint, v string"), keep_all)
    assert sorted(seen) == [*range(10), *range(90, 100)]
