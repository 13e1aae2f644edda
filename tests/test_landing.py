"""Landing, raw tables, bronze replacement and drift on built batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from geoloom.sinks import landing


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="geoloom-landing-")


def test_land_raw_bronze_sequence(spark, root):
    a = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    b = spark.createDataFrame([(1, "b"), (2, None)], "id bigint, name string")

    def step(batch, day):
        d = landing.land_batch(batch, root, "geo", "t", day)
        raw = landing.register_raw_table(spark, d, "t")
        version = landing.replace_snapshot(landing.bronze_snapshot(raw, day), root, "t")
        return raw.count(), spark.read.parquet(version)

    d1 = landing.day_directory(root, "geo", "t", dt.date(2025, 1, 5))
    assert d1.endswith("year=2025/month=01/day=05")
    assert step(a, "2025-01-05")[0] == 2
    raw_n, bronze = step(a, "2025-01-05")
    assert raw_n == 4 and bronze.count() == 2
    raw_n, bronze = step(b, "2025-1-5")
    assert raw_n == 6 and bronze.count() == 3
    raw_n, bronze = step(b, "2025-01-06")
    assert raw_n == 2 and bronze.count() == 2
    assert {r.ingestion_date for r in spark.table("bronze.t").collect()} == {dt.date(2025, 1, 6)}
    assert spark.table("bronze.t").columns[-1] == "ingestion_date"


def test_rejected_batches_write_nothing(spark, root):
    empty = spark.createDataFrame([], "id bigint")
    with pytest.raises(ValueError):
        landing.land_batch(empty, root, "geo", "t", "2025-01-05")
    ok = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        landing.land_batch(ok, root, "geo", "t", "2025-13-45")
    import os
    assert not os.path.exists(f"{root}/geo/t")


def test_failed_replace_keeps_old_bronze(spark, root):
    good = spark.createDataFrame([(1, dt.date(2025, 1, 5))], "id bigint, ingestion_date date")
    landing.replace_snapshot(good, root, "keep")
    bad = spark.createDataFrame([(1, "x")], "id bigint, v string").withColumn(
        "ingestion_date", F.lit(dt.date(2025, 1, 6))).withColumn(
        "boom", F.raise_error(F.lit("write fails midway")))
    with pytest.raises(Exception):
        landing.replace_snapshot(bad, root, "keep")
    assert [r.id for r in spark.table("bronze.keep").collect()] == [1]


def test_drift_is_widened(spark, root):
    d = landing.land_batch(spark.createDataFrame([(1, 5)], "id bigint, a bigint"), root, "geo", "d", "2025-02-01")
    landing.land_batch(spark.createDataFrame([(2, 1.5, "x")], "id bigint, a double, b string"),
                       root, "geo", "d", "2025-02-01")
    raw = landing.register_raw_table(spark, d, "d")
    assert dict(raw.dtypes) == {"id": "bigint", "a": "double", "b": "string"}
    assert sorted((r.id, r.a, r.b) for r in raw.collect()) == [(1, 5.0, None), (2, 1.5, "x")]


def test_history_rerun_replaces_one_partition(spark, root):
    d = f"{root}/history"
    two = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "id int, ingestion_date date")
    landing.write_history(two, d)
    landing.write_history(spark.createDataFrame([(9, dt.date(2025, 1, 2))], "id int, ingestion_date date"), d)
    assert sorted(r.id for r in spark.read.parquet(d).collect()) == [1, 9]


@pytest.mark.parametrize("drifting", [False, True])
def test_compaction_keeps_rows_and_files_that_land_meanwhile(spark, root, monkeypatch, drifting):
    def land(i):
        value = float(i) if drifting and i % 2 else i
        kind = "double" if isinstance(value, float) else "bigint"
        return landing.land_batch(spark.createDataFrame([(i, value)], f"id bigint, v {kind}").coalesce(1),
                                  root, "geo", "c", "2025-03-01")

    d = [land(i) for i in range(4)][0]
    reader = landing.register_raw_table(spark, d, "c")
    read, late = landing.read_drifting, [4]

    def read_while_a_file_lands(*args):
        rows = read(*args)
        if late:
            land(late.pop())
        return rows

    monkeypatch.setattr(landing, "read_drifting", read_while_a_file_lands)
    table = landing.compact_day(spark, d, root, "c")
    assert sorted((r.id, r.v) for r in table.collect()) == [(i, i) for i in range(5)]
    assert len(table.inputFiles()) == 1
    # a reader that began before still finds every old file once, perhaps with the late one
    assert sorted(r.id for r in reader.collect()) in ([0, 1, 2, 3], [0, 1, 2, 3, 4])


def test_dotted_names_rejected_and_named(spark, root):
    df = spark.createDataFrame([(1, 2)], "id bigint, `a.b` bigint")
    with pytest.raises(ValueError, match="a.b"):
        landing.land_batch(df, root, "geo", "dots", "2025-01-05")


def test_raw_table_sees_appends_after_refresh(spark, root):
    d = landing.land_batch(spark.createDataFrame([(1,)], "id bigint"), root, "geo", "r", "2025-04-01")
    raw = landing.register_raw_table(spark, d, "r")
    assert raw.count() == 1
    landing.land_batch(spark.createDataFrame([(2,)], "id bigint"), root, "geo", "r", "2025-04-01")
    spark.catalog.refreshTable("raw.r")
    assert spark.table("raw.r").count() == 2


def test_raw_view_shows_appends_after_a_type_conflict(spark, root):
    land = lambda value, kind: landing.land_batch(spark.createDataFrame([(value,)], f"v {kind}"), root, "geo", "w", "2025-04-02")
    land(1, "bigint")
    landing.register_raw_table(spark, land(2.5, "double"), "w")
    assert dict(spark.table("raw.w").dtypes) == {"v": "double"}
    land(3, "bigint")
    assert sorted(r.v for r in spark.table("raw.w").collect()) == [1, 2.5, 3]
    landing.register_raw_table(spark, land("x", "string"), "w")
    assert sorted(r.v for r in spark.table("raw.w").collect()) == ["1", "2.5", "3", "x"]


def test_files_follow_rows_not_tasks(spark, root):
    days = [dt.date(2025, 5, d) for d in (1, 2)]
    rows = spark.createDataFrame([(i, days[i % 10 == 0]) for i in range(1000)], "id long, d date").repartition(8)
    landed = landing.land_by_day(rows, "d", root, "geo", "f", rows_per_file=300)
    assert sum(f.day == days[1] for f in landed) == 1 and 2 <= sum(f.day == days[0] for f in landed) <= 3
    assert spark.read.parquet(*[f.path for f in landed]).count() == 1000


def test_compaction_in_place_replaces_the_small_files(spark, root):
    for i in range(4):
        d = landing.land_batch(spark.createDataFrame([(i,)], "id bigint"), root, "geo", "p", "2025-04-03")
    landing.register_raw_table(spark, d, "p")
    table = landing.compact_day(spark, d, root, "p", in_place=True)
    again = landing.register_raw_table(spark, d, "p")
    for rows in (table, again, spark.read.parquet(d)):
        assert sorted(r.id for r in rows.collect()) == [0, 1, 2, 3] and len(rows.inputFiles()) == 1


def test_values_kept_apart_get_files_of_their_own(spark, root):
    rows = spark.createDataFrame([(i, f"dump/{i % 5}.json", dt.date(2025, 4, 5 + i % 2)) for i in range(40)], "id long, source string, d date")
    landed = landing.land_by_day(rows, "d", root, "geo", "apart", apart="source")
    assert len(landed) == len({f.path for f in landed}) == 10
    found = [{r.id for r in spark.read.parquet(f.path).collect()} for f in landed]
    assert sorted(map(min, found)) == list(range(10)) and all(len({i % 10 for i in ids}) == 1 and len(ids) == 4 for ids in found)
    assert spark.read.parquet(landed[0].path).columns == ["id"]


def test_each_landed_file_has_a_task_of_its_own(spark, root):
    rows = spark.createDataFrame([(i, dt.date(2025, 6, 1 + i % 6)) for i in range(600)], "id long, d date")
    landed = landing.land_by_day(rows, "d", root, "geo", "tasks", rows_per_file=60)
    # Spark begins a file's name with the number of the task that wrote it.
    tasks = {f.path.rsplit("/", 1)[1][:len("part-00000")] for f in landed}
    assert len(tasks) == len(landed) == 12
    assert spark.read.parquet(*[f.path for f in landed]).count() == 600
