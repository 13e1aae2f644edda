"""Streaming jobs: results equal the batch jobs and a restart neither loses nor repeats rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from geoloom.plans import dump, history, mentions
from geoloom.session import new_run_root
from geoloom.sources.tables import municipality_records
from geoloom.streaming import jobs
from tests.compare import norm


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_dedupe_restart_emits_nothing_twice(spark):
    d = data("odd")
    root = new_run_root(spark, "t-dedupe")
    out = jobs.dedupe_dump(spark, d, root)
    first = spark.read.parquet(out).count()
    jobs.dedupe_dump(spark, d, root)  # same checkpoint: nothing new to read
    assert spark.read.parquet(out).count() == first == municipality_records(spark, d).distinct().count()


def test_landing_restart_does_not_double(spark):
    d = data("odd")
    root = new_run_root(spark, "t-stream-land")
    jobs.dump_to_landing(spark, d, root)
    once = rows(dump.read_landing_counts(spark, root))
    jobs.dump_to_landing(spark, d, root)
    assert rows(dump.read_landing_counts(spark, root)) == once
    bad = spark.read.parquet(f"{root}/quarantine/{dump.TABLE}")
    valid = history.valid_dated(municipality_records(spark, d)).count()
    assert bad.count() == municipality_records(spark, d).count() - valid


def test_current_by_id_restart_and_equality(spark):
    d = data("odd")
    root = new_run_root(spark, "t-current")
    table = jobs.current_by_id(spark, d, root)
    jobs.current_by_id(spark, d, root)
    got = jobs.read_current(spark, table)
    want = history.latest_record_per_id_query(spark, d)
    assert rows(got, want.columns) == rows(want)


def test_canonical_names_are_spellings(spark):
    d = data("odd")
    c = mentions.canonical_municipality_names_query(spark, d)
    assert c.groupBy("id").count().where("count > 1").count() == 0
    ids = municipality_records(spark, d).where(F.col("nome").isNotNull()).select("id").distinct().count()
    assert c.count() == ids
    from geoloom.functions.names import nfc_text
    spellings = {}
    for r in municipality_records(spark, d).select("id", "nome").distinct().collect():
        if r.nome is not None:
            spellings.setdefault(r.id, set()).add(nfc_text(r.nome))
    for r in c.collect():
        assert r.canonical_name in spellings[r.id]


def test_table_of_several_files_in_several_batches(spark, tmp_path):
    whole = municipality_records(spark, data("odd"))
    whole.repartition(3).write.parquet(str(tmp_path / "municipality_records.parquet"))
    d, root = str(tmp_path), new_run_root(spark, "t-files")
    assert rows(spark.read.parquet(jobs.dedupe_dump(spark, d, root))) == rows(whole.distinct())
    seen = []
    query = (jobs.stream_table(spark, d, "municipality_records", max_files_per_trigger=1).writeStream
             .foreachBatch(lambda df, number: seen.append(df.count())).option("checkpointLocation", f"{root}/batches")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 3 and sum(seen) == whole.count()


def test_daily_counts_drop_rows_later_than_the_watermark(spark, tmp_path):
    table = str(tmp_path / "municipality_records.parquet")
    columns = "id bigint, run_date string, landed_at timestamp_ntz"

    def deliver(*delivered):
        made = [(i, run_date, dt.datetime.fromisoformat(at)) for i, run_date, at in delivered]
        spark.createDataFrame(made, columns).coalesce(1).write.mode("append").parquet(table)
        jobs.daily_counts_with_watermark(spark, str(tmp_path), root)

    root = new_run_root(spark, "t-counts")
    # municipality 1 lands on two days: two rows, one municipality
    deliver((1, "2025-10-01", "2025-10-01T05:00:00"), (2, "2025-10-01", "2025-10-01T05:00:00"),
            (1, "2025-10-1", "2025-10-02T05:00:00"), (3, "2025-13-45", "2025-10-02T05:00:00"))
    deliver((1, "2025-10-09", "2025-10-09T05:00:00"))
    deliver((4, "2025-10-01", "2025-10-01T06:00:00"), (1, "2025-10-20", "2025-10-20T05:00:00"))
    got = {r.run_date: (r.rows, r.municipalities)
           for r in jobs.read_daily_counts(spark, f"{root}/daily_counts").collect()}
    assert got == {dt.date(2025, 10, 1): (2 + 1, 2), dt.date(2025, 10, 9): (1, 1)}
