"""The REST ingestion path on the sf0.01 tables: outcomes, landing and refresh."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from geoloom.plans import ingest
from geoloom.session import new_run_root
from geoloom.sources.rest import fetch_live, small_shuffle_reads


def test_ingest_lands_only_accepted(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = new_run_root(spark, "test-ingest")
    out = ingest.ingest(spark, d, root)
    keys = out.groupBy("endpoint_id", "run_date", "run_no").count().where("count > 1")
    assert keys.count() == 0
    landed = out.where(F.col("outcome") == "landed").groupBy("table_name").agg(F.sum("rows_landed").alias("n"))
    for r in landed.collect():
        got = spark.read.parquet(f"{root}/geo/{r.table_name}").count()
        assert got == r.n
    assert out.where((F.col("outcome") != "landed") & (F.col("rows_landed") != 0)).count() == 0


def test_refresh_counts_and_catch_up_agree(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    one = {r.table_name: (r.landed_batches, r.raw_rows, r.bronze_rows)
           for r in ingest.refresh_tables(spark, d, new_run_root(spark, "t-refresh"), "2025-10-15").collect()}
    allr = ingest.catch_up(spark, d, new_run_root(spark, "t-catchup"))
    day = {r.table_name: (r.landed_batches, r.raw_rows, r.bronze_rows)
           for r in allr.where(F.col("run_date") == "2025-10-15").collect()}
    assert one == day
    assert spark.table("bronze.estados").select("ingestion_date").distinct().count() == 1


@pytest.fixture
def small_log(spark, tmp_path):
    """A made-up fetch log: odd payloads, two days, one table."""
    def write(*bodies, first=0):
        rows = [(first + i, 1, day, dt.datetime(2025, 1, 1, 0, i), 1, 200, body) for i, (day, body) in enumerate(bodies)]
        spark.createDataFrame(rows, "fetch_id long, endpoint_id long, run_date string, requested_at timestamp, attempt int, "
                              "status_code int, body string").write.mode("append").parquet(str(tmp_path / "fetches.parquet"))
        if not first:
            spark.createDataFrame([(1, "/v1/small_places")], "endpoint_id long, path string").write.parquet(
                str(tmp_path / "endpoints.parquet"))
        return str(tmp_path)
    return write


def test_payload_columns_named_like_the_day_directories_are_landed(spark, small_log):
    d = small_log(("2025-01-01", '[{"id": 12345678901234567890, "year": 7}]'), ("2025-01-02", '[{"id": 2, "day": "x"}]'))
    root = new_run_root(spark, "t-parts")
    assert {r.outcome for r in ingest.ingest(spark, d, root).collect()} == {"landed"}
    first = spark.read.parquet(f"{root}/geo/small_places/year=2025/month=01/day=01").first()
    assert (int(first["id"]), first["year"]) == (12345678901234567890, 7)
    second = ingest.catch_up(spark, d, new_run_root(spark, "t-parts"))
    assert {(str(r.run_date), r.raw_rows, r.bronze_rows) for r in second.collect()} == {("2025-01-01", 1, 1), ("2025-01-02", 1, 1)}


def test_catch_up_again_reports_all_dates_and_lands_only_new_ones(spark, small_log):
    d = small_log(("2025-01-01", '[{"id": 1}, {"id": 1}]'), ("2025-01-02", '{"id": 2.5}'))
    root = new_run_root(spark, "t-again")
    report = lambda: sorted((str(r.run_date), r.landed_batches, r.raw_rows, r.bronze_rows) for r in ingest.catch_up(spark, d, root).collect())
    first = report()
    assert first == [("2025-01-01", 1, 2, 1), ("2025-01-02", 1, 1, 1)]
    assert report() == first
    small_log(("2025-1-3", '{"id": "text"}'), first=10)
    assert report() == [*first, ("2025-01-03", 1, 1, 1)]
    assert str(spark.table("bronze.small_places").first()["ingestion_date"]) == "2025-01-03"


def test_catch_up_lands_dates_that_a_stopped_run_left_unfinished(spark, small_log, monkeypatch):
    d = small_log(("2025-01-01", '[{"id": 1, "year": 7}, {"id": 2, "year": 8}]'), ("2025-01-02", '{"id": 3, "year": 9}'))
    root = new_run_root(spark, "t-stopped")
    os.makedirs(f"{root.removeprefix('file:')}/geo/small_places/year=2025/month=01/day=02/_temporary")
    land = ingest.landing.land_by_day

    def stopped(rows, *where):
        land(rows.where("id = 1"), *where)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest.landing, "land_by_day", stopped)
        with pytest.raises(ExceptionGroup):
            ingest.catch_up(spark, d, root)
    found = {(str(r.run_date), r.raw_rows) for r in ingest.catch_up(spark, d, root).collect()}
    assert found == {("2025-01-01", 2), ("2025-01-02", 1)}


def test_each_date_has_the_types_of_its_own_records(spark, small_log):
    """Made-up bodies: a text on one date doesn't part equal numbers of another."""
    d = small_log(("2025-01-01", '[{"v": 1}, {"v": 1.0}]'), ("2025-01-02", '[{"v": 1}, {"v": 1.0}, {"v": "x"}]'), ("2025-01-03", "[]"))
    both = {str(r.run_date): (r.raw_rows, r.bronze_rows) for r in ingest.catch_up(spark, d, new_run_root(spark, "t-types")).collect()}
    assert both == {"2025-01-01": (2, 1), "2025-01-02": (3, 3)}
    for day, counts in both.items():
        own = ingest.refresh_tables(spark, d, new_run_root(spark, "t-types"), day).first()
        assert (own.raw_rows, own.bronze_rows) == counts


def test_idle_catch_up_reads_no_body(spark, small_log, monkeypatch):
    d = small_log(("2025-01-01", '[{"id": 1}]'), ("2025-01-02", "not json"))
    root = new_run_root(spark, "t-idle")
    first = ingest.catch_up(spark, d, root).collect()
    monkeypatch.setattr(ingest, "parse_runs", lambda runs: pytest.fail("a body was parsed"))
    assert ingest.catch_up(spark, d, root).collect() == first


def test_live_responses_are_landed(spark, tmp_path):
    # scripted server responses standing in for HTTP; no network is used
    script = {"https://h.test/v1/places": (200, b'[{"id": 1, "in": {"id": 7}}, {"id": 2}]', 2),
              "https://h.test/v1/broken?view=flat": (200, b'[{"id": 1', 1),
              "https://h.test/v1/gone": (404, None, 1)}
    targets = spark.createDataFrame([(1, "https://h.test/v1/", "/places"), (2, "https://h.test/v1", "broken?view=flat"),
                                     (3, "https://h.test/v1", "gone")], "endpoint_id long, base_url string, path string")
    root = str(tmp_path)
    with pytest.raises(ValueError):
        ingest.ingest_live(targets, "2025-13-45", root)
    out = {r.endpoint_id: r for r in ingest.ingest_live(
        targets, "2025-01-05", root, lambda: lambda url, policy: script[url]).collect()}
    assert {i: (r.outcome, r.attempts, r.rows_landed) for i, r in out.items()} == {
        1: ("landed", 2, 2), 2: ("malformed", 1, 0), 3: ("http_error", 1, 0)}
    assert out[1].directory == f"{root}/geo/places/year=2025/month=01/day=05"
    assert out[2].directory is None and out[3].directory is None
    assert sorted(tuple(r) for r in spark.read.parquet(out[1].directory).select("id", "in_id").collect()) == [(1, 7), (2, None)]


def test_one_endpoint_again_gives_its_own_copy(spark, tmp_path):
    # scripted server responses standing in for HTTP; no network is used
    targets = spark.createDataFrame([(1, "https://h.test", "v1/places")], "endpoint_id long, base_url string, path string")
    load = lambda body: ingest.ingest_endpoint_day(targets, "2025-1-5", str(tmp_path), lambda: lambda url, policy: (200, body, 1))
    for _ in range(2):
        assert sorted(map(tuple, load(b'[{"id": 1}, {"id": 1}]').collect())) == [(1, "geo/places/year=2025/month=01/day=05")] * 2
    assert load(b'[{"id": 1}, 7]') is None
    assert spark.read.parquet(f"{tmp_path}/geo/places/year=2025/month=01/day=05").count() == 4


def test_no_host_gets_more_requests_at_once_than_allowed(spark, tmp_path):
    def slow_server():
        def get(url, policy):
            host, start = url.split("/")[2], time.monotonic()
            time.sleep(0.05)
            (tmp_path / uuid.uuid4().hex).write_text(f"{host} {start} {time.monotonic()}")
            return 200, b"\xff not UTF-8", 1
        return get

    urls = [(f"https://h{i % 3}.test/{i}",) for i in range(60)]
    got = fetch_live(spark.createDataFrame(urls, "url string").repartition(8), slow_server, max_concurrency=2)
    assert {bytes(r.b) for r in got.select(F.col("body").cast("binary").alias("b")).collect()} == {b"\xff not UTF-8"}
    calls = [(h, float(a), float(b)) for h, a, b in (f.read_text().split() for f in tmp_path.iterdir())]
    assert len(calls) == 60
    assert max(sum(h == host and a <= start < b for h, a, b in calls) for host, start, _ in calls) <= 2


def test_quarantined_bodies_are_kept_byte_for_byte(spark, small_log):
    good, broken, empty = '[{"id": 1}]', '[{"id": 1}] é\ttrailing \n', "  [ ] "
    d = small_log(("2025-01-01", good), ("2025-01-01", broken), ("2025-01-02", empty))
    root = new_run_root(spark, "t-quarantine")
    listed = {r.fetch_id: (r.reason, r.body_bytes) for r in ingest.quarantine_bad_payloads(spark, d, root).collect()}
    assert listed == {1: ("malformed", len(broken.encode())), 2: ("empty", len(empty.encode()))}
    kept = {r.fetch_id: r.body for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert kept == {1: broken, 2: empty}


def test_ingested_bodies_are_not_checked_again(spark, small_log):
    good, broken = '[{"id": 1}]', '[{"id": 1}] trailing'
    # made-up log: the last two bodies come on a date that does not exist, so no ingest reads them
    d = small_log(("2025-01-01", good), ("2025-01-01", broken), ("2025-02-30", broken), ("2025-02-30", good))
    root = new_run_root(spark, "t-quarantine")
    found = ingest.quarantine_bad_payloads(spark, d, root, ingest.ingest(spark, d, root))
    assert {r.fetch_id: r.reason for r in found.collect()} == {1: "malformed", 2: "malformed"}
    assert {r.fetch_id for r in spark.read.parquet(f"{root}/*/verdicts").collect()} == {2, 3}


def test_responses_stay_in_many_parts_while_runs_are_numbered(spark, tmp_path):
    # made-up responses, far too small for Spark to keep their shuffle partitions apart by itself
    log = [(n, n % 40, "2025-10-05", 1, dt.datetime(2025, 10, 5, 3, n % 60), 200, "[]") for n in range(200)]
    spark.createDataFrame(log, "fetch_id long, endpoint_id long, run_date string, attempt int, requested_at timestamp, "
                               "status_code int, body string").write.parquet(f"{tmp_path}/fetches.parquet")
    spark.createDataFrame([(n, f"locais/t{n}") for n in range(40)], "endpoint_id long, path string").write.parquet(
        f"{tmp_path}/endpoints.parquet")
    runs = ingest.endpoint_runs(spark, str(tmp_path))
    assert runs.count() == 200
    assert runs.rdd.getNumPartitions() >= 3 * spark.sparkContext.defaultParallelism


def test_records_are_joined_in_small_tasks_while_they_land(spark, tmp_path):
    spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text")).write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    tasks = lambda: records.groupBy("text").count().rdd.getNumPartitions()
    before = tasks()
    with pytest.raises(ZeroDivisionError), small_shuffle_reads(records):
        assert tasks() >= 2 * before
        raise ZeroDivisionError
    assert tasks() == before
