"""Jobs without exact SQL: error bounds, held-out accuracy, forecast skill, live fetch."""

import bisect
import os
import re

import pytest
from pyspark.sql import functions as F

from geoloom.plans import forecast, history, mentions, tasks
from geoloom.sources.rest import RetryPolicy, fetch_live
from geoloom.sources.tables import municipality_records, place_mentions, task_runs


def sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_approx_distinct_within_two_percent(spark):
    d = sf("sf0.1")
    approx = {r.run_date: r.approx_ids for r in history.approx_distinct_ids_per_day_query(spark, d).collect()}
    exact = {r.run_date: r.municipalities for r in
             history.municipalities_per_state_daily_query(spark, d).groupBy("run_date")
             .agg(F.sum("municipalities").alias("municipalities")).collect()}
    recs = history.valid_dated(municipality_records(spark, d)).groupBy("run_day").agg(
        F.count_distinct("id").alias("n")).collect()
    exact = {r.run_day: r.n for r in recs}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_heavy_states_bounds(spark):
    d = sf("sf0.1")
    got = {r.uf_id: r.approx_rows for r in history.approx_heavy_states_query(spark, d).collect()}
    st = history.state_of(municipality_records(spark, d)).where("uf_id IS NOT NULL")
    exact = {r.uf_id: r["count"] for r in st.groupBy("uf_id").count().collect()}
    n = sum(exact.values())
    for k, v in exact.items():
        if v >= 0.05 * n:
            assert k in got
        if v < 0.04 * n:
            assert k not in got
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_matcher_held_out(spark, folder):
    d = sf(folder)
    p = mentions.place_mention_matcher_query(spark, d)
    held = place_mentions(spark, d).where(F.col("label_municipio_id").isNotNull() & (F.col("mention_id") % 5 == 0))
    r = held.join(p, "mention_id").agg(
        F.avg(F.col("municipio_id").isNotNull().cast("double")).alias("coverage"),
        F.avg(F.when(F.col("municipio_id").isNotNull(),
                     (F.col("municipio_id") == F.col("label_municipio_id")).cast("double"))).alias("precision")).first()
    assert r.coverage >= 0.85 and r.precision >= 0.90


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_prior(spark, folder):
    q = forecast.forecast_quality(spark, sf(folder)).first()
    assert q.mse <= q.baseline_mse


def test_clusters_are_components(spark):
    d = sf("sf0.01")
    c = mentions.mention_clusters_query(spark, d)
    assert c.count() == place_mentions(spark, d).count()
    bad = c.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s"),
                                      F.min("mention_id").alias("m")).where("n <> s OR m <> cluster_id")
    assert bad.count() == 0


def test_fetch_live_with_scripted_transport(spark):
    # scripted server responses standing in for HTTP; no network is used
    script = {"https://example.test/v1/geo/states": (200, '[{"id":1}]', 3),
              "https://example.test/v1/geo/missing": (404, None, 1)}

    def factory():
        def get(url, policy):
            return script[url]
        return get

    reqs = spark.createDataFrame([(1, "https://example.test/v1/geo/states"), (2, "https://example.test/v1/geo/missing")],
                                 "endpoint_id long, url string")
    out = {r.endpoint_id: (r.final_status, r.ok, r.attempts, r.body)
           for r in fetch_live(reqs, factory, RetryPolicy(), max_concurrency=2).collect()}
    assert out == {1: (200, True, 3, '[{"id":1}]'), 2: (404, False, 1, None)}


def test_fetch_and_store_requests_once(spark, tmp_path):
    # scripted server responses standing in for HTTP; no network is used
    calls = tmp_path / "calls"
    calls.mkdir()

    def factory():
        def get(url, policy):
            import uuid
            (calls / uuid.uuid4().hex).write_text(url)
            return 200, '{"id":1}', 1
        return get

    urls = [(i, f"https://h{i % 2}.example.test/v1/x/{i}") for i in range(10)]
    reqs = spark.createDataFrame(urls, "endpoint_id long, url string")
    from geoloom.sources.rest import fetch_and_store
    stored = fetch_and_store(reqs, str(tmp_path / "responses"), factory, max_concurrency=2)
    assert stored.count() == 10 and stored.where("ok").count() == 10
    assert stored.count() == 10
    assert len(list(calls.iterdir())) == 10


def assert_quantiles(got, groups, shares):
    """Each reported value occurs in its group, at a rank within 1% of the exact quantile's."""
    assert {key: n for key, (n, _) in got.items()} == {key: len(values) for key, values in groups.items()}
    for key, (n, quantiles) in got.items():
        values = sorted(groups[key])
        for share, value in zip(shares, quantiles):
            first, after = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            assert first < after and first - 0.01 * n - 1 <= share * n <= after + 0.01 * n + 1


def test_task_duration_quantiles_rank_error(spark):
    d, groups = sf("sf0.01"), {}
    for r in task_runs(spark, d).where("ended_at is not null").select("task_id", "started_at", "ended_at").collect():
        groups.setdefault(re.sub(r"_[0-9]+$", "", r.task_id), []).append((r.ended_at - r.started_at).total_seconds())
    got = {r.family: (r.tries, (r.p50, r.p90, r.p99)) for r in tasks.task_duration_quantiles_query(spark, d).collect()}
    assert_quantiles(got, groups, (0.5, 0.9, 0.99))
