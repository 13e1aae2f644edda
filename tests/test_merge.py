"""The kept current table equals the one-pass table, skips merged dates and goes on with new ones."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from geoloom.operators import merge
from geoloom.plans import history
from geoloom.plans.records import flat_clean, valid_dated
from geoloom.sources.tables import municipality_records
from tests.compare import norm


def rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def first_days(spark):
    """The dump's first six valid dates, and its rows of those dates."""
    dump = valid_dated(municipality_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")))
    days = sorted(r[0] for r in dump.select("run_day").distinct().collect())[:6]
    return days, dump.where(F.col("run_day").isin(days))


def test_merge_one_date_at_a_time(spark, first_days, tmp_path):
    days, dump = first_days
    flat, table = flat_clean(dump), str(tmp_path / "current")
    chosen = history.chosen_per_day(flat)
    # stop after three dates, then resume with all six; the first three are skipped
    merge.merge_days(spark, table, chosen, days=days[:3])
    state = merge.merge_days(spark, table, chosen, days=days)
    want = history.merge_into_current_frame(flat)
    assert merge.merged_dates(spark, table).count() == 6
    assert rows(state, want.columns) == rows(want, want.columns)
    assert not merge.merge_day(spark, table, days[0], chosen.where(F.col("run_day") == days[0]).drop("run_day"))


def test_first_load_then_new_dates(spark, first_days, tmp_path):
    days, dump = first_days
    table, stored = str(tmp_path / "current"), str(tmp_path / "municipality_records.parquet")
    dump.where(F.col("run_day").isin(days[:4])).drop("run_day").write.parquet(stored)
    history.update_current_table(spark, str(tmp_path), table)
    assert {r.version for r in merge.merged_dates(spark, table).collect()} == {1}
    dump.where(F.col("run_day").isin(days[4:])).drop("run_day").write.mode("append").parquet(stored)
    want = history.merge_into_current_frame(flat_clean(dump))
    for _ in range(2):  # the second call finds nothing to merge
        state = history.update_current_table(spark, str(tmp_path), table)
        assert rows(state, want.columns) == rows(want, want.columns)
        assert sorted(r.version for r in merge.merged_dates(spark, table).collect()) == [1, 1, 1, 1, 2, 3]


@pytest.mark.parametrize("order", [*itertools.permutations([1, 2, 3])])
def test_dates_may_arrive_in_any_order(spark, tmp_path, order):
    """Made-up records: one id is new on the second date, one missing there, one gone on the third."""
    held = {1: {1: "a1", 2: "b1", 3: "c1"}, 2: {1: "a2", 3: "c2", 4: "d2"}, 3: {1: "a3", 2: "b3"}}
    day = lambda n: dt.date(2025, 10, n)
    for n in order:
        merge.merge_day(spark, str(tmp_path), day(n), spark.createDataFrame([*held[n].items()], "id long, nome string"))
    got = sorted(tuple(r) for r in merge.current_version(spark, str(tmp_path)).collect())
    assert got == [(1, "a3", day(1), day(3), False), (2, "b3", day(1), day(3), False),
                   (3, "c2", day(1), day(2), True), (4, "d2", day(2), day(2), True)]
