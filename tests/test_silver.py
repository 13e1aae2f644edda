"""Publishing by completeness against a loop over sets of ids, and lookup documents with gaps in their names."""

import datetime as dt
import json
import os

from geoloom.plans import silver
from geoloom.plans.history import chosen_per_day
from geoloom.session import new_run_root
from geoloom.sources.tables import municipality_records


def test_snapshots_are_held_until_complete(spark, tmp_path):
    """Made-up deliveries: a partial day, a late day, and days compared with the last published one."""
    sizes = {1: 100, 2: 94, 3: 95, 4: 0, 5: 80, 6: 91}
    source = municipality_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = [(i, f"2025-10-{d}", dt.datetime(2025, 10, d, 23)) for d, n in sizes.items() for i in range(n)] + [
        (i, "2025-10-04", dt.datetime(2025, 10, 5)) for i in range(100)]
    days = spark.createDataFrame(rows * 2, "id long, run_date string, landed_at timestamp_ntz")
    source.limit(0).unionByName(days, allowMissingColumns=True).write.parquet(str(tmp_path / "municipality_records.parquet"))
    got = silver.publish_if_complete(spark, str(tmp_path), new_run_root(spark, "t-publish")).collect()
    day = lambda d: dt.date(2025, 10, d)
    assert [tuple(r) for r in got] == [
        (day(1), 100, 0, 0, True, day(1)), (day(2), 94, 100, 94, False, day(1)), (day(3), 95, 100, 95, True, day(3)),
        (day(4), 0, 95, 0, False, day(3)), (day(5), 80, 95, 80, False, day(3)), (day(6), 91, 95, 91, True, day(6))]
    bronze = spark.table("bronze.municipios")
    assert bronze.count() == 91 and {r[0] for r in bronze.select("ingestion_date").distinct().collect()} == {day(6)}


def test_lookup_documents_keep_the_last_name_and_every_municipality(spark, tmp_path):
    """Made-up municipalities: blank and accented names, one without a state and one that is gone."""
    source = municipality_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = [(1, "Zé", "QA", 1), (1, "Za", "QA", 2), (1, " \u00a0", "QA", 3), (2, "ábaco", "QA", 3), (3, "Abaco", "QA", 3),
            (4, None, "QA", 3), (5, "Lone", None, 3), (6, "Gone", "QA", 2)]
    region = "named_struct('id', 1L, 'nome', 'r', 'mesorregiao', named_struct('id', 1L, 'nome', 'm', 'uf', named_struct(" \
             "'id', 61L, 'sigla', sigla, 'nome', 'u', 'regiao', named_struct('id', 1L, 'sigla', 's', 'nome', 'n'))))"
    days = spark.createDataFrame(rows, "id long, nome string, sigla string, day int").selectExpr(
        "id", "nome", f"{region} AS microrregiao", "'2025-10-0' || day AS run_date")
    source.limit(0).unionByName(days, allowMissingColumns=True).write.parquet(str(tmp_path / "municipality_records.parquet"))
    root = tmp_path / "published"
    got = {r.uf: [tuple(m) for m in r.municipalities] for r in silver.municipality_lookup(spark, str(tmp_path), str(root)).collect()}
    assert got == {"QA": [(3, "Abaco"), (2, "ábaco"), (1, "Za"), (4, None)], None: [(5, "Lone")]}
    written = [json.loads(line) for path in root.rglob("*.json") for line in path.read_text().splitlines()]
    assert len(written) == len([*root.rglob("*.json")]) == 2


def test_the_last_delivery_of_a_day_is_chosen_in_one_shuffle(spark):
    """Made-up deliveries: later ones win, then later files, then smaller values with nulls last."""
    rows = [(1, 1, 1, "b", "x"), (1, 1, 2, "a", "y"), (1, 1, 2, "b", None), (1, 1, 2, "b", "z"), (1, 2, None, "b", "x"), (None, 1, 1, "a", "n")]
    flat = spark.createDataFrame(rows, "id long, run_day int, landed_at int, delivery_file string, nome string")
    chosen = chosen_per_day(flat)
    assert chosen._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in chosen.collect()} == {(1, "z", 1), (1, "x", 2), (None, "n", 1)}
