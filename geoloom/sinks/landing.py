"""Landing, raw tables and bronze snapshots on any Hadoop-compatible file system.

Layout::

    <root>/<system>/<table>/year=YYYY/month=MM/day=DD/part-*.snappy.parquet   landing
    raw.<table>      external table over one landing day directory
    <root>/bronze/<table>/<version>/ingestion_date=YYYY-MM-DD/...                bronze
    bronze.<table>   view over the current bronze version

Landing is append-only: Spark names every file with the job's unique id, so a
rerun adds files and never replaces one. Date parts live in the directory
names only. Bronze is replaced by writing a complete new version directory
and then re-pointing the ``bronze.<table>`` view in one catalog operation, so
readers see either the whole old snapshot or the whole new one, and a failed
write leaves the old snapshot readable.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions.dates import day_parts, to_run_date

PARTS = ("year", "month", "day")
#: Name of the day column on the way to the files, which clean names never equal.
DAY = "run day"
#: Rows of a landed file; flat feed records take 50 to 100 bytes each when compressed.
ROWS_PER_FILE = 1_500_000


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def day_directory(root: str, system: str, table: str, day: _dt.date) -> str:
    """Zero-padded landing directory of one table and day."""
    y, m, d = day_parts(day)
    return f"{root.rstrip('/')}/{system}/{table}/year={y}/month={m}/day={d}"


def table_root(root: str, system: str, table: str) -> str:
    return f"{root.rstrip('/')}/{system}/{table}"


def landed_days(spark: SparkSession, root: str, system: str, table: str) -> list[_dt.date]:
    """Days that have landed files, from a listing alone; a stopped write can leave a directory without any."""
    fs, pattern = _fs(spark, f"{table_root(root, system, table)}/year=*/month=*/day=*/*.parquet")
    found = {status.getPath().getParent().toString() for status in fs.globStatus(pattern) or []}
    return sorted(_dt.date(*map(int, re.findall(r"=(\d+)", directory)[-3:])) for directory in found)


def move_days(spark: SparkSession, staged: str, root: str, system: str, table: str) -> None:
    """Move the days of a table that landed under ``staged`` to ``root``, each directory in one step.

    A day thus shows with all its files or not at all. A directory without
    landed files that is in the way is put aside under ``staged``.
    """
    landed = {*landed_days(spark, root, system, table)}
    for day in landed_days(spark, staged, system, table):
        if day in landed:
            raise FileExistsError(f"{table} has landed files for {day} already")
        fs, source = _fs(spark, day_directory(staged, system, table, day))
        _, target = _fs(spark, day_directory(root, system, table, day))
        _, aside = _fs(spark, day_directory(f"{staged}/aside", system, table, day))
        for old, new in ((target, aside), (source, target)):
            if fs.exists(old):
                fs.mkdirs(new.getParent())
                if not fs.rename(old, new):
                    raise OSError(f"could not move {old} to {new}")


@dataclass(frozen=True)
class LandedFile:
    """A file that one landing call wrote, and the day it holds."""

    day: _dt.date
    path: str


def schema_tag(schema: T.StructType) -> str:
    """Short name of a schema's columns and types, which is part of the names of landed files."""
    return hashlib.sha1("\n".join(f"{f.name} {f.dataType.simpleString()}" for f in schema).encode()).hexdigest()[:12]


def land_batch(df: DataFrame, root: str, system: str, table: str,
               run_date: str | _dt.date) -> str:
    """Append one validated batch under its zero-padded day directory; return the directory.

    The run date must name a real date and the batch must have rows and
    columns; otherwise nothing is written and ``ValueError`` is raised.
    """
    from geoloom.operators.columns import check_batch

    day = to_run_date(run_date)
    check_batch(df)
    land_by_day(df.withColumn(DAY, F.lit(day)), DAY, root, system, table)
    return day_directory(root, system, table, day)


def land_by_day(df: DataFrame, day_col: str, root: str, system: str, table: str, *,
                rows_per_file: int = ROWS_PER_FILE, apart: str | None = None, counted: DataFrame | None = None) -> list[LandedFile]:
    """Append many batches in one write job, one batch per value of ``day_col`` (DATE).

    Rows whose day is null (no real run date) are rejected and not written.
    Rows are counted per day first, so each day gets as many files as its rows
    need, however many tasks read them. Each file has a task of its own, so no task
    sorts several large days. The job writes to a folder of its own;
    its files then move to their day directories, each in one step, under names
    that tell their schema. The day column itself is not stored in the files.
    With ``apart``, a column that is not stored either, the rows of each of its values
    get files of their own, as if every value had been appended by itself.
    ``counted`` holds the same rows before costly columns were added, to count them there.
    Returns the files that this call landed.
    """
    spark = df.sparkSession
    rows = df.where(F.col(_ident(day_col)).isNotNull()).withColumnRenamed(day_col, DAY)
    own = [apart] if apart else []
    payload = [F.col(_ident(c)) for c in rows.columns if c not in (DAY, *own)]
    # one row per day: bounded by the calendar, not by the data
    counts = (rows if counted is None else counted.withColumnRenamed(day_col, DAY)).groupBy(DAY).count().where(F.col(DAY).isNotNull()).collect()
    days, n_files = [], 0
    for day, n in sorted(counts):
        days.append((day, n_files, -(-n // rows_per_file)))
        n_files += days[-1][-1]
    if not days:
        return []
    files = F.broadcast(spark.createDataFrame(days, f"{_ident(DAY)} date, `first file` long, `files of day` long"))
    part = F.col("first file") + F.pmod(F.xxhash64(*(own or payload)), F.col("files of day"))
    staged = f"{root.rstrip('/')}/unfinished/{uuid.uuid4().hex}"
    (rows.join(files, DAY).repartitionById(n_files, part.cast("int")).select(*payload, DAY, *own)
     .write.option("compression", "snappy").option("maxRecordsPerFile", 2 * rows_per_file).partitionBy(DAY, *own).parquet(staged))
    tag = schema_tag(rows.drop(DAY, *own).schema)
    fs, pattern = _fs(spark, f"{staged}/*/{'*/' * len(own)}*.parquet")
    landed = []
    for n, status in enumerate(fs.globStatus(pattern) or []):
        source = status.getPath()
        directory = source.getParent().getParent() if apart else source.getParent()
        day = _dt.date.fromisoformat(directory.getName()[-10:])
        name = source.getName().removesuffix(".snappy.parquet").replace(".", "-")
        if apart:
            # A task gives its files for several values one name.
            name = f"{name}-{n}"
        _, target = _fs(spark, f"{day_directory(root, system, table, day)}/{name}.{tag}.snappy.parquet")
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
        landed.append(LandedFile(day, target.toString()))
    return landed


# --- reading landed days with schema drift ---------------------------------

_NUMERIC_RANK = {T.IntegerType: 1, T.LongType: 2, T.FloatType: 3, T.DoubleType: 4}


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two landed column types.

    Integers widen to the longer one, other numbers to double, and all else to string.
    """
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        if max(ra, rb) <= 2:
            return T.LongType()
        return T.DoubleType()
    if isinstance(a, T.DecimalType) and rb or isinstance(b, T.DecimalType) and ra:
        return T.DoubleType() if max(ra or 0, rb or 0) > 2 else T.DecimalType(38, 0)
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def schema_groups(spark: SparkSession, directory: str) -> list[tuple[str, T.StructType]]:
    """Landed files of a directory in groups that agree on types: a path pattern and the schema of each.

    Landed names tell which files share a schema; files of other writers are groups of
    their own. Footers are read by executors, one job per group.
    """
    fs, pattern = _fs(spark, f"{directory}/*.parquet")
    found = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        tag = re.fullmatch(r"[^.]+\.([0-9a-f]{12})\.snappy\.parquet", path.getName())
        found[f"{directory}/*.{tag[1]}.snappy.parquet" if tag else path.toString()] = None
    return [(group, spark.read.parquet(group).schema) for group in found]


def _conflict(error: Exception) -> bool:
    return "MERGE" in str(error).upper()


def _common_types(groups: list[tuple[str, T.StructType]]) -> T.StructType:
    """Every column of the groups, with a type that holds the values of all of them."""
    types: dict[str, T.DataType] = {}
    for _, schema in groups:
        for f in schema:
            types[f.name] = widen(types[f.name], f.dataType) if f.name in types else f.dataType
    return T.StructType([T.StructField(n, t) for n, t in types.items()])


def _casts(schema: T.StructType, common: T.StructType) -> str:
    """SQL that brings rows of one schema to the common one."""
    value = lambda name: _ident(name) if name in schema.names else "NULL"
    return ", ".join(f"CAST({value(t.name)} AS {t.dataType.simpleString()}) AS {_ident(t.name)}" for t in common)


def _union(groups: list[tuple[str, T.StructType]]) -> str:
    """Query over the files of all groups under their common types."""
    common = _common_types(groups)
    return " UNION ALL ".join(f"SELECT {_casts(schema, common)} FROM parquet.`{path}`" for path, schema in groups)


def read_drifting(spark: SparkSession, directory: str) -> DataFrame:
    """All rows of all Parquet files in a directory, read by column name.

    Files may differ in columns: absent columns read as null, and a column that
    is bigint in one file and double in another reads as double. The fast path
    is Spark's ``mergeSchema``; when types conflict, the files of each schema are
    read together, cast to the widened schema and unioned.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(directory)
    except Exception as error:
        if not _conflict(error):
            raise
    return spark.sql(_union(schema_groups(spark, directory)))


def _day_of_file() -> Column:
    """The day that a landed file's directory names."""
    part = lambda name: F.regexp_extract("_metadata.file_path", rf"/{name}=(\d+)/", 1).cast("int")
    return F.make_date(*map(part, PARTS))


def read_days(spark: SparkSession, root: str, system: str, table: str, days: list[_dt.date]) -> list[DataFrame]:
    """Rows of landed days with their day in the column ``DAY``, one DataFrame for all days that share a schema.

    A day's values thus keep its own types, whatever other days hold.
    """
    alike: dict[tuple[str, ...], list[_dt.date]] = {}
    for day in days:
        names = _files(spark, day_directory(root, system, table, day))
        alike.setdefault(tuple(sorted({n.split(".")[-3] for n in names})), []).append(day)
    found = []
    for tags, own in alike.items():
        directories = [day_directory(root, system, table, day) for day in own]
        if len(tags) == 1:
            found.append(spark.read.parquet(*directories).select("*", _day_of_file().alias(DAY)))
        else:
            found += [read_drifting(spark, d).withColumn(DAY, F.lit(day)) for d, day in zip(directories, own, strict=True)]
    return found


def _drop_any(spark: SparkSession, database: str, table: str) -> None:
    """Drop a table or view definition (never its files: tables here are external)."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    what = "VIEW" if kind == "VIEW" else "TABLE"
    spark.sql(f"DROP {what} IF EXISTS {_ident(database)}.{_ident(table)}")


def register_raw_table(spark: SparkSession, directory: str, table: str,
                       database: str = "raw") -> DataFrame:
    """Expose every file of one landing day directory as ``<database>.<table>``.

    Duplicates are kept and no partition columns are added. The namespace is
    created if absent and an older definition of the table is replaced. When
    the files agree on types the table is an external Parquet table read with
    ``mergeSchema``, so ``REFRESH TABLE`` picks up files appended after
    registration. When a column's type differs between files, the table is a
    view that reads the files of each schema by a pattern and casts them to the
    widened types, so it shows files that are appended with any of those schemas;
    one with yet another schema shows once the day is registered anew.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    name = f"{_ident(database)}.{_ident(table)}"
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(directory).schema
        _drop_any(spark, database, table)
        spark.catalog.createTable(f"{database}.{table}", path=directory, source="parquet",
                                  schema=schema, mergeSchema="true")
        return spark.table(name)
    except Exception as error:
        if not _conflict(error):
            raise
    query = _union(schema_groups(spark, directory))
    _drop_any(spark, database, table)
    spark.sql(f"CREATE VIEW {name} AS {query}")
    return spark.table(name)


# --- bronze ------------------------------------------------------------------

def bronze_snapshot(raw: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """The distinct rows of a raw table (nulls equal, text exact) plus ``ingestion_date`` last."""
    from geoloom.operators.columns import distinct_rows, stamp_ingestion_date

    return stamp_ingestion_date(distinct_rows(raw), run_date)


def replace_snapshot(df: DataFrame, root: str, table: str, database: str = "bronze") -> str:
    """Replace ``<database>.<table>`` with ``df``, partitioned by ``ingestion_date``.

    The new snapshot is written in full to a fresh version directory first; only
    after the write commits is the table's view re-pointed, in one catalog
    operation. A failed write therefore leaves the previous snapshot in place
    and readable. Older versions are left on disk for readers still using them.
    Returns the version directory.
    """
    if "ingestion_date" not in df.columns:
        raise ValueError("a bronze snapshot needs an ingestion_date column")
    spark = df.sparkSession
    version = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"
    directory = f"{root.rstrip('/')}/{database}/{table}/v={version}"
    cols = [c for c in df.columns if c != "ingestion_date"] + ["ingestion_date"]
    (df.select(*[F.col(_ident(c)) for c in cols])
       .write.mode("errorifexists").option("compression", "snappy")
       .partitionBy("ingestion_date").parquet(directory))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    if spark.catalog.tableExists(f"{database}.{table}") and \
            spark.catalog.getTable(f"{database}.{table}").tableType != "VIEW":
        _drop_any(spark, database, table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_ident(database)}.{_ident(table)} AS "
        f"SELECT * FROM parquet.`{directory}`"
    )
    return directory


def write_history(df: DataFrame, directory: str) -> None:
    """Write date-stamped snapshots keeping one partition per ``ingestion_date``.

    Dynamic partition overwrite replaces exactly the dates present in ``df``
    and leaves every other date's partition untouched, so rerunning a date is
    idempotent.
    """
    cols = [c for c in df.columns if c != "ingestion_date"] + ["ingestion_date"]
    (df.select(*[F.col(_ident(c)) for c in cols])
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy").partitionBy("ingestion_date").parquet(directory))


# --- compaction ----------------------------------------------------------------

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _files(spark: SparkSession, directory: str) -> dict[str, int]:
    """Path and size of each landed file of a directory."""
    fs, path = _fs(spark, f"{directory}/*.parquet")
    return {f.getPath().toString(): f.getLen() for f in fs.globStatus(path) or []}


def compact_day(spark: SparkSession, directory: str, root: str, table: str, database: str = "raw",
                target_bytes: int = TARGET_FILE_BYTES, in_place: bool = False) -> DataFrame:
    """Let ``<database>.<table>``, registered over a landed day, read fewer and larger files.

    The day's rows are written to a fresh folder under ``<root>/compacted`` as
    ``ceil(bytes / target)`` Snappy files (at least one). One catalog step then
    points the table there, so readers see all old files or all new ones. The
    landed files stay, for readers still at work and for registering the day
    anew after later appends; files that land meanwhile make it start over.

    With ``in_place`` the day directory itself then gets the larger files, while the
    table still reads the folder from before, and the table returns to it. Readers
    that began before this call may then miss their files, so use it when none are
    left. The small files are kept under ``<root>/replaced``.
    """
    name = f"{_ident(database)}.{_ident(table)}"
    read: dict[str, int] = {}
    while (landed := _files(spark, directory)) != read:
        compacted = f"{root.rstrip('/')}/compacted/{database}/{table}/{uuid.uuid4().hex}"
        files = max(1, -(-sum(landed.values()) // target_bytes))
        read_drifting(spark, directory).repartition(files).write.option("compression", "snappy").parquet(compacted)
        if spark.catalog.getTable(f"{database}.{table}").tableType == "VIEW":
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{compacted}`")
        else:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{compacted}'")
        read = landed
    if in_place:
        replaced = f"{root.rstrip('/')}/replaced/{uuid.uuid4().hex}"
        spark.read.parquet(compacted).repartition(files).write.option("compression", "snappy").parquet(f"{replaced}/new")
        fs, day = _fs(spark, directory)
        (_, new), (_, old) = _fs(spark, f"{replaced}/new"), _fs(spark, f"{replaced}/old")
        if not (fs.rename(day, old) and fs.rename(new, day)):
            raise OSError(f"could not replace {directory}; its files are in {replaced}")
        names = {path.rsplit("/", 1)[1] for path in read}
        for path in _files(spark, f"{replaced}/old"):
            if path.rsplit("/", 1)[1] not in names:
                # It landed after the last look at the directory.
                fs.rename(_fs(spark, path)[1], day)
        return register_raw_table(spark, directory, table, database)
    return spark.table(name)
