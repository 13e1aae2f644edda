"""REST endpoints: request URLs, table names, retry policy, live fetching and log replay.

Two ways to obtain responses share one retry policy:

* :func:`fetch_live` issues the GETs from executors with ``mapInPandas``: one
  HTTP session per partition, timeouts, retries on throttling, server errors
  and connection errors, and a status check. Requests are spread over at most
  ``max_concurrency`` partitions so no host sees more parallel requests than
  that, and results are written to storage once, so every later read uses the
  stored responses instead of repeating a GET.
* :func:`replay_runs` treats a fetch log (one row per HTTP attempt) as the
  server: the same policy decides which logged attempts a run consumes and
  which response it ends with. This is pure window arithmetic in the JVM.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HTTP statuses that are retried; a null status stands for a connection error or timeout.
RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    """How a run of requests to one endpoint proceeds."""

    retries: int = 3
    statuses: tuple[int, ...] = RETRY_STATUSES
    backoff_factor: float = 0.5
    connect_timeout: float = 5.0
    read_timeout: float = 30.0
    user_agent: str = "geoloom/1"

    @property
    def max_attempts(self) -> int:
        return self.retries + 1


DEFAULT_POLICY = RetryPolicy()


def request_url(base_url: Column, path: Column) -> Column:
    """Base without trailing '/', one '/', then the path without leading '/' (query kept)."""
    return F.concat(F.regexp_replace(base_url, "/+$", ""), F.lit("/"),
                    F.regexp_replace(path, "^/+", ""))


def table_name_of(path: Column) -> Column:
    """Landing table of an endpoint: the path without query string and trailing '/',
    after its last '/'; null when that is empty."""
    no_query = F.regexp_replace(path, r"\?.*$", "")
    trimmed = F.regexp_replace(no_query, "/+$", "")
    name = F.regexp_extract(trimmed, r"([^/]*)$", 1)
    return F.when(name != "", name)


def valid_table_name(name: Column) -> Column:
    """A usable table name holds only letters, digits and '_'."""
    return F.coalesce(name.rlike(r"^[\p{L}\p{Nd}_]+$"), F.lit(False))


def is_retryable(status: Column, policy: RetryPolicy = DEFAULT_POLICY) -> Column:
    return status.isNull() | status.isin(*policy.statuses)


#: Tasks for each partition of a scan: responses take about ten times their compressed size once read.
TASKS_PER_SCAN_PARTITION = 16
#: Compressed bytes that a task reads from a shuffle of responses or their records; in memory they take about 20 times that.
BYTES_PER_TASK = 4 * 1024 * 1024


def tasks_for(df: DataFrame, per_core: int = 3) -> int:
    """Number of tasks for a shuffle of stored responses or records: see :func:`spread`."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * per_core,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
               df.rdd.getNumPartitions() * TASKS_PER_SCAN_PARTITION)


def spread(df: DataFrame, *keys: str, per_core: int = 3) -> DataFrame:
    """Hash-partition responses by keys that later steps group by, in as many parts as their size needs.

    Spark sizes shuffle partitions by compressed bytes, and bodies compress so well
    that a task would sort gigabytes. The number of parts is fixed here instead: it grows
    with the stored files, and is at least ``per_core`` tasks per core and the configured
    shuffle partitions. Steps that group by these keys, or more, need no other shuffle.
    ``df`` should read files without a shuffle, since its partitions are counted.
    """
    return df.repartition(tasks_for(df, per_core), *keys)


@contextmanager
def small_shuffle_reads(stored: DataFrame) -> Iterator[None]:
    """Let joins and aggregations that run inside the block read little per task.

    Spark merges shuffle partitions up to a size in compressed bytes, which holds gigabytes
    of records. Inside the block that size is :data:`BYTES_PER_TASK`, and there are as many
    partitions to merge as ``stored``, read from files, needs. The session's own settings
    return afterwards.
    """
    conf = stored.sparkSession.conf
    own = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
           "spark.sql.adaptive.coalescePartitions.initialPartitionNum": tasks_for(stored)}
    before = {key: conf.get(key, None) for key in own}
    try:
        for key, value in own.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


# --- fetch-log replay ----------------------------------------------------------

def with_runs(log: DataFrame) -> DataFrame:
    """Number the runs of a fetch log and the attempts inside each run.

    Rows of one (endpoint_id, run_date) ordered by requested_at then fetch_id
    form runs; each row with attempt 1 starts a new run. Adds ``run_no`` (from
    1) and ``idx`` (1-based position in the run). Both windows share one
    partitioning, so the log is shuffled once.
    """
    w = Window.partitionBy("endpoint_id", "run_date").orderBy("requested_at", "fetch_id")
    numbered = log.withColumn(
        "run_no",
        F.greatest(F.sum((F.col("attempt") == 1).cast("int")).over(w), F.lit(1)).cast("int"),
    )
    w2 = Window.partitionBy("endpoint_id", "run_date", "run_no").orderBy("requested_at", "fetch_id")
    return numbered.withColumn("idx", F.row_number().over(w2))


def replay_runs(log: DataFrame, policy: RetryPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per run: the attempts the retry policy makes and the response it ends with.

    A run stops at its first status that is not retried, or after
    ``policy.max_attempts`` attempts. Columns: endpoint_id, run_date, run_no,
    attempts, final_status, ok, body, fetch_id (of the final attempt),
    first_requested_at, logged (rows logged for the run).
    """
    runs = with_runs(log)
    wr = Window.partitionBy("endpoint_id", "run_date", "run_no")
    runs = (runs
            .withColumn("_stop", F.min(F.when(~is_retryable(F.col("status_code"), policy),
                                              F.col("idx"))).over(wr))
            .withColumn("logged", F.count(F.lit(1)).over(wr))
            .withColumn("first_requested_at", F.min("requested_at").over(wr))
            .withColumn("attempts", F.least(F.coalesce("_stop", "logged"),
                                            F.lit(policy.max_attempts)).cast("int")))
    last = runs.where(F.col("idx") == F.col("attempts"))
    return last.select(
        "endpoint_id", "run_date", "run_no", "attempts",
        F.col("status_code").alias("final_status"),
        F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("ok"),
        F.when(F.col("status_code") == 200, F.col("body")).alias("body"),
        "fetch_id", "first_requested_at", "logged",
    )


# --- live fetching ---------------------------------------------------------------

#: Responses that a task holds before it passes them on.
HELD = 32

#: Final status (None for a connection error), body as received, and requests made for a URL.
Response = tuple[int | None, bytes | None, int]
Transport = Callable[[str, RetryPolicy], Response]


def urllib3_transport() -> Callable[[], Transport]:
    """Factory of a per-partition transport doing real GETs with urllib3 and retries."""

    def make() -> Transport:
        import urllib3
        from urllib3.util.retry import Retry

        pool = urllib3.PoolManager()

        def get(url: str, policy: RetryPolicy) -> Response:
            retry = Retry(total=policy.retries, connect=policy.retries, read=policy.retries,
                          status=policy.retries, backoff_factor=policy.backoff_factor,
                          status_forcelist=policy.statuses, allowed_methods=["GET"],
                          raise_on_status=False, respect_retry_after_header=True)
            try:
                r = pool.request("GET", url, retries=retry,
                                 headers={"User-Agent": policy.user_agent},
                                 timeout=urllib3.Timeout(connect=policy.connect_timeout,
                                                         read=policy.read_timeout))
            except urllib3.exceptions.HTTPError:
                return None, None, policy.max_attempts
            history = len(r.retries.history) if r.retries is not None else 0
            return r.status, r.data, history + 1

        return get

    return make


def answers_of(log: DataFrame, keys: list[str], policy: RetryPolicy = DEFAULT_POLICY) -> DataFrame:
    """(keys..., answers): logged responses in the order of their requests, as many as a run can ask for."""
    order = Window.partitionBy(*keys).orderBy("requested_at", "fetch_id")
    rows = log.withColumn("n", F.row_number().over(order)).where(F.col("n") <= policy.max_attempts)
    answers = F.array_sort(F.collect_list(F.struct("n", "status_code", "body")))
    return rows.groupBy(*keys).agg(F.transform(answers, lambda a: F.struct(a["status_code"], a["body"])).alias("answers"))


def answered(answers: list | None, policy: RetryPolicy, log_is_whole: bool = False) -> Response:
    """What a run gets from a server that gives these answers in turn, then only connection errors.

    A run with a whole log ends with its last answer instead.
    """
    answers = [(a["status_code"], a["body"]) for a in answers] if answers is not None else []
    limit = min(policy.max_attempts, len(answers)) if log_is_whole else policy.max_attempts
    answers += [(None, None)] * limit
    made = next((n for n, (status, _) in enumerate(answers[:limit], 1) if status not in (None, *policy.statuses)), limit)
    status, body = answers[made - 1]
    return status, body.encode() if body is not None else None, made


def fetch_live(requests: DataFrame, transport_factory: Callable[[], Transport] | None = None,
               policy: RetryPolicy = DEFAULT_POLICY, max_concurrency: int = 4, log_is_whole: bool = False) -> DataFrame:
    """GET every ``url`` of ``requests`` from the executors.

    ``requests`` needs a ``url`` column; its other columns are kept. With a column
    ``answers`` (see :func:`answers_of`) nothing is sent: a stand-in for the server
    gives those answers, and the column is dropped. Adds ``attempts``,
    ``final_status``, ``ok`` and ``body`` (the 200 body, byte for byte as received). Requests to one host are spread over at most
    ``max_concurrency`` slots and each task works through its requests one at
    a time, so no host sees more than that many requests at once, while
    different hosts are fetched in parallel. The result is lazy: use
    :func:`fetch_and_store` so each GET happens once however often the
    responses are read.
    """
    factory = transport_factory or urllib3_transport()
    logged = "answers" in requests.columns
    kept = requests.drop("answers").schema.simpleString()[len("struct<"):-1]
    cols = requests.drop("answers").columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = None if logged else factory()
        for pdf in (batch.iloc[at:at + HELD].copy() for batch in batches for at in range(0, len(batch), HELD)):
            res = [answered(a, policy, log_is_whole) for a in pdf["answers"]] if logged else [get(u, policy) for u in pdf["url"]]
            pdf["final_status"] = pd.array([r[0] for r in res], dtype="Int32")
            pdf["attempts"] = pd.array([r[2] for r in res], dtype="Int32")
            pdf["ok"] = pdf["final_status"].eq(200).fillna(False).astype(bool)
            pdf["body"] = [r[1] if r[0] == 200 else None for r in res]
            yield pdf[cols + ["attempts", "final_status", "ok", "body"]]

    slots = requests.select(
        "*", F.coalesce(F.expr("parse_url(url, 'HOST')"), F.lit("")).alias("_host"),
        F.pmod(F.xxhash64("url"), F.lit(max_concurrency)).alias("_slot"))
    spread = slots.repartition("_host", "_slot").drop("_host", "_slot")
    fetched = spread.mapInPandas(run, schema=f"struct<{kept},attempts:int,final_status:int,ok:boolean,body:binary>")
    return fetched.withColumn("body", F.col("body").cast("string"))


def fetch_and_store(requests: DataFrame, path: str,
                    transport_factory: Callable[[], Transport] | None = None,
                    policy: RetryPolicy = DEFAULT_POLICY, max_concurrency: int = 4, log_is_whole: bool = False) -> DataFrame:
    """Fetch every request once, write the responses to ``path`` and read them back.

    Later steps (inference, validation, landing) read the stored responses,
    so a GET is never repeated when results are read again; a task retried
    after a lost executor refetches only its own requests.
    """
    fetch_live(requests, transport_factory, policy, max_concurrency, log_is_whole) \
        .write.mode("errorifexists").parquet(path)
    return requests.sparkSession.read.parquet(path)
