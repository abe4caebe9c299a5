"""Incremental jobs: tables kept current as rows stream in.

* :func:`trade_population_stream`: the year-to-date trade population, upserted
  by (scope_id, trade_id) as trade rows arrive in any order, repeats included.
  The dimension tables are static (stream-static joins); a stateful
  ``dropDuplicates`` on the key makes a repeated trade a no-op.
* :func:`order_review_current_stream`: the winning review version of every
  order, over both sources.
* :func:`audit_material_stream`: material KYC field changes, deduplicated
  on the whole row, for every branch and date (late rows are never dropped).
* :func:`plan_kyc_current_stream`: the current version of each plan KYC
  profile.

Each job runs with ``trigger(availableNow=True)``, processing what has arrived
and stopping; rerun it on a schedule (or use a processing-time trigger) to
keep the table current.  Progress is checkpointed, and every micro-batch
write replaces its own partition, so a restart resumes without loss or
duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key
from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.scope import default_requests, resolve_scope
from auditkit.plans.approvals import ARCHIVE
from auditkit.plans.kyc import material_change, stream_material_changes
from auditkit.plans.population import PopulationOptions, trade_population
from auditkit.sources.schemas import SCHEMAS
from auditkit.sources.tables import Tables
from auditkit.streaming.tables import best_version, read_append_table, read_current_table, write_batch

INCREMENTAL_POPULATION_COLUMNS = (
    "scope_id", "trade_id", "order_id", "branch_id", "client_id", "plan_id", "rep_code", "trade_code", "risk_code",
    "channel", "traded_at", "gross", "age", "horizon_code",
)

ORDER_PAYLOAD = (
    "order_id", "review_id", "source", "snapshot_id", "branch_code", "entered_at", "tier1_user_id", "tier1_primary",
    "tier1_action",
)

PLAN_KYC_PAYLOAD = ("plan_kyc_id", "updated_at", "horizon_code")

AUDIT_OUTPUT = (
    "audit_id", "client_id", "plan_id", "account_id", "changed_at", "table_name", "field", "old_value", "new_value",
)


def order_rank() -> list[Column]:
    """Ranking of review versions, largest first: archive, snapshot id, entry time (NULL lowest), review id."""
    return [
        F.when(code_key("source") == ARCHIVE, F.lit(1)).otherwise(F.lit(0)),
        F.col("snapshot_id"),
        F.col("entered_at"),
        F.col("review_id"),
    ]


def plan_kyc_rank() -> list[Column]:
    """Ranking of plan KYC versions, largest first: update time (NULL lowest), then horizon code."""
    return [F.col("updated_at"), F.col("horizon_code")]


@dataclass(frozen=True)
class StreamPaths:
    table: str
    checkpoint: str


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream with the declared schema of ``table``.

    ``source`` is a folder that new Parquet files arrive in, or a single
    Parquet file (streamed as a one-file folder).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, source):
        return reader.parquet(source)
    parent = source.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).parquet(_glob_escape(source))


def _is_directory(spark: SparkSession, path: str) -> bool:
    if any(ch in path for ch in "*?[{"):
        # A glob already names the files to stream.
        return True
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def _glob_escape(path: str) -> str:
    # A file path turned into a glob that matches exactly that file.
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def _run(stream: DataFrame, paths: StreamPaths, output_mode: str, sink) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def trade_population_stream(t: Tables, trades: DataFrame, paths: StreamPaths, as_of: datetime = DEFAULT_AS_OF,
                            requests: DataFrame | None = None) -> None:
    """Upsert the year-to-date population of ``trades`` (a stream) into ``paths.table``."""
    reqs = requests if requests is not None else default_requests(t.branch_office)
    scope = resolve_scope(reqs, t.branch_office)
    frames = {name: t.get(name) for name in ("branch_office", "client", "account_plan", "fund_series",
                                             "code_label", "advisor", "plan_kyc")}
    frames["trade"] = trades
    streaming_tables = Tables.of(t.spark, frames)
    pop = trade_population(streaming_tables, scope.members, PopulationOptions.year_to_date(as_of))
    rows = pop.select(*INCREMENTAL_POPULATION_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.table, batch_id)

    _run(rows, paths, "append", sink)


def order_review_current_stream(reviews: DataFrame, paths: StreamPaths) -> None:
    """Keep the winning review version of every order in ``paths.table``."""
    best = best_version(reviews.where(F.col("order_id").isNotNull()), ["order_id"], order_rank(),
                        [c for c in ORDER_PAYLOAD if c != "order_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ORDER_PAYLOAD), paths.table, batch_id)

    _run(best, paths, "update", sink)


def plan_kyc_current_stream(versions: DataFrame, paths: StreamPaths) -> None:
    """Keep the current version of each plan KYC profile in ``paths.table``."""
    best = best_version(versions, ["plan_kyc_id"], plan_kyc_rank(), ["updated_at", "horizon_code"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*PLAN_KYC_PAYLOAD), paths.table, batch_id)

    _run(best, paths, "update", sink)


def audit_material_stream(audit: DataFrame, paths: StreamPaths) -> None:
    """Append each distinct material audit row to ``paths.table``."""
    # Filter first so the dedup state holds material rows only; dedup on the whole row, then project.
    material = audit.where(material_change())
    rows = stream_material_changes(material.dropDuplicates(list(SCHEMAS["audit_log"].fieldNames())))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.table, batch_id)

    _run(rows, paths, "append", sink)


# -- reading the tables -------------------------------------------------------------

def _ddl(table: str, columns) -> str:
    fields = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
    return ", ".join(f"{c} {fields[c]}" for c in columns)


POPULATION_DDL = (
    "scope_id string, trade_id bigint, order_id bigint, branch_id bigint, client_id bigint, plan_id bigint, "
    "rep_code string, trade_code smallint, risk_code smallint, channel string, traded_at timestamp_ntz, "
    "gross double, age int, horizon_code smallint"
)


def read_population_table(spark: SparkSession, path: str) -> DataFrame:
    return read_append_table(spark, path, POPULATION_DDL).select(*INCREMENTAL_POPULATION_COLUMNS)


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    return read_current_table(spark, path, ["order_id"], order_rank(), [c for c in ORDER_PAYLOAD if c != "order_id"],
                              _ddl("order_review", ORDER_PAYLOAD)).select(*ORDER_PAYLOAD)


def read_plan_kyc_table(spark: SparkSession, path: str) -> DataFrame:
    return read_current_table(spark, path, ["plan_kyc_id"], plan_kyc_rank(), ["updated_at", "horizon_code"],
                              _ddl("plan_kyc", PLAN_KYC_PAYLOAD)).select(*PLAN_KYC_PAYLOAD)


def read_audit_table(spark: SparkSession, path: str) -> DataFrame:
    return read_append_table(spark, path, _ddl("audit_log", AUDIT_OUTPUT)).select(*AUDIT_OUTPUT)
