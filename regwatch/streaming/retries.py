"""Watch landed requests for failures that nobody has retried.

Three tables of requests are one stream. For each request the stored state is
its last answer and the failed attempts after it, whatever order they arrive
in, so a late answer ends the alert and an older attempt never revives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regwatch.operators.enrichment import SETTLED_STATUSES
from regwatch.session import apply_defaults, run_dir
from regwatch.sources.raw import RawTables
from regwatch.streaming.versioned import VersionedTable

# Only these columns are read from each landing table.
SOURCES = {
    "company_responses": "company_number string, endpoint string, status int, fetched_at timestamp",
    "appointment_pages": "officer_id string, start_index int, status int, fetched_at timestamp",
    "document_responses": "company_number string, meta_status int, content_type string, status int, fetched_at timestamp",
}
REQUEST = ["source", "id", "part"]
ATTEMPTS = "source string, id string, part string, status int, fetched_at timestamp"


def attempts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per attempt at a request, from the landing tables by name."""
    def named(name: str, key: str, part: F.Column, status: str = "status") -> DataFrame:
        return tables[name].select(F.lit(name).alias("source"), F.col(key).alias("id"), part.alias("part"),
                                   F.col(status).alias("status"), "fetched_at")

    content = named("document_responses", "company_number", F.col("content_type")).where(
        F.col("part").isNotNull() & F.col("status").isNotNull())
    return (named("company_responses", "company_number", F.col("endpoint"))
            .unionByName(named("appointment_pages", "officer_id", F.col("start_index").cast("string")))
            .unionByName(named("document_responses", "company_number", F.lit("metadata"), "meta_status"))
            .unionByName(content))


def answered(status: F.Column) -> F.Column:
    """Whether an attempt was answered for good: found, or not found."""
    return F.coalesce(status.isin(*SETTLED_STATUSES), F.lit(False))


def open_attempts(seen: DataFrame) -> DataFrame:
    """Each request's last answer and the attempts after it; repeated rows count once."""
    last = F.max(F.when(answered(F.col("status")), F.col("fetched_at"))).over(Window.partitionBy(*REQUEST))
    return (seen.distinct().withColumn("last", last)
            .where(F.col("last").isNull() | (F.col("fetched_at") >= F.col("last"))).drop("last"))


def alerts(kept: DataFrame) -> DataFrame:
    """Requests whose latest attempt failed, with the failures since their last answer."""
    failed = ~answered(F.col("status"))
    found = kept.groupBy(*REQUEST).agg(
        F.max_by("status", "fetched_at").alias("latest"), F.count_if(failed).alias("attempts"),
        F.min(F.when(failed, F.col("fetched_at"))).alias("failing_since"))
    return found.where(~answered(F.col("latest"))).select(
        *REQUEST, F.col("latest").alias("status"), "attempts", "failing_since")


def attempt_table(spark: SparkSession, table: str) -> VersionedTable:
    """The open attempts that ``watch_requests`` keeps."""
    return VersionedTable(spark, table, ATTEMPTS, *REQUEST)


def watch_requests(spark: SparkSession, root: str, table: str, checkpoint: str,
                   available_now: bool = True, max_files: int = 1000) -> StreamingQuery:
    """Keep the open attempts current as requests land under ``root``."""
    raw = RawTables(spark, root)
    # As a pattern, a path may also name a table that is a single file.
    landed = attempts({name: spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
                       .parquet(f"{raw.path(name)}*") for name, schema in SOURCES.items()})
    target = attempt_table(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        splits = target.touched(batch)
        target.write(batch_id, open_attempts(target.read(batch_id, splits).unionByName(batch)), splits)

    writer = landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def requests_to_retry(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Read what has landed since the last call with the same ``state`` folder and list the requests to retry.

    Without a folder the watch starts afresh and reads everything.
    """
    apply_defaults(spark)
    state = state or run_dir(spark, "requests")
    watch_requests(spark, root, f"{state}/attempts", f"{state}/checkpoint").awaitTermination()
    return alerts(attempt_table(spark, f"{state}/attempts").read())
