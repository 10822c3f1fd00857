"""Stream report run requests into an outbox table for a mailer to consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, get, when

from closebook.functions.labels import DEFAULT_PREFIX, is_delivered
from closebook.plans.requests import (
    get_valid_requests,
    get_invalid_requests,
    requested_file_name,
    with_addresses,
)
from closebook.sources.tables import load_table, stream_table
from closebook.storage.scratch import output_folder
from closebook.storage.tables import Table
from closebook.streaming.batches import run_stream


def route_requests(
    requests_df: DataFrame, settings_df: DataFrame, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Split requests into one notification per distinct recipient and rejects with a ``reason``."""
    is_routed = is_delivered(col("report_type"), col("schedule_type"))
    has_no_recipients = get("addresses", 0).isNull()
    valid_df = with_addresses(get_valid_requests(requests_df), settings_df).withColumn(
        "reason",
        when(~is_routed, "not_routed").when(has_no_recipients, "no_recipients"),
    )
    notifications_df = valid_df.filter(col("reason").isNull()).select(
        "request_id",
        explode(array_distinct("addresses")).alias("recipient"),
        "run_date",
        requested_file_name(prefix),
    )
    undelivered_df = valid_df.filter(col("reason").isNotNull()).select(
        *requests_df.columns, "reason"
    )
    invalid_df = get_invalid_requests(requests_df).withColumnRenamed(
        "verdict", "reason"
    )
    return notifications_df, undelivered_df.unionByName(invalid_df)


def stream_request_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Fill ``outbox`` from arriving requests, and put the rest in ``undelivered_requests``."""
    out_dir = output_folder(spark, out_dir)
    settings_df = load_table(spark, data_dir, "report_settings")
    outbox_table = Table(spark, f"{out_dir}/outbox", ranged_by="request_id")
    undelivered_table = Table(
        spark, f"{out_dir}/undelivered_requests", ranged_by="request_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        notifications_df, undelivered_df = route_requests(
            batch_df.distinct(), settings_df, prefix
        )
        outbox_table.append_new(notifications_df, ["request_id", "recipient"])
        undelivered_table.append_new(undelivered_df, "request_id")

    run_stream(
        stream_table(spark, data_dir, "report_requests"),
        outbox_table,
        process_batch,
        every,
    )
    return outbox_table.read()
