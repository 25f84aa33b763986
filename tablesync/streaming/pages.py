"""Streaming upserts of API records from incoming response pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablesync.plans.feed_tables import FeedTables
from tablesync.session import run_concurrently
from tablesync.sinks.workspace import stage
from tablesync.sources import responses
from tablesync.streaming.batches import is_batch_committed, start_batches


def stream_pages(
    pages_df: DataFrame, tables: FeedTables, every: str | None = None
) -> StreamingQuery:
    """Upsert all keyed records from valid responses. No cursors are used, and pages may arrive in any order.

    Invalid responses are appended to the `bad_responses` table. Full-refresh feeds require a
    complete sync, so they are left to the batch job.
    """
    response_columns = [name for name in pages_df.columns if name != "body"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stage(
            responses.validate_and_extract_records(batch_df, tables.api), "responses"
        )

        def upsert_records() -> None:
            incremental_df = parsed_df.filter(
                tables.api.has(lambda feed: not feed.replaced)
            )
            tables.write(
                tables.stage_latest(incremental_df.filter("record_key IS NOT NULL"))
            )

        def write_bad_responses() -> None:
            error_table = tables.own_table("bad_responses")
            if not is_batch_committed(error_table, batch_id):
                invalid_df = parsed_df.filter("problem IS NOT NULL").select(
                    *response_columns, "problem"
                )
                error_table.append(invalid_df, {"batch_id": batch_id})

        run_concurrently(tables.spark, [upsert_records, write_bad_responses])
        tables.publish()

    return start_batches(
        pages_df, f"{tables.destination}/checkpoint", process_batch, every
    )
