"""Validates landed API responses and extracts their records. Each body is parsed once.

A response is *valid* if its status is 200 and its body is valid JSON with a list where its feed expects one.
A page has *failed* if it has no valid response, and a fetch has failed if any of its pages has.
"""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import json_values as js
from tablesync.functions.expressions import ColumnOrName
from tablesync.operators.chains import traverse_from_start_nodes
from tablesync.operators.merge import get_latest_rows
from tablesync.operators.ordered import RunningTotal, Total, sliced_window
from tablesync.sinks.workspace import stage
from tablesync.sources.feeds import Api

# The status recorded for a request that received no response.
NO_RESPONSE_STATUS = 0

# Sort order for the versions of a record; the highest is the latest.
RECORD_ORDER = ["sync_no", "response_id", "list_index"]
FETCH_KEY = ["feed", "fetch_id"]
PAGE_KEY = [*FETCH_KEY, "page_ref"]


def is_http_success() -> Column:
    """Return whether the HTTP status is 200; the body may still be truncated or in an unexpected format."""
    return F.col("http_status") == HTTPStatus.OK.value


def _parse_bodies(pages: DataFrame, api: Api) -> DataFrame:
    """Replace the `body` of the API's responses with a parsed JSON `document`."""
    js.allow_duplicate_json_keys(pages.sparkSession)
    document = F.when(is_http_success(), js.parse_with_sentinel("body"))
    return pages.filter(api.has()).withColumn("document", document).drop("body")


def _body_field(name: str | None, data_type: str = "string") -> Column:
    return js.member("document", f"[0].{name}" if name else "[0]", data_type)


def _items(api: Api, element_type: str = "variant") -> Column:
    """Return the item list of a valid response, or null for an invalid one.

    Reading the elements as a struct of a few fields is much cheaper than copying them in full, and turns
    non-object elements into null.
    """
    items = api.per_feed(
        lambda feed: _body_field(feed.list_member, f"array<{element_type}>")
    )
    return F.when(js.is_valid_document("document"), items)


def _with_key_and_cursor(df: DataFrame, api: Api) -> DataFrame:
    key = api.per_feed(lambda feed: js.member("record", feed.key))
    cursor_time = api.per_feed(
        lambda feed: (
            js.get_timestamp_field("record", feed.cursor) if feed.cursor else None
        )
    )
    return df.withColumns(
        {"record_key": key, "cursor_time": cursor_time.cast("timestamp")}
    )


def validate_responses(pages: DataFrame, api: Api) -> DataFrame:
    """Replace each response's `body` with a `problem` column, which is null if the response is valid."""
    return _with_items_and_problem(pages, api, "struct<>").drop("items")


def _with_items_and_problem(pages: DataFrame, api: Api, element_type: str) -> DataFrame:
    error_reason = (
        F.when(F.isnotnull("items"), None)
        .when(F.col("http_status") == NO_RESPONSE_STATUS, "no_answer")
        .when(~is_http_success(), "http_error")
        .when(~js.is_valid_document("document"), "invalid_json")
        .otherwise("no_list")
    )
    parsed = _parse_bodies(pages, api).withColumn("items", _items(api, element_type))
    return parsed.withColumn("problem", error_reason).drop("document")


def records(pages: DataFrame, api: Api) -> DataFrame:
    """Return one row per object in a valid response's list: `list_index`, `record`, `record_key`, `cursor_time`."""
    items = F.posexplode(_items(api)).alias("list_index", "record")
    exploded = (
        _parse_bodies(pages.filter(is_http_success()), api)
        .select("*", items)
        .drop("document")
    )
    return _with_key_and_cursor(exploded.filter(js.is_object("record")), api)


def extract_keyed_records(pages: DataFrame, api: Api) -> DataFrame:
    """Return the `records` that have a non-null key."""
    return records(pages, api).filter("record_key IS NOT NULL")


def validate_and_extract_records(pages: DataFrame, api: Api) -> DataFrame:
    """Combine `validate_responses` and `records` in one pass.

    A response without records is kept, with a null `record`.
    """
    items = F.posexplode_outer("items").alias("list_index", "record")
    exploded = (
        _with_items_and_problem(pages, api, "variant").select("*", items).drop("items")
    )
    return _with_key_and_cursor(
        exploded.withColumn("record", F.when(js.is_object("record"), F.col("record"))),
        api,
    )


def collapse_to_responses(validated_records: DataFrame) -> DataFrame:
    """Reduce the output of `validate_and_extract_records` to one row per landed response."""
    return validated_records.filter("list_index IS NULL OR list_index = 0")


def field(path: str, name: str | None = None, data_type: str = "string") -> Column:
    """Select the field of `record` at a dotted path."""
    return js.member("record", path, data_type).alias(name or path)


def time_field(path: str, name: str | None = None) -> Column:
    """Select the field of `record` at a dotted path as a timestamp."""
    return js.get_timestamp_field("record", path).alias(name or path)


def get_latest_records(pages: DataFrame, api: Api, *fields: ColumnOrName) -> DataFrame:
    """Return the latest version of each keyed record. `fields` are projected first to reduce shuffle size."""
    versions = extract_keyed_records(pages, api).select(
        "feed", "record_key", *RECORD_ORDER, *fields
    )
    return get_latest_rows(versions, ["record_key", "feed"], RECORD_ORDER)


def get_pages_with_errors(
    responses: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the pages that had an invalid response, with the last such response and whether any was valid.

    `responses` is the output of `validate_responses`.
    """
    status = F.col("http_status").alias("last_status")
    reason = F.col("problem").alias("last_reason")
    error_details = F.when(
        F.isnotnull("problem"),
        F.struct("response_id", "sync_no", *extra_columns, status, reason),
    )
    return (
        responses.select(*PAGE_KEY, error_details.alias("bad"))
        .distinct()
        .groupBy("fetch_id", "feed", "page_ref")
        .agg(
            F.count("bad").alias("bad_responses"),
            F.some(F.isnull("bad")).alias("recovered"),
            F.max("bad").alias("last_bad"),
        )
        .filter("bad_responses > 0")
        .select(*PAGE_KEY, "bad_responses", "recovered", "last_bad.*")
    )


def get_failed_pages(
    responses: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the pages from `get_pages_with_errors` that never received a valid response."""
    return (
        get_pages_with_errors(responses, extra_columns)
        .filter("NOT recovered")
        .drop("recovered")
    )


def traverse_listings(pages: DataFrame, api: Api) -> DataFrame:
    """Follow each fetch's pagination from its first page and number the records reached.

    `complete` is true if the traversal ended on a last page, as defined by the pagination style, rather than at
    a missing or repeated page. Only the links between pages are traversed, so no task holds an entire fetch.
    """
    valid_pages = stage(
        get_latest_rows(
            _summarize_pages(pages, api),
            ["fetch_id", "feed", "page_ref"],
            ["response_id"],
        ),
        "pages",
    )
    next_ref = F.col("next_ref")
    record_count = F.size("record_keys")
    links = valid_pages.select(
        F.struct(*PAGE_KEY).alias("node"),
        F.when(
            next_ref.isNotNull(), F.struct(*FETCH_KEY, next_ref.alias("page_ref"))
        ).alias("next"),
        (
            F.col("page_ref") == api.per_feed(lambda feed: F.lit(feed.paging.first))
        ).alias("is_start"),
    )
    steps = traverse_from_start_nodes(links).select("node.*", "step")
    aggregates = {
        "records_so_far": RunningTotal(record_count),
        "last_pages": Total(next_ref.isNull().cast("int")),
    }
    visited_pages = sliced_window(
        valid_pages.join(steps, PAGE_KEY),
        FETCH_KEY,
        ["step"],
        aggregates,
        sample_from=steps,
    )
    return (
        visited_pages.withColumn(
            "records_before", F.col("records_so_far") - record_count
        )
        .select("*", F.posexplode("record_keys").alias("place", "record_key"))
        .selectExpr(
            *FETCH_KEY,
            "records_before + place + 1 AS record_no",
            "int(step + 1) AS page_no",
            "record_key",
            "last_pages > 0 AS complete",
        )
    )


def _summarize_pages(pages: DataFrame, api: Api) -> DataFrame:
    """Reduce each valid response to its `record_keys` and `next_ref`, the reference to the next page."""
    page_ref = F.col("page_ref")
    item_count = F.size("items")
    pointer = F.col("pointer")
    paging_field = api.per_feed(
        lambda feed: _body_field(feed.paging.member) if feed.paging.member else None
    )
    next_ref = api.per_feed(
        lambda feed: feed.paging.following_column(page_ref, item_count, pointer)
    )
    keys = api.per_feed(lambda feed: F.array_compact("items")[feed.key])
    key_fields = ", ".join(sorted({f"{feed.key}: string" for feed in api.feeds}))
    # Producing the list through `explode` stops Spark from parsing the body again for the filter on `items`.
    items = F.explode(F.array(_items(api, f"struct<{key_fields}>"))).alias("items")
    return (
        _parse_bodies(pages.filter(is_http_success()), api)
        .select(
            *PAGE_KEY,
            "response_id",
            paging_field.cast("string").alias("pointer"),
            items,
        )
        .filter("items IS NOT NULL")
        .select(
            *PAGE_KEY,
            "response_id",
            next_ref.alias("next_ref"),
            keys.alias("record_keys"),
        )
    )
