"""Reports over the latest versions of Jira issues and their changelogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import json_values as js
from tablesync.functions.expressions import case_when, integer_divide
from tablesync.functions.times import MILLISECOND, micros_between
from tablesync.operators.chains import find_roots
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import Following, RunningTotal, sliced_window
from tablesync.sources.feeds import GITHUB, JIRA
from tablesync.sources.responses import (
    RECORD_ORDER,
    field,
    get_latest_records,
    time_field,
)

CUSTOM_FIELD_PREFIX = "customfield_"
ISSUE_KEY_PATTERN = "(?<![A-Za-z0-9])[A-Z]{2,}+-[0-9]++(?![A-Za-z0-9])"

# The field to search for issue keys in each feed.
_SEARCH_FIELD_BY_FEED = {"commits": "commit.message", "pull_requests": "title"}
_CHANGELOG_ITEMS_SCHEMA = (
    "array<struct<field: string, fromString: string, toString: string>>"
)


def _get_latest_records(
    pages: DataFrame, feed: str, key_col: str, *fields: Column | str
) -> DataFrame:
    records = get_latest_records(pages, JIRA.only(feed), *fields)
    return records.drop("feed", *RECORD_ORDER).withColumnRenamed("record_key", key_col)


def extract_custom_fields(pages: DataFrame, lookup_pages: DataFrame) -> DataFrame:
    """Return one row per issue and non-null custom field, with field names from the field lookup.

    `text_value` holds a string as is, a boolean as text, an object's `value` member or a list's comma-joined strings.
    """
    string_elements = F.filter(
        js.elements("value"), lambda element: js.json_kind(element) == "string"
    )
    text_by_kind = {
        "number": None,
        "object": js.member("value", "value"),
        "list": F.array_join(string_elements.cast("array<string>"), ","),
    }
    field_values = (
        _get_latest_records(
            pages, "issues", "issue_id", field("fields", data_type="variant")
        )
        .select(
            "issue_id", F.explode(js.object_to_map("fields")).alias("field_id", "value")
        )
        .filter(
            F.col("field_id").startswith(CUSTOM_FIELD_PREFIX)
            & ~F.is_variant_null("value")
        )
        .withColumn("kind", js.json_kind("value"))
    )
    metadata_fields = [
        field("name", "field_name"),
        field("schema.type", "declared_type"),
    ]
    field_lookup = _get_latest_records(
        lookup_pages, "issue_fields", "field_id", *metadata_fields
    )
    return skew_join(field_values, field_lookup, ["field_id"], "left").select(
        "issue_id",
        "field_id",
        "field_name",
        "declared_type",
        "kind",
        case_when("kind", {"number": js.member("value", data_type="double")}).alias(
            "number_value"
        ),
        case_when("kind", text_by_kind, js.member("value")).alias("text_value"),
    )


def compute_status_intervals(pages: DataFrame) -> DataFrame:
    """Return one row per interval an issue spent in a status, from its creation through every transition."""
    issue_fields = [
        time_field("fields.created", "entered_at"),
        field("fields.status.name", "status_name"),
    ]
    creations = _get_latest_records(
        pages, "issues", "issue_id", *issue_fields
    ).withColumn("is_transition", F.lit(0))
    log_fields = [
        "issue_id",
        time_field("created", "entered_at"),
        field("items", data_type=_CHANGELOG_ITEMS_SCHEMA),
    ]
    transitions = (
        _get_latest_records(pages, "issue_changelogs", "entry_id", *log_fields)
        .select("*", F.posexplode("items").alias("item_no", "item"))
        .filter("entered_at IS NOT NULL AND item.field = 'status'")
        .selectExpr(
            "issue_id",
            "entered_at",
            "item.toString AS status_name",
            "1 AS is_transition",
            "try_cast(entry_id AS bigint) AS entry_no",
            "item_no",
            "item.fromString AS status_before",
        )
    )
    is_creation = F.col("is_transition") == 0
    next_event = F.col("successor")
    events = sliced_window(
        union_all([creations, transitions]),
        ["issue_id"],
        ["is_transition", F.unix_micros("entered_at"), "entry_no", "item_no"],
        {
            "successor": Following(F.struct("entered_at", "status_before")),
            "interval_no": RunningTotal(F.lit(1)),
            "openings": RunningTotal(is_creation.cast("int")),
        },
    )
    # An issue record only has its current status, so take the initial one from the first transition's `status_before`.
    initial_status = F.when(
        is_creation & next_event.isNotNull(), next_event["status_before"]
    )
    return events.filter("openings > 0").select(
        "issue_id",
        F.col("interval_no").cast("int"),
        initial_status.otherwise(F.col("status_name")).alias("status_name"),
        "entered_at",
        next_event["entered_at"].alias("left_at"),
        integer_divide(
            micros_between("entered_at", next_event["entered_at"]), MILLISECOND
        ).alias("duration_ms"),
    )


def link_issues_to_code(pages: DataFrame, github_pages: DataFrame) -> DataFrame:
    """Link issues to the commits and pull requests that mention their keys."""
    code_feeds = GITHUB.only(*_SEARCH_FIELD_BY_FEED)
    search_text = code_feeds.per_feed(
        lambda feed: js.member("record", _SEARCH_FIELD_BY_FEED[feed.name])
    )
    keys = F.array_distinct(
        F.regexp_extract_all(search_text, F.lit(ISSUE_KEY_PATTERN), 0)
    ).alias("mentions")
    mentions = get_latest_records(github_pages, code_feeds, "repo", keys).withColumn(
        "issue_key", F.explode("mentions")
    )
    issue_fields = [
        field("key", "issue_key"),
        field("fields.status.name", "issue_status"),
    ]
    links = skew_join(
        mentions,
        _get_latest_records(pages, "issues", "issue_id", *issue_fields),
        ["issue_key"],
    )
    return links.select(
        "feed", "record_key", "issue_id", "issue_key", "repo", "issue_status"
    )


def find_hierarchy_roots(pages: DataFrame) -> DataFrame:
    """Find each issue's root and depth, and classify its parent chain as `rooted`, `dangling` or `ring` (a cycle)."""
    issues = _get_latest_records(
        pages, "issues", "node", field("fields.parent.id", "parent")
    )
    outcome = (
        F.when(F.isnull("root"), "ring")
        .when(F.isnull("missing"), "rooted")
        .otherwise("dangling")
    )
    roots = find_roots(issues.withColumn("root", F.col("node"))).withColumn(
        "outcome", outcome
    )
    return roots.selectExpr("node AS issue_id", "root AS root_id", "depth", "outcome")
