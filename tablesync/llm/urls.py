"""URL allow/block filtering against any number of pattern rules, using only built-in Spark expressions.

Each rule is indexed by whichever of its literal tokens is least frequent among the URLs. URLs are joined to this
index on their tokens, and only the resulting candidate rules are evaluated as regular expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name
from tablesync.llm.corpus import materialised
from tablesync.sinks.workspace import stage

RULE_SCHEMA = "host string, path string, verdict string, priority int"

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])"
# Catch-all token added to every URL. It is the index key for rules that have no whole token.
_ANY_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, its `priority` and the `verdict`.

    The host follows the first `://`, with ASCII letters lowercased, and the path runs from there to `?` or `#`.
    Rules follow `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix of the URL's; `*`
    matches any characters within the host or the path. Precedence is highest priority, then longest rule,
    then `block` over `allow`, then last in lexicographic order. If no rule matches, the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Rules with a null host or verdict are ignored; a
    null path matches any path, and a null priority ranks lowest. Duplicate rows get the same verdict, duplicate rules
    count once, and either input may be empty. URLs are matched in full regardless of length. Other columns are
    preserved unless their name collides with an added column.
    """
    url_parts = [
        F.coalesce(F.regexp_extract("url", _URL_PARTS, group), F.lit(""))
        for group in (1, 2)
    ]
    parsed = pages.withColumns(
        {"host": _ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    address_col = unique_column_name(parsed, "address")
    match_col = unique_column_name(parsed, "winner")
    best_matches = _winning_rules(
        parsed.select(F.concat("host", "path").alias("address")), rules
    ).toDF(address_col, match_col)
    joined = parsed.join(
        best_matches, F.concat("host", "path") == F.col(address_col), "left"
    )
    match = F.col(match_col)
    result_cols = {
        "rule": match["rule"],
        "priority": match["priority"],
        "verdict": F.coalesce(match["verdict"], F.lit(default)),
    }
    return joined.withColumns(result_cols).drop(address_col, match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent `token` in `url_tokens`."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    # A rule's path is a prefix, so it has an implicit trailing wildcard.
    pattern = F.when(path == "", host).otherwise(F.concat(host, path, F.lit("*")))
    token = F.explode_outer(F.regexp_extract_all(pattern, F.lit(_WHOLE_TOKEN), 0))
    rule_tokens = rules.dropna(subset=["host", "verdict"]).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        "priority",
        regex.alias("regex"),
        token.alias("token"),
    )
    with_counts = rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
    rarest_token = F.coalesce(
        F.min(F.struct(F.zeroifnull("count"), "token"))["token"], F.lit(_ANY_TOKEN)
    )
    return with_counts.groupBy("rule", "verdict", "priority", "regex").agg(
        rarest_token.alias("token")
    )


@materialised
def _winning_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching rule for each distinct address.

    The rule index is staged, so Spark broadcasts it only if its measured size is small.
    """
    tokens = F.array_append(
        F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN), 0)), _ANY_TOKEN
    )
    url_tokens = stage(addresses.distinct(), "addresses").withColumn(
        "token", F.explode(tokens)
    )
    candidates = url_tokens.join(
        stage(index_rules(rules, url_tokens), "rule_index"), "token"
    )
    # Unlike `rlike`, this compiles a pattern only when it differs from the previous row's.
    matches = candidates.filter(F.regexp_instr("address", F.col("regex")) > 0)
    precedence = F.struct("priority", F.length("rule"), "verdict", "rule")
    return matches.groupBy("address").agg(F.max(precedence).alias("winner"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return F.replace(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
