"""Filter crawled pages using the blocklists and allowlists in effect at fetch time.

Each list is a changelog of dated entries with these columns:

- `list_name`: the name of the list, such as a category.
- `pattern`: a domain, which also matches its subdomains, and an optional path prefix. Paths match
  on whole segments and are case-sensitive, with or without percent-encoding.
  A capture's `.` and `..` segments are resolved before matching.
- `action`: `block`, `allow`, or `remove` to expire the previous entry.
- `listed_on`: the effective date; the entry applies from the start of that day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_url_decode,
    when,
    xxhash64,
)

from tillcast.llm.corpus import stage
from tillcast.llm.skew import salted_join

# Scheme and userinfo are optional. Group 1 is the host without a trailing dot; group 2 is the path.
URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[\p{L}\p{N}_.-]{0,252}[\p{L}\p{N}_])\.?(?::[0-9]*+)?"
    r"([/\\][^?#]*+)?(?:[?#]|$)"
)
# Percent-encoded space, `#`, `%`, `/`, `?` and backslash. Decoding these would alter path structure.
RESERVED_ESCAPE_PATTERN = r"(?i)%(?=2[035F]|3F|5C)"
# In ascending priority, to break ties between entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")
OPEN_END_DATE = date(9999, 12, 31)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's `list_name`, `pattern`, `action`, `valid_from` and exclusive `valid_to`.

    An entry is valid until the next one for the same list and pattern; the latest has a null
    `valid_to`. Entries without a date, a parseable pattern or a known action are ignored. Entries
    are first deduplicated to one per day, so the number of days bounds each window partition.
    """
    host, path = _parse_url(col("pattern"))
    valid_entries = entries.select(
        "list_name",
        _format_pattern(host, path).alias("pattern"),
        col("listed_on").try_cast("date").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("rank"),
    ).filter(
        col("pattern").isNotNull() & col("valid_from").isNotNull() & (col("rank") > 0)
    )
    action = element_at(lit(list(ACTIONS)), F.max("rank")).alias("action")
    daily = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(action)
    pattern_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    end = lead("valid_from").over(pattern_window)
    intervals = daily.select(
        "list_name", "pattern", "action", "valid_from", end.alias("valid_to")
    )
    return intervals.filter(col("action") != "remove")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url`, `fetched_at`, `verdict`, `kept` and best matching entry.

    Entries in effect at fetch time are ranked by longest domain, then longest path, then `block`
    before `allow`, then list name. The verdict is `blocked`, `allowed`, `unlisted`, or `invalid`
    for a null or unparseable URL; `kept` is true for `allowed` and `unlisted`.
    A capture without a timestamp uses the final state of the lists. Timezone-aware timestamps use
    their date in the session time zone. Duplicate rows get the same result, and empty input
    produces empty output.
    """
    intervals = stage(validity_intervals(entries))
    pattern_host, pattern_path = _parse_url(col("pattern"))
    max_labels, max_depth = intervals.agg(
        F.max(size(pattern_host)), F.max(size(pattern_path))
    ).first()

    pages = captures.select("page_id", "url", "fetched_at")
    fetch_date = coalesce(col("fetched_at").try_cast("date"), lit(OPEN_END_DATE))
    capture_key = struct(
        "page_id", xxhash64("url").alias("digest"), fetch_date.alias("day")
    )
    host, path = _parse_url(col("url"))
    path = _resolve_dot_segments(path, max_depth or 0)
    parsed = pages.select(
        capture_key.alias("capture"), host.alias("host"), path.alias("path")
    )
    candidates = stage(
        _covering_patterns(
            parsed.dropna(subset="host"), max_labels or 1, max_depth or 0
        )
    )

    active = _join_intervals_as_of(
        candidates.select("pattern", "day").distinct(), intervals
    )
    precedence = struct(
        -size(pattern_host), -size(pattern_path), col("action") != "block", "list_name"
    )
    entry = struct(*intervals.columns).alias("entry")
    ranked = active.select("pattern", "day", entry, precedence.alias("precedence"))
    matches = salted_join(candidates, ranked, ["pattern", "day"], ["capture"])
    best_matches = matches.groupBy("capture").agg(
        min_by("entry", "precedence").alias("entry")
    )
    verdict = (
        when(host.isNull(), "invalid")
        .when(col("entry.action") == "block", "blocked")
        .when(col("entry.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    joined = pages.withColumn("capture", capture_key).join(
        best_matches, "capture", "left"
    )
    return joined.withColumn("verdict", verdict).select(
        *pages.columns,
        "verdict",
        col("verdict").isin("allowed", "unlisted").alias("kept"),
        *(
            f"entry.{name}"
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        ),
    )


def _join_intervals_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each `pattern` and `day` to every list's interval that is valid on that day.

    Lookups and intervals are unioned into one timeline per list and pattern, so the cost scales
    with their sum rather than their product, however often a pattern was listed and removed.
    """
    keys = ["list_name", "pattern"]
    interval = struct("action", "valid_from", "valid_to").alias("interval")
    starts = intervals.select(*keys, col("valid_from").alias("day"), interval)
    list_lookups = lookups.join(intervals.select(*keys).distinct(), "pattern")
    timeline = starts.unionByName(list_lookups, allowMissingColumns=True)
    is_lookup = col("interval").isNull()
    ordered_window = Window.partitionBy(*keys).orderBy("day", is_lookup)
    expanding_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = last("interval", ignorenulls=True).over(expanding_window)
    matched = timeline.withColumn("latest", latest).filter(
        is_lookup & isnotnull("latest")
    )
    is_active = col("valid_to").isNull() | (col("day") < col("valid_to"))
    return matched.select(*keys, "day", "latest.*").filter(is_active)


def _covering_patterns(parsed: DataFrame, max_labels: int, max_depth: int) -> DataFrame:
    """Generate every pattern that matches a capture, up to the given host and path depths."""
    label_counts = sequence(lit(1), least(size("host"), lit(max_labels)))
    depths = sequence(lit(0), least(size("path"), lit(max_depth)))
    exploded = parsed.withColumn("labels", explode(label_counts)).withColumn(
        "depth", explode(depths)
    )
    domain = F.slice("host", -col("labels"), col("labels"))
    pattern = _format_pattern(domain, F.slice("path", 1, col("depth")))
    return exploded.select("capture", "capture.day", pattern.alias("pattern"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels (null if unparseable) and path segments."""
    host = nullif(lower(regexp_extract(trim(url), URL_PATTERN, 1)), lit(""))
    path = split(regexp_extract(trim(url), URL_PATTERN, 2), r"[/\\]")
    segments = F.filter(
        transform(path, _decode_segment), lambda segment: ~segment.isin("", ".")
    )
    return split(host, r"\."), segments


def _decode_segment(segment: Column) -> Column:
    """Percent-decode all but reserved escapes. Malformed or non-UTF-8 segments stay unchanged."""
    escaped = replace(
        regexp_replace(segment, RESERVED_ESCAPE_PATTERN, "%25"), lit("+"), lit("%2B")
    )
    decoded = try_url_decode(escaped)
    return when(segment.contains("%") & ~decoded.contains("\ufffd"), decoded).otherwise(
        segment
    )


def _resolve_dot_segments(path: Column, max_depth: int) -> Column:
    """Resolve `..` segments across the full path and return at most `max_depth` leading segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        depth = greatest(acc.depth + when(segment == "..", -1).otherwise(1), lit(0))
        resolved = F.slice(
            array_append(acc.reached, segment), 1, least(depth, lit(max_depth))
        )
        return struct(depth.alias("depth"), resolved.alias("reached"))

    root = struct(lit(0).alias("depth"), array().cast("array<string>").alias("reached"))
    return aggregate(path, root, apply_segment).reached


def _format_pattern(host: Column, path: Column) -> Column:
    return concat(array_join(host, "."), lit("/"), array_join(path, "/"))
