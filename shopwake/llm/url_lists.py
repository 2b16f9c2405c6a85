"""Point-in-time matching of captured URLs against blocklists and allowlists, as of each page's fetch time.

A pattern is a host with an optional path. It matches that host and its subdomains, and that path and its subpaths.
Scheme, credentials, port, query and fragment are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from shopwake.llm.frames import store
from shopwake.operators.changelog import union_all
from shopwake.operators.joins import join_dimension
from shopwake.operators.timeline import Timeline, next_row_value, previous

# Entry actions in ascending precedence, which breaks ties between equal timestamps or equally specific patterns.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
# Crawls are almost always skewed by host, so slice any host that exceeds its share of a partition.
_MIN_SLICE_ROWS = 100
_ENTRY_KEYS = ["list_name", "pattern"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``entries (list_name, pattern, action, dated_at, expires_at)`` into validity intervals.

    The result has ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive).
    An entry is valid from its date until it expires or is superseded by a newer entry for the same list and pattern;
    a null ``valid_to`` means open-ended. Entries without a host, a date or one of the ``ACTIONS`` are dropped, and a
    null ``list_name`` becomes the empty string. Entries are deduplicated. Other columns are ignored.
    """
    normalized = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_url_pattern(
            _extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        _action_precedence("action").alias("precedence"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp").alias("expires_at"),
    )
    normalized = normalized.filter(col("precedence") > 0).dropna(
        subset=["pattern", "valid_from"]
    )
    top_entry = F.max(struct("precedence", col("expires_at").isNull(), "expires_at"))
    changes = store(
        normalized.groupBy(*_ENTRY_KEYS, "valid_from").agg(top_entry.alias("entry"))
    )
    changes = Timeline.fit(changes, _ENTRY_KEYS, ["valid_from"]).scan(
        changes, superseded_at=next_row_value("valid_from")
    )
    intervals = changes.select(
        *_ENTRY_KEYS,
        element_at(lit(list(ACTIONS)), col("entry.precedence")).alias("action"),
        "valid_from",
        least("superseded_at", "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & _is_before_end(col("valid_from"), col("valid_to"))
    )


def check_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Check each row of ``captures (page_id, url, fetched_at)`` against the list entries active at its fetch time.

    ``intervals`` comes from ``build_validity_intervals``. The result adds ``host``, ``blocked``, and the
    ``list_name, pattern, action, valid_from, valid_to`` of the best match, ranked by longest host, then longest path,
    then block over allow, then greatest list name. A capture without a host, a fetch time or an active entry is not
    blocked. Duplicate rows are preserved. Other columns are ignored.
    """
    captures = captures.select("page_id", "url", col("fetched_at").cast("timestamp"))
    intervals = store(intervals)
    max_depth = intervals.agg(F.max(size(split("pattern", "/")) - 1)).first()[0] or 0
    probes = captures.select(*_CAPTURE_KEYS).dropna().distinct()
    probes = probes.select(
        "*",
        _extract_host("url").alias("host"),
        F.slice(_extract_path_segments("url"), 1, max_depth).alias("segments"),
    )
    probes = probes.select(
        *_CAPTURE_KEYS,
        "segments",
        explode(_expand_parent_domains(col("host"))).alias("host"),
    )
    probes = probes.withColumn("depth", explode(sequence(lit(0), size("segments"))))
    probes = probes.select(
        *_CAPTURE_KEYS,
        _build_url_pattern(col("host"), F.slice("segments", 1, col("depth"))).alias(
            "pattern"
        ),
    )
    matches = store(
        join_dimension(
            probes, intervals.select(*_ENTRY_KEYS).distinct(), ["pattern"], "inner"
        )
    )

    host_length = length(substring_index("pattern", "/", 1))
    rank_key = struct(
        host_length, length("pattern"), _action_precedence("action"), "list_name"
    )
    entry = struct(*_ENTRY_KEYS, "action", "valid_from", "valid_to")
    best_matches = (
        _join_active_intervals(matches, intervals)
        .groupBy(*_CAPTURE_KEYS)
        .agg(max_by(entry, rank_key).alias("entry"))
    )
    is_blocked = col("entry.action").eqNullSafe("block").alias("blocked")
    joined = join_dimension(captures, best_matches, _CAPTURE_KEYS)
    return joined.select(
        *captures.columns, _extract_host("url").alias("host"), is_blocked, "entry.*"
    )


def _join_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe to the interval of its entry that contains its fetch time, dropping unmatched probes.

    Probes and interval starts are unioned into one timeline per entry, which is sliced by time for skewed hosts. This
    costs a sort and avoids a cross product of probes and intervals.
    """
    interval = struct("action", "valid_from", "valid_to").alias("interval")
    starts = intervals.select(
        *_ENTRY_KEYS, col("valid_from").alias("at"), lit(0).alias("is_probe"), interval
    )
    events = union_all(
        [
            starts,
            probes.select("*", col("fetched_at").alias("at"), lit(1).alias("is_probe")),
        ]
    )
    timeline = Timeline.fit(events, _ENTRY_KEYS, ["at", "is_probe"], _MIN_SLICE_ROWS)
    scanned = timeline.scan(events, latest=previous("interval"))
    is_active = col("latest").isNotNull() & _is_before_end(
        col("at"), col("latest.valid_to")
    )
    return scanned.filter((col("is_probe") == 1) & is_active).select(
        *_CAPTURE_KEYS, *_ENTRY_KEYS, "latest.*"
    )


def _is_before_end(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)


def _action_precedence(action_col: str) -> Column:
    return array_position(lit(list(ACTIONS)), col(action_col)).cast("int")


def _extract_host(url_col: str) -> Column:
    """Extract the lowercased host, stripping any leading wildcard and surrounding dots. Return null if it is empty."""
    host = regexp_replace(
        lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"^[*.]+|\.+$", ""
    )
    return nullif(host, lit(""))


def _extract_path_segments(url_col: str) -> Column:
    """Extract the URL-decoded path segments, dropping empty segments and resolving dot segments."""
    path = rtrim(regexp_extract(url_col, _URL_PATTERN, 2))
    segments = F.filter(
        split(coalesce(try_url_decode(path), path), "/"),
        lambda segment: ~segment.isin("", "."),
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    return aggregate(segments, array().cast("array<string>"), resolve_segment)


def _expand_parent_domains(host: Column) -> Column:
    """Return the host and its parent domains, up to the DNS limit of 127 labels. IP addresses are not expanded."""
    label_counts = sequence(lit(1), least(size(split(host, r"\.")), lit(127)))
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    return when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).when(
        host.isNotNull(), domains
    )


def _build_url_pattern(host: Column, segments: Column) -> Column:
    return when(host.isNotNull(), concat_ws("/", host, segments))
