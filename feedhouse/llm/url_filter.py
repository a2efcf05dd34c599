"""Point-in-time matching of captures against URL block/allow lists, using only the DataFrame API.

Each list is a change log with ``list_name``, ``pattern``, ``action`` and ``effective_at``. A
``block`` or ``allow`` action stays active until the same list's next entry for that pattern, which
may be a ``remove``. A pattern is a domain with an optional path, and also matches all subdomains
and subpaths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    when,
    xxhash64,
)

from feedhouse.llm.corpus import Store, workspace
from feedhouse.sources.scratch import materialize

# In ascending priority, to break ties between entries with the same list, pattern and timestamp.
_ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity intervals during which each list blocks or allows a pattern.

    The result has ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and
    ``valid_to`` (exclusive, null for current entries). Entries without a host, timestamp or
    recognized action are ignored. A null list name is treated as its own list.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    changes = (
        entries.filter(size(labels) > 0)
        .select(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            col("effective_at").alias("valid_from"),
            array_position(lit(list(_ACTIONS)), col("action")).alias("rank"),
        )
        .filter("valid_from IS NOT NULL AND rank > 0")
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max("rank").cast("int").alias("rank"))
        .withColumn(
            "day", struct("list_name", "pattern", to_date("valid_from").alias("date"))
        )
    )
    # Find the next change within the same day first, then across days, so that no window partition
    # has to hold the full history of a frequently updated pattern.
    by_day = Window.partitionBy("day.list_name", "day.pattern").orderBy("day.date")
    next_days = changes.groupBy("day").agg(
        lead(F.min("valid_from")).over(by_day).alias("later")
    )
    next_within_day = lead("valid_from").over(
        Window.partitionBy("day").orderBy("valid_from")
    )
    return (
        changes.join(next_days, "day")
        .select(
            "list_name",
            "pattern",
            element_at(lit(list(_ACTIONS)), col("rank")).alias("action"),
            "valid_from",
            coalesce(next_within_day, "later").alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, num_salts: int = 16
) -> DataFrame:
    """Add or replace ``blocked`` and the matched ``list_name``, ``pattern`` and ``valid_from``.

    ``captures`` must have ``url`` and ``fetched_at``. Among entries active at fetch time, the one
    with the most host labels takes precedence, then the one with the most path segments. Ties go to
    ``block``, then to the first list by name. Matching ignores case, scheme, user, port, query and
    fragment.

    Lookups for each pattern are partitioned by day and salted into ``num_salts`` buckets to avoid
    skew from hot hosts.

    Unmatched captures, including those with a null URL or timestamp, are not blocked and have null
    entry columns. All rows, including duplicates, and all other columns are preserved. Either input
    may be empty.
    """
    capture = struct("url", "fetched_at").alias("capture")
    pattern = col("entry.pattern")
    precedence = struct(
        -size(_host_labels(pattern)),
        -size(_path_segments(pattern)),
        col("entry.action") != "block",
        "entry.list_name",
    )
    with workspace(captures.sparkSession) as store:
        intervals = store(build_validity_intervals(entries))
        lookups = store(
            _expand_candidate_patterns(
                captures.select(capture).distinct(), intervals, num_salts
            )
        )
        active_entries = _join_active_entries(lookups, intervals, store).groupBy(
            "capture"
        )
        best_matches = materialize(
            active_entries.agg(min_by("entry", precedence).alias("entry"))
        )

    entry_cols = ["list_name", "pattern", "valid_from"]
    packed = captures.drop("blocked", *entry_cols).select(
        capture, struct("*").alias("row")
    )
    return packed.join(best_matches, "capture", "left").select(
        "row.*",
        col("entry.action").eqNullSafe("block").alias("blocked"),
        *[f"entry.{name}" for name in entry_cols],
    )


def _expand_candidate_patterns(
    captures: DataFrame, intervals: DataFrame, num_salts: int
) -> DataFrame:
    """Explode each capture into all patterns that could match, up to the maximum listed depth."""
    listed_pattern = col("pattern")
    max_labels, max_segments = intervals.agg(
        F.max(size(_host_labels(listed_pattern))),
        F.max(size(_path_segments(listed_pattern))),
    ).first()
    url = col("capture.url")
    labels = col("labels")
    segments = col("segments")
    label_counts = sequence(lit(1), least(size(labels), lit(max_labels or 1)))
    segment_counts = sequence(lit(0), least(size(segments), lit(max_segments or 0)))
    pattern = _build_pattern(
        F.slice(labels, -col("n_labels"), "n_labels"),
        F.slice(segments, 1, "n_segments"),
    )
    salted_key = struct(
        pattern.alias("pattern"),
        to_date("capture.fetched_at").alias("day"),
        pmod(xxhash64("capture"), num_salts).alias("salt"),
    )
    return (
        captures.withColumns(
            {"labels": _host_labels(url), "segments": _path_segments(url)}
        )
        .filter(col("capture.fetched_at").isNotNull() & (size(labels) > 0))
        .withColumn("n_labels", explode(label_counts))
        .withColumn("n_segments", explode(segment_counts))
        .select(salted_key.alias("cell"), "capture")
    )


def _join_active_entries(
    lookups: DataFrame, intervals: DataFrame, store: Store
) -> DataFrame:
    """Match captures to the entries active at fetch time with an as-of join.

    Within each ``cell`` (pattern, day and salt), captures are sorted together with the intervals
    that overlap that day.
    """
    day = col("cell.day")
    overlap_condition = (
        (col("pattern") == col("cell.pattern"))
        & (to_date("valid_from") <= day)
        & (day <= coalesce(to_date("valid_to"), day))
    )
    interval_starts = store(
        lookups.select("cell")
        .distinct()
        .join(intervals, overlap_condition)
        .select(
            "cell",
            "list_name",
            col("valid_from").alias("time"),
            struct(*intervals.columns).alias("entry"),
        )
    )
    fetches = lookups.join(
        interval_starts.select("cell", "list_name").distinct(), "cell"
    ).withColumn("time", col("capture.fetched_at"))
    as_of_window = (
        Window.partitionBy("cell", "list_name")
        .orderBy("time", isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        interval_starts.unionByName(fetches, allowMissingColumns=True)
        .select(
            "capture", last("entry", ignorenulls=True).over(as_of_window).alias("entry")
        )
        .filter("capture IS NOT NULL AND entry IS NOT NULL")
        .filter("entry.valid_to IS NULL OR capture.fetched_at < entry.valid_to")
    )


def _host_labels(url: Column) -> Column:
    """Split the host into labels. An IP address is one label, since it has no parent domains."""
    host = regexp_extract(lower(url), _URL_PATTERN, 1)
    return when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        array_remove(split(host, r"\."), "")
    )


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
