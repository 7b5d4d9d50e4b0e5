"""URL filtering against any number of allow and block rules, using a sort-merge range join.

A canonical key is a reversed host followed by a path, so the URLs that match a rule form an interval of keys,
and any two intervals are either nested or disjoint. Keys are range-partitioned evenly, and each rule is
replicated to the partitions its interval overlaps. A single sorted scan per partition then tracks the active
rules on a stack. Neither side is broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import ascii_lower, shuffle_partitions, text_or_empty
from riskloom.session import ship_package

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_SLICE = 20
_BOUNDARY_KEY_BYTES = 512


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each row's id, URL, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to
    ``block``. If no rule matches, the verdict is ``default``. A rule without a host or a valid verdict is
    ignored, and a rule without a path matches every path.

    A null or malformed URL gets an empty host and path and the default verdict. URLs are never truncated for
    matching. Ids may be null, duplicate rows are preserved, and other columns are not read. Empty input returns
    an empty DataFrame.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    ship_package(pages.sparkSession)
    intervals = _build_rule_intervals(rules)
    depths = [row[0] for row in intervals.select("match.depth").distinct().collect()]
    probes = _build_probe_keys(
        pages.select(
            column(id_col).alias("id"), column(url_col).cast("string").alias("url")
        ),
        depths,
    )
    boundaries = pages.sparkSession.sparkContext.broadcast(
        _sample_partition_boundaries(probes)
    )

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    # 0xFF never occurs in UTF-8, so this sorts after every key prefixed by the rule's key.
    end_key = F.concat("key", F.lit(b"\xff"))
    replicated_rules = intervals.withColumn(
        "slice",
        F.explode(F.sequence(get_partition_id("key"), get_partition_id(end_key))),
    )
    merged = probes.withColumn("slice", get_partition_id("key")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    ordered = merged.repartitionById(
        len(boundaries.value) + 1, "slice"
    ).sortWithinPartitions("key")
    matches = ordered.mapInArrow(
        _match_probes_to_rules,
        ordered.select("id", "url", "is_first", "match").schema.toNullable(),
    )

    best_matches = matches.groupBy("id", "url").agg(
        F.max("match").alias("match"), F.count_if("is_first").alias("n_rows")
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )


def _reversed_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, *suffixes: Column) -> Column:
    """Build a binary sort key. ``?`` is a safe delimiter because it cannot occur in a host or path."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), *suffixes).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's key and a ``match`` struct that compares greater for higher-precedence rules."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    valid_rules = rules.filter(
        (host != "") & ~path.rlike("[?#]") & F.col("verdict").isin(*VERDICTS)
    )
    match = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.size(_reversed_host_labels(host)).alias("depth"),
        F.col("verdict"),
        F.concat(host, path).alias("rule"),
    )
    return valid_rules.select(
        _key(_reversed_host_labels(host), path).alias("key"), match.alias("match")
    ).distinct()


def _build_probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build a key for each URL and each of its parent domains with the same label count as some rule's host.

    Keys are salted with a hash of the id so that duplicates of a URL can spread across partitions.
    """
    depths = sorted(depths) or [1]
    salted_path = F.concat(
        url_path(F.col("url")), F.lit("#"), F.hex(F.hash("id").bitwiseAND(0xFFFFFF))
    )
    parsed = urls.select(
        "id",
        "url",
        _reversed_host_labels(url_host(F.col("url"))).alias("labels"),
        salted_path.alias("tail"),
    )
    is_first = F.col("depth") == depths[0]
    parsed = parsed.withColumn("depth", F.explode(F.lit(depths))).filter(
        is_first | (F.col("depth") <= F.size("labels"))
    )
    key = _key(F.slice("labels", 1, F.col("depth")), F.col("tail"))
    return parsed.select("id", "url", is_first.alias("is_first"), key.alias("key"))


def _sample_partition_boundaries(probes: DataFrame) -> list[bytes]:
    """Sample boundary keys that split the probes roughly evenly. They affect load balancing, not the result."""
    fraction = (
        _SAMPLES_PER_SLICE
        * shuffle_partitions(probes.sparkSession)
        / max(probes.count(), 1)
    )
    sample = probes.select(F.substring("key", 1, _BOUNDARY_KEY_BYTES)).sample(
        min(fraction, 1.0), seed=0
    )
    return sorted(bytes(row[0]) for row in sample.collect())[
        _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
    ]


def _match_probes_to_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe to the most specific rule whose interval contains its key."""
    rule_stack: list[tuple[bytes, tuple]] = []
    for batch in batches:
        matches = []
        for key, rule in zip(batch["key"].to_pylist(), batch["match"].to_pylist()):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            best_match = rule_stack[-1][1] if rule_stack else None
            if rule is None:
                matches.append(best_match)
            else:
                rule_stack.append((key, max(tuple(rule.values()), best_match or ())))
        probes = batch.filter(batch["match"].is_null()).select(
            ["id", "url", "is_first"]
        )
        yield probes.append_column("match", pa.array(matches, batch["match"].type))
