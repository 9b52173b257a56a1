"""URL allow/block filtering, implemented as a sort-merge range join using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form
a contiguous interval in sort order. Rules and URLs are sorted together and processed by a sweep line
that keeps a stack of open intervals. The first pass finds the rule hosts matching each URL's host, and
the second finds the longest matching rule path for each of them. Neither side is broadcast, so the
rules table can be as large as the URL table, and a skewed host is spread over many range partitions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterwatch.llm.frames import stored
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.ranking import with_running_totals

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# UTF-8 never uses this byte, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, and its ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule (host plus path) takes precedence; ties prefer
    block over allow, then the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Hosts are lowercased (ASCII only); paths are compared without normalization.

    A URL that is null or has no ``://`` gets an empty host and path. A null rule path is treated as empty,
    and rules without a host or a valid verdict are ignored. Every row gets a verdict, including those
    with null or duplicate ids. Other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = _deduplicate_rules(rules)

    host_prefixes = (
        rules.select("host")
        .distinct()
        .select(
            _reversed_host_key(F.col("host")).alias("key"), F.col("host").alias("value")
        )
    )
    host_probes = parsed.select(
        _reversed_host_key(F.col("host")).alias("key"),
        F.struct("host", "path").alias("probe"),
    ).distinct()
    host_matches = find_matching_prefixes(host_prefixes, host_probes).select(
        "probe", F.explode("stack").alias("host")
    )

    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name).alias("size"),
        "verdict",
        F.length("host").alias("depth"),
        rule_name.alias("rule"),
    )
    path_prefixes = rules.select(
        _reversed_host_key(F.col("host"), F.col("path")).alias("key"),
        precedence.alias("value"),
    )
    path_probes = host_matches.select(
        _reversed_host_key(F.col("host"), F.col("probe.path")).alias("key"), "probe"
    )
    best_matches = (
        find_matching_prefixes(path_prefixes, path_probes)
        .groupBy("probe")
        .agg(F.max(F.array_max("stack")).alias("winner"))
    )

    joined = join_lookup(
        parsed,
        best_matches.select("probe.*", "winner.rule", "winner.verdict"),
        ["host", "path"],
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def find_matching_prefixes(prefixes: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each ``probe`` with a ``stack`` array holding the ``value`` of every matching prefix, shortest first.

    Both inputs have a binary ``key``, which must be unique in ``prefixes``. Each prefix sets the stack slot
    at its nesting depth when its interval starts and clears it when the interval ends. The sorted events
    are range-partitioned, and each partition is initialized with the slot state of the preceding partitions.
    """
    upper_bound = F.concat("key", F.lit(_UPPER_BOUND_SENTINEL)).alias("key")
    endpoints = F.array(
        F.struct("key", F.lit(1).alias("step")),
        F.struct(upper_bound, F.lit(-1).alias("step")),
    )
    boundaries = with_running_totals(
        prefixes.select("value", F.inline(endpoints)),
        [],
        ["key"],
        {"depth": F.col("step")},
    )
    is_start = F.col("step") > 0
    slot_index = F.col("depth") - is_start.cast("int")
    slot_value = F.struct(F.when(is_start, F.col("value")).alias("value"))
    slots = [
        f"slot_{index}"
        for index in range(boundaries.agg(F.max("depth")).first()[0] or 1)
    ]
    slot_updates = boundaries.select(
        "key",
        *(
            F.when(slot_index == index, slot_value).alias(slot)
            for index, slot in enumerate(slots)
        ),
    )

    sort_cols = ["key", "probe"]
    events = slot_updates.unionByName(probes, allowMissingColumns=True)
    partitioned = stored(
        events.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    last_updates = partitioned.groupBy("range").agg(
        *(
            F.max_by(slot, F.when(F.col(slot).isNotNull(), F.col("key"))).alias(slot)
            for slot in slots
        )
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_state = last_updates.select(
        "range",
        *(F.last(slot, True).over(preceding_window).alias(slot) for slot in slots),
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack = F.array_compact(
        F.array(*(F.last(slot, True).over(running_window)["value"] for slot in slots))
    )
    event_stacks = partitioned.unionByName(
        initial_state, allowMissingColumns=True
    ).select("probe", stack.alias("stack"))
    return event_stacks.filter(F.col("probe").isNotNull())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _ascii_lower(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    return valid_rules.groupBy(host, path).agg(F.max("verdict").alias("verdict"))


def _reversed_host_key(host: Column, path: Column | None = None) -> Column:
    """Encode ``www.example.com`` as ``com.example.www.``; append any path after ``/``, which hosts cannot contain."""
    reversed_host = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    )
    return (
        reversed_host if path is None else F.concat(reversed_host, F.lit("/"), path)
    ).cast("binary")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
