"""Run exact spatial queries in bulk, each with its own search area and row limit.

Queries traverse the target table's :mod:`block index <shutterwatch.operators.blocks>` top-down. At
each level they prune blocks outside the search area and blocks whose rows all rank beyond the
limit. A query for 5 places next to a million others therefore never joins with all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterwatch.functions.geo import (
    BoundingBox,
    chord_to_arc,
    haversine_m,
    round_distance,
)
from shutterwatch.operators.blocks import (
    DISTANCE_TOLERANCE_M,
    Blocks,
    cartesian_axes,
    build_block_index,
    squared_chord,
    squared_length,
)
from shutterwatch.operators.ranking import rank_in_groups, top_n_per_group
from shutterwatch.session import get_shuffle_partitions

# Sorting by a hash first is much faster than sorting by ids that share a long prefix.
_QUERY_KEY_COLUMNS = ("query_hash", "query_id")


def find_within_radius(
    queries: DataFrame, targets: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Find each query's nearest targets within its radius.

    Queries need ``query_id``, ``lat``, ``lon``, ``radius_m``; targets need ``id``, ``lat``, ``lon``. If
    ``max_rows`` is not passed, each query needs its own ``max_rows`` value (null for no limit). Returns
    ``query_id``, ``id``, ``distance`` in metres and a 1-based ``rank`` ordered by distance, then id.
    """
    order_by = ["rounded", "id"]
    if max_rows is None:
        ranked = _limit_per_query(_pairs_within_radius(queries, targets), order_by)
    else:
        pairs = _pairs_within_radius(
            queries.withColumn("max_rows", F.lit(max_rows)), targets, all_limited=True
        )
        ranked = top_n_per_group(pairs, _QUERY_KEY_COLUMNS, order_by, max_rows, "rank")
    return ranked.filter(F.col("rounded") <= F.col("radius_m")).select(
        "query_id", "id", "distance", "rank"
    )


def find_overlapping(
    queries: DataFrame, places: DataFrame, limited: bool = True
) -> DataFrame:
    """Find the places whose ``bbox`` overlaps each query box, keeping the smallest ids when a limit applies.

    Queries need ``query_id``, the four box edges and, if ``limited``, ``max_rows`` (null for no limit).
    Returns ``query_id`` and all place columns except ``bbox``.
    """
    payload_cols = places.drop("bbox").columns
    edges = [
        F.col(f"bbox.{edge}").cast("double").alias(edge) for edge in BoundingBox._fields
    ]
    targets = places.filter(BoundingBox.of("bbox.").is_known()).select(
        *payload_cols, *edges
    )

    query_box = BoundingBox.of("q_")
    mins = BoundingBox.of("min_")
    maxs = BoundingBox.of("max_")
    is_single_site = _is_single_site(BoundingBox._fields)
    all_rows_overlap = BoundingBox(maxs.xmin, mins.xmax, maxs.ymin, mins.ymax).overlaps(
        query_box
    )
    search = _SearchSpec(
        build_block_index(targets, ("ymin", "xmin"), [*BoundingBox._fields, "id"]),
        block_in_reach=BoundingBox(mins.xmin, maxs.xmax, mins.ymin, maxs.ymax).overlaps(
            query_box
        )
        & _within_bound(F.col("min_id")),
        row_in_reach=BoundingBox.of().overlaps(query_box) & _within_bound(F.col("id")),
        best=F.col("min_id"),
        # Ids are consecutive in a single-site block. Elsewhere they are scattered, so only the smallest counts.
        sure_key=F.when(is_single_site, F.col("max_id")).otherwise(F.col("min_id")),
        sure_rows=F.when(~all_rows_overlap, 0)
        .when(is_single_site, F.col("size"))
        .otherwise(1),
        bound=F.least("bound", "cutoff"),
    )
    max_rows = (
        F.col("max_rows") if limited else F.lit(None).cast("int").alias("max_rows")
    )
    query_df = queries.select(
        "query_id",
        max_rows,
        *[F.col(edge).alias(f"q_{edge}") for edge in BoundingBox._fields],
    )
    pairs = search.pairs(
        query_df.withColumn("bound", F.lit(None).cast("string"))
    ).select(*_QUERY_KEY_COLUMNS, "max_rows", *payload_cols)
    return (_limit_per_query(pairs, ["id"]) if limited else pairs).select(
        "query_id", *payload_cols
    )


@dataclass(frozen=True)
class _SearchSpec:
    """A branch-and-bound search, defined by expressions over a query joined with block statistics or a row.

    ``best`` is a lower bound on a block's sort keys, and ``sure_rows`` of its rows are guaranteed to sort
    at or before ``sure_key``. These give the ``cutoff`` key by which the query's row limit is certain to be met.
    ``bound`` uses the cutoff to update the query's ``bound`` column, which the ``*_in_reach`` predicates may read.
    """

    blocks: Blocks
    block_in_reach: Column
    row_in_reach: Column
    best: Column
    sure_key: Column
    sure_rows: Column
    bound: Column

    def pairs(self, queries: DataFrame, all_limited: bool = False) -> DataFrame:
        """Join queries to the rows in their search area, pruning most rows that rank beyond the limit."""
        partitioned = queries.withColumn("query_hash", F.xxhash64("query_id"))
        partitioned = partitioned.repartition(
            get_shuffle_partitions(queries.sparkSession), "query_hash"
        )
        frontier = self._descend(
            partitioned.filter(F.isnotnull("max_rows")), limited=True
        )
        if not all_limited:
            frontier = frontier.unionByName(
                self._descend(partitioned.filter(F.isnull("max_rows")), limited=False)
            )
        return frontier.join(
            self.blocks.rows, (F.col("open") == F.col("parent")) & self.row_in_reach
        )

    def _descend(self, queries: DataFrame, limited: bool) -> DataFrame:
        """Traverse the index. Unlimited queries can match any number of blocks, so must skip the per-query window."""
        frontier = queries.withColumn("open", self.blocks.each_root())
        for level in self.blocks.levels:
            candidates = frontier.join(
                level, (F.col("open") == F.col("parent")) & self.block_in_reach
            )
            candidates = candidates.withColumn("open", F.col("block"))
            frontier = (self._promising(candidates) if limited else candidates).select(
                *frontier.columns
            )
        return frontier

    def _promising(self, candidates: DataFrame) -> DataFrame:
        query_window = Window.partitionBy(*_QUERY_KEY_COLUMNS).orderBy("sure_key")
        running_window = query_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = query_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            candidates.withColumns(
                {
                    "best": self.best,
                    "sure_key": self.sure_key,
                    "sure_rows": self.sure_rows,
                }
            )
            .withColumn(
                "is_full", F.sum("sure_rows").over(running_window) >= F.col("max_rows")
            )
            .withColumn(
                "cutoff",
                F.first(F.when(F.col("is_full"), F.col("sure_key")), True).over(
                    full_window
                ),
            )
            .filter(F.isnull("cutoff") | (F.col("best") <= F.col("cutoff")))
            .withColumn("bound", self.bound)
        )


def _pairs_within_radius(
    queries: DataFrame, targets: DataFrame, all_limited: bool = False
) -> DataFrame:
    """Return query-target pairs with ``distance`` and its ``rounded`` value, which may slightly exceed the radius."""
    min_squared_distance = squared_length(
        "greatest(min_{0} - q_{0}, q_{0} - max_{0}, 0D)"
    )
    max_squared_distance = squared_length("greatest(q_{0} - min_{0}, max_{0} - q_{0})")

    def distance_to(prefix: str) -> Column:
        return haversine_m(
            F.col("q_lat"), F.col("q_lon"), F.col(f"{prefix}lat"), F.col(f"{prefix}lon")
        )

    def build_sort_key(bound_m: Column, id_col: str) -> Column:
        """Use exact distance and id for single-site blocks, whose rows are equidistant, else the distance bound."""
        exact_key = F.struct(
            round_distance(distance_to("min_")).alias("metres"),
            F.col(id_col).alias("id"),
        )
        bound_key = F.struct(bound_m.alias("metres"), F.lit(None).alias("id"))
        return F.when(_is_single_site(["lat", "lon"]), exact_key).otherwise(bound_key)

    search = _SearchSpec(
        build_block_index(
            targets.select("id", "lat", "lon"),
            ("lat", "lon"),
            ["lat", "lon", "id"],
            cartesian_axes(),
        ),
        block_in_reach=_within_bound(min_squared_distance),
        row_in_reach=_within_bound(squared_length("q_{0} - {0}")),
        best=build_sort_key(
            chord_to_arc(F.sqrt(min_squared_distance) - DISTANCE_TOLERANCE_M), "min_id"
        ),
        sure_key=build_sort_key(
            chord_to_arc(F.sqrt(max_squared_distance) + DISTANCE_TOLERANCE_M)
            + DISTANCE_TOLERANCE_M,
            "max_id",
        ),
        sure_rows=F.col("size"),
        bound=F.least(
            "bound",
            F.when(
                F.isnotnull("cutoff"),
                squared_chord(F.col("cutoff.metres"), DISTANCE_TOLERANCE_M),
            ),
        ),
    )
    query_df = queries.select("query_id", "radius_m", "max_rows", "lat", "lon")
    query_df = query_df.withColumns(
        {
            **cartesian_axes("q_"),
            "bound": squared_chord(F.col("radius_m"), DISTANCE_TOLERANCE_M),
        }
    )
    pairs = search.pairs(
        query_df.withColumnsRenamed({"lat": "q_lat", "lon": "q_lon"}), all_limited
    )
    with_distance = pairs.select(
        *_QUERY_KEY_COLUMNS,
        "radius_m",
        "max_rows",
        "id",
        distance_to("").alias("distance"),
    )
    return with_distance.withColumn("rounded", round_distance(F.col("distance")))


def _limit_per_query(pairs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    ranked = rank_in_groups(pairs, _QUERY_KEY_COLUMNS, order_by, "rank")
    return ranked.filter(F.isnull("max_rows") | (F.col("rank") <= F.col("max_rows")))


def _is_single_site(coord_cols: Sequence[str]) -> Column:
    """Check whether all rows in a block have identical coordinates."""
    return F.expr(" AND ".join(f"min_{name} = max_{name}" for name in coord_cols))


def _within_bound(value: Column) -> Column:
    return F.isnull("bound") | (value <= F.col("bound"))
