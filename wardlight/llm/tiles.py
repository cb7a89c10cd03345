"""Partition the pairwise comparisons within arbitrarily large groups into task-sized tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.partitioning import size_aware_join


def replicate_to_tiles(members: DataFrame, max_side_weight: int) -> DataFrame:
    """Replicate members across ``tile`` IDs so each left-right pair in a group shares exactly one tile.

    ``members`` has ``group``, ``id``, ``weight`` and the flags ``left`` and ``right``, which may both
    be true. In the result, the flags give the member's sides within that tile. Each side of a tile is
    limited to roughly ``max_side_weight``. A group missing either side produces no tiles.
    """

    def count_splits(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), F.col("weight"))) / max_side_weight)

    grid_shapes = members.groupBy("group").agg(
        count_splits("left").alias("rows"), count_splits("right").alias("columns")
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("id"), n_rows) * n_columns
    column_index = F.pmod(F.xxhash64("id"), n_columns)
    row_tiles = F.when(F.col("left"), F.sequence(row_start, row_start + n_columns - 1))
    column_tiles = F.when(
        F.col("right"), F.sequence(column_index, n_rows * n_columns - 1, n_columns)
    )
    side_flags = {
        "left": F.col("left") & (tile - tile % n_columns == row_start),
        "right": F.col("right") & (tile % n_columns == column_index),
    }
    return (
        size_aware_join(
            members, grid_shapes.dropna(subset=["rows", "columns"]), ["group"], "inner"
        )
        .withColumn(
            "tile",
            F.explode(
                F.coalesce(
                    F.array_union(row_tiles, column_tiles), row_tiles, column_tiles
                )
            ),
        )
        .withColumns(side_flags)
        .drop("rows", "columns", "weight")
    )
