"""Point-in-interval range join, implemented as a binned equi-join.

Spark would otherwise compare every point with every range. Each range is split into grid cells
sized to its length, and each point probes its cell in every grid in use. This supports mixed range
lengths, and a point is only compared with ranges that contain it or have an endpoint near it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import broadcast_if_small, skew_join
from foldersift.sources.scratch import save_with_metrics, stage

# Cell size grows by a factor of 2 ** _GRID_BITS per grid. A range spans at most that many cells + 1.
_GRID_BITS = 4


def range_join(points: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Join each row of ``points`` to the narrow ``ranges`` that contain its integer ``column``.

    ``low`` and ``high`` are inclusive bounds. Nulls and reversed ranges match nothing, and
    duplicate rows multiply as in any join. Points are only shuffled when the ranges are too large
    to broadcast, in which case skewed cells are split.
    """
    length_expr = f"coalesce(try_subtract(bigint(high), bigint(low)), {2**63 - 1}L)"
    grid_expr = f"int((length(bin({length_expr})) - 1) DIV {_GRID_BITS} * {_GRID_BITS})"
    cells, metrics = save_with_metrics(
        ranges.where("low <= high")
        .withColumn("_grid", F.expr(grid_expr))
        .withColumn(
            "_cell", F.expr(f"explode(sequence({_cell('low')}, {_cell('high')}))")
        ),
        stage,
        count="count(*)",
        grids="collect_set(_grid)",
    )
    probes = points.withColumn(
        "_grid", F.explode(F.lit(sorted(metrics["grids"]) or [0]))
    )
    probes = probes.withColumn("_cell", F.expr(_cell(column)))
    candidates = skew_join(
        probes, broadcast_if_small(cells, metrics["count"]), ["_grid", "_cell"]
    )
    return candidates.where(f"`{column}` BETWEEN low AND high").drop("_grid", "_cell")


def _cell(column: str) -> str:
    return f"shiftright(bigint(`{column}`), _grid)"
