"""Distance-based spatial joins."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, struct

from tallyhouse.functions.geo import cartesian_km, distance_km
from tallyhouse.operators.joins import lookup_join, salted_join


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    left_position: str,
    right_position: str,
    radius_km: float,
    unequal_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Join each left row to the right rows at most ``radius_km`` away, adding ``distance_km``.

    Uses a 3D grid with cells slightly over two radii wide. Each right row is assigned to one cell,
    and each left row probes the eight cells around its nearest corner, which cover the whole
    radius. Dense cells are salted across many tasks.

    ``unequal_cols`` names a left and a right low-cardinality column that must differ. Rows with
    equal values are never compared, because a left row only probes the other values in a cell.
    """
    cell_size = 2.001 * radius_km

    def get_cell_id(position_col: str, shift: float) -> Column:
        x, y, z = (
            floor(axis / cell_size - shift) for axis in cartesian_km(col(position_col))
        )
        return _grid_cell_id(x, y, z)

    cell_offsets = lit([_grid_cell_id(*offset) for offset in product((0, 1), repeat=3)])
    left_cells = (
        left.withColumn("_cube", get_cell_id(left_position, 0.5))
        .withColumn("_step", explode(cell_offsets))
        .select(*left.columns, (col("_cube") + col("_step")).alias("_cube"))
    )
    right_cells = right.withColumn("_cube", get_cell_id(right_position, 0))
    if unequal_cols:
        left_col, right_col = map(col, unequal_cols)
        cell_values = right_cells.select("_cube", right_col.alias("_kind")).distinct()
        left_cells = lookup_join(left_cells, cell_values, "_cube").where(
            left_col != col("_kind")
        )
        left_cells = left_cells.withColumn("_cube", struct("_cube", "_kind")).drop(
            "_kind"
        )
        right_cells = right_cells.withColumn(
            "_cube", struct("_cube", right_col.alias("_kind"))
        )
    return (
        salted_join(left_cells, right_cells, "_cube")
        .drop("_cube")
        .withColumn("distance_km", distance_km(col(left_position), col(right_position)))
        .where(col("distance_km") <= radius_km)
    )


def _grid_cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    """Pack three coordinates into one join key. Collisions only occur a million cells apart."""
    return (x * 2**20 + y) * 2**20 + z
