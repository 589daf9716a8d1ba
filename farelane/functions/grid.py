"""Square spatial grids for mapping trip coordinates to cells."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START_CELL_COLUMNS = ("start_cell_x", "start_cell_y")
END_CELL_COLUMNS = ("ending_cell_x", "ending_cell_y")
ROUTE_COLUMNS = (*START_CELL_COLUMNS, *END_CELL_COLUMNS)
CELL_COLUMNS = ("cell_x", "cell_y")

# DDL schema fragments for the columns above.
START_CELL_TYPES, ROUTE_TYPES, CELL_TYPES = (
    ", ".join(f"{name} int" for name in columns)
    for columns in (START_CELL_COLUMNS, ROUTE_COLUMNS, CELL_COLUMNS)
)

_TRIP_ENDPOINTS = ("pickup", "dropoff")


@dataclass(frozen=True)
class Grid:
    """A grid of `size` by `size` cells, 1-indexed east and south from the north-west corner.

    Cell dimensions and corner coordinates are in degrees.
    """

    size: int
    cell_width: float
    cell_height: float
    west: float
    north: float

    def refined(self, factor: int) -> Grid:
        """Return a grid over the same area with each cell split into `factor` by `factor` cells."""
        width = self.cell_width / factor
        height = self.cell_height / factor
        return Grid(self.size * factor, width, height, self.west, self.north)

    def _position_formulas(self) -> list[str]:
        return [
            expr
            for endpoint in _TRIP_ENDPOINTS
            for expr in (
                f"(({endpoint}_longitude - {self.west!r}D) / {self.cell_width!r}D + 1)",
                f"(({self.north!r}D - {endpoint}_latitude) / {self.cell_height!r}D + 1)",
            )
        ]

    def positions(self) -> list[Column]:
        """Return fractional cell coordinates: pickup x and y, then drop-off x and y."""
        return [F.expr(expr) for expr in self._position_formulas()]

    def indexes(self) -> list[Column]:
        """Return positions truncated toward zero, with no bounds check; null on 64-bit overflow."""
        return [
            F.expr(f"try_cast({expr} AS BIGINT)") for expr in self._position_formulas()
        ]

    def holds_trip(self) -> Column:
        """Check that both trip endpoints are on the grid; null or false if a coordinate is null.

        The predicate uses raw coordinates so it can be pushed down to the scan. Its bounds are the
        exact doubles at which the position formulas cross the grid edges, so the two always agree.
        """

        def to_cell_x(longitude: float) -> float:
            return (longitude - self.west) / self.cell_width + 1

        def to_cell_y(latitude: float) -> float:
            return (self.north - latitude) / self.cell_height + 1

        west = _bisect_degrees(lambda longitude: to_cell_x(longitude) >= 1)
        east = _bisect_degrees(lambda longitude: to_cell_x(longitude) >= self.size + 1)
        south = _bisect_degrees(lambda latitude: to_cell_y(latitude) < self.size + 1)
        north = _bisect_degrees(lambda latitude: to_cell_y(latitude) < 1)
        predicates = (
            f"{endpoint}_longitude >= {west!r}D AND {endpoint}_longitude < {east!r}D AND "
            f"{endpoint}_latitude >= {south!r}D AND {endpoint}_latitude < {north!r}D"
            for endpoint in _TRIP_ENDPOINTS
        )
        return F.expr(" AND ".join(predicates))


def _bisect_degrees(predicate: Callable[[float], bool]) -> float:
    """Binary-search for the smallest double that satisfies a monotonic predicate."""
    low, high = -1000.0, 1000.0
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


# The New York grids: 300 by 300 cells of 500 m, and 600 by 600 cells of 250 m.
COARSE_GRID = Grid(
    300, cell_width=0.005986, cell_height=0.004491556, west=-74.913585, north=41.474937
)
FINE_GRID = COARSE_GRID.refined(2)


def map_trips_to_grid(trips: DataFrame, grid: Grid = COARSE_GRID) -> DataFrame:
    """Filter to trips with both endpoints on the grid and add the four `ROUTE_COLUMNS`."""
    cells = {
        name: position.try_cast("int")
        for name, position in zip(ROUTE_COLUMNS, grid.positions())
    }
    return trips.filter(grid.holds_trip()).withColumns(cells)


def alias_cell_columns(columns: tuple[str, str]) -> list[Column]:
    """Alias the x and y columns of one route endpoint to `CELL_COLUMNS`."""
    return [F.col(name).alias(alias) for name, alias in zip(columns, CELL_COLUMNS)]


def passes_lenient_bounds_check(grid: Grid = COARSE_GRID) -> Column:
    """Check only the lower bounds of the start cell and the upper bounds of the end cell."""
    return F.expr(
        "coalesce(start_cell_x >= 1 AND start_cell_y >= 1"
        f" AND ending_cell_x <= {grid.size} AND ending_cell_y <= {grid.size}, false)"
    )


def route_key() -> Column:
    """`ROUTE` as one text, such as `155_163_157_161`; null if an index is."""
    return F.expr(" || '_' || ".join(ROUTE_COLUMNS))


def with_route_key(
    trips: DataFrame, grid: Grid = COARSE_GRID, strict: bool = False
) -> DataFrame:
    """Add `route_key` and `in_bounds`, the result of the lenient bounds check.

    Unless `strict` is set, out-of-bounds trips are kept if all four cell indexes are non-null.
    """
    if strict:
        trips = trips.filter(grid.holds_trip())
    return (
        trips.withColumns(dict(zip(ROUTE_COLUMNS, grid.indexes())))
        .dropna(subset=list(ROUTE_COLUMNS))
        .withColumns(
            {"route_key": route_key(), "in_bounds": passes_lenient_bounds_check(grid)}
        )
    )
