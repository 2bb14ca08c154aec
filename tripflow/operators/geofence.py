"""Point-in-polygon joins for batch and streaming DataFrames.

Fences are split into tiles (see :mod:`tripflow.operators.tiling`) and matched to points by an
equi-join on the grid cell. A point costs one hash lookup and at most four edge tests per nearby
fence, all in generated code, regardless of the number of fences or the length of their rings.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import (
    Edge,
    Point,
    encode_cell_id,
    grid_cell,
    is_usable_ring,
    is_valid,
    ray_crosses,
)
from tripflow.operators.runs import nest_runs
from tripflow.operators.skew import BROADCAST_LIMIT_BYTES, salted_join
from tripflow.operators.stages import break_codegen_stage
from tripflow.operators.tiling import (
    EDGE_COLUMNS,
    EDGE_FIELDS,
    GRID_LEVELS,
    tile_fences,
)
from tripflow.storage.workspace import materialize_with_metrics

_TILE_BYTES = 256
_EDGE_BYTES = 56


@dataclass(frozen=True)
class FenceIndex:
    """A spatial index of fence tiles, with the statistics needed to plan joins to points.

    An index within the broadcast limit is broadcast, so points are matched without a shuffle.
    A larger index uses a salted shuffle join.
    """

    tiles: DataFrame
    fence_columns: tuple[str, ...]
    levels: tuple[int, ...]
    most_edges: int
    broadcastable: bool

    @classmethod
    def build(
        cls, fences: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> "FenceIndex":
        """Index the usable rings in ``fences.ring``. Other columns pass through to matches."""
        columns = [name for name in fences.columns if name != "ring"]
        valid_fences = fences.filter(is_usable_ring(F.col("ring"))).withColumn(
            "fence_bytes", F.octet_length(F.to_json(F.struct(*columns)))
        )
        level = F.col("tile_level")
        corner = Point(F.col("tile_west"), F.col("tile_south"))
        cell = _cell_key(corner, level, F.lit(list(GRID_LEVELS))[level])
        row_bytes = F.expr(
            f"{_TILE_BYTES} + fence_bytes + {_EDGE_BYTES} * size(tile_more_edges)"
        )
        tiles, metrics = materialize_with_metrics(
            tile_fences(valid_fences).withColumn("tile_cell", cell),
            levels=F.collect_set(level),
            most_edges=F.max("tile_edge_count"),
            size=F.sum(row_bytes),
        )
        return cls(
            tiles=tiles.drop("fence_bytes"),
            fence_columns=tuple(columns),
            levels=tuple(sorted(metrics["levels"])) or (0,),
            most_edges=metrics["most_edges"] or 0,
            broadcastable=(metrics["size"] or 0) <= broadcast_limit,
        )

    def match(
        self,
        df: DataFrame,
        point: Point,
        on: Sequence[str] = (),
        where: Column | None = None,
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Return one row per input row and fence containing its point, with the fence's columns.

        A pair must also match on the join keys ``on`` and satisfy ``where``, which is tested first.
        With ``keep_unmatched`` every input row appears at least once, at the cost of extra rows
        whose fence columns are null.
        """
        explode = F.explode_outer if keep_unmatched else F.explode
        cells = F.array(
            *(_cell_key(point, level, GRID_LEVELS[level]) for level in self.levels)
        )
        probes = _with_probe_columns(df, point, explode(F.when(is_valid(point), cells)))
        condition = self._holds if where is None else where & self._holds
        pairs = self._join(
            probes, self.tiles, on, condition, "left" if keep_unmatched else "inner"
        )
        return pairs.select(*dict.fromkeys([*df.columns, *self.fence_columns]))

    def gather(self, df: DataFrame, point: Point, *columns: Column | str) -> DataFrame:
        """Return each row once, as ``columns`` plus an array of ``fences`` containing its point.

        The first fence column must not be null. With a broadcast index a row's matches are
        contiguous, so they are collected into the array without a shuffle.
        """
        column_names = df.select(*columns).columns
        numbered = df.select(
            *columns, *point, F.monotonically_increasing_id().alias("row_no")
        )
        matches = self.match(numbered, point, keep_unmatched=True)
        matches = matches.select("row_no", *column_names, *self.fence_columns)
        if not self.broadcastable:
            matches = matches.repartition("row_no").sortWithinPartitions("row_no")
        return nest_runs(matches, "row_no", self.fence_columns, "fences")

    def lowest(self, df: DataFrame, point: Point, id_col: str, name: str) -> DataFrame:
        """Return each row once, with ``name`` set to the minimum ``id_col`` of its fences, or null.

        ``id_col`` must uniquely identify a fence. Finding the minimum needs no shuffle: an
        anti-join against the index drops every match for which a lower one exists.
        """
        tiles = self.tiles.withColumn("tile_fence", F.col(id_col)).drop(
            *self.fence_columns
        )
        is_lower = F.col("tile_fence") < F.col("probe_fence")
        tagged = df.withColumn(name, F.lit(None))
        for level in self.levels:
            cell = F.when(is_valid(point), _cell_key(point, level, GRID_LEVELS[level]))
            probes = _with_probe_columns(break_codegen_stage(tagged), point, cell)
            matches = self._join(probes, tiles, (), self._holds, "left").select(
                *probes.columns, F.col("tile_fence").alias("probe_fence")
            )
            tagged = self._join(
                matches, tiles, (), is_lower & self._holds, "left_anti"
            ).select(*df.columns, F.least(name, "probe_fence").alias(name))
        return tagged

    def unmatched(
        self,
        df: DataFrame,
        point: Point,
        on: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        """Return the input rows for which :meth:`match` would find no fence."""
        condition = self._holds if where is None else where & self._holds
        for level in self.levels:
            cell = F.when(is_valid(point), _cell_key(point, level, GRID_LEVELS[level]))
            probes = _with_probe_columns(break_codegen_stage(df), point, cell)
            df = self._join(probes, self.tiles, on, condition, "left_anti").select(
                *df.columns
            )
        return df

    def _join(
        self,
        probes: DataFrame,
        tiles: DataFrame,
        on: Sequence[str],
        condition: Column,
        how: str,
    ) -> DataFrame:
        join_keys = {
            "probe_cell": "tile_cell",
            **{name: f"tile_key_{name}" for name in on},
        }
        tiles = tiles.withColumnsRenamed(join_keys)
        if not self.broadcastable:
            return salted_join(probes, tiles, join_keys, condition, how)
        key_conditions = [
            F.col(left) == F.col(right) for left, right in join_keys.items()
        ]
        return probes.join(F.broadcast(tiles), [*key_conditions, condition], how)

    @cached_property
    def _holds(self) -> Column:
        """Whether the joined tile contains the probe's point.

        Edge tests are unrolled over flat columns, which keeps the generated method small enough
        for the JVM to compile. The slower array loop is added only if some tile needs it.
        """
        x, y = point = Point(F.col("probe_x"), F.col("probe_y"))
        west = F.col("tile_west")
        south = F.col("tile_south")
        size = F.col("tile_size")
        in_bounds = (x >= west) & (x < west + size) & (y >= south) & (y < south + size)

        def flips_parity(*fields: Column) -> Column:
            *endpoints, turn_y = fields
            return ray_crosses(Edge(*endpoints), point) != (y > turn_y)

        terms = [
            flips_parity(*map(F.col, names))
            for names in EDGE_COLUMNS[: self.most_edges]
        ]
        if self.most_edges > len(EDGE_COLUMNS):
            extra_flips = F.filter(
                "tile_more_edges",
                lambda edge: flips_parity(*map(edge.getField, EDGE_FIELDS)),
            )
            terms.append(F.size(extra_flips) % 2 == 1)
        is_interior_tile = F.col("tile_edge_count") == 0
        return in_bounds & (
            is_interior_tile | reduce(operator.ne, terms, F.col("tile_odd"))
        )


def _with_probe_columns(df: DataFrame, point: Point, cell: Column) -> DataFrame:
    """Add the coordinates and cell key needed to join to tiles.

    The coordinates are made non-null so that Spark infers no filter on them. Such a filter would
    be pushed down below a watermark, and trips without a point would no longer advance it.
    """
    x, y = (F.coalesce(coordinate, F.lit(math.nan)) for coordinate in point)
    return df.select(
        "*", x.alias("probe_x"), y.alias("probe_y"), cell.alias("probe_cell")
    )


def _cell_key(
    point: Point, level: Column | int, cells_per_degree: Column | float
) -> Column:
    """Encode a level and the point's cell at that level as a single join key.

    Deriving it from the finest cell keeps a tiny negative coordinate from being rounded to zero.
    """
    finest_cell = Point(*(F.floor(coordinate * GRID_LEVELS[0]) for coordinate in point))
    cell = grid_cell(finest_cell, cells_per_degree / GRID_LEVELS[0])
    return encode_cell_id(*cell) * len(GRID_LEVELS) + level
