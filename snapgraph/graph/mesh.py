"""Repulsive forces between weighted points, approximated on grids instead of summed pairwise.

Implements multilevel summation (Skeel, Tezcan and Hardy, "Multiple Grid Methods for Classical
Molecular Dynamics", 2002). The coarsest grid captures long-range forces but smooths them within a
few cells. Each finer grid adds the short-range correction to the previous one. That correction is
zero beyond a cutoff radius, so finer grids are partitioned into tiles that are solved
independently, and only where there are points. No task holds more than one tile, regardless of
the resolution.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are summed as multiples of 1 / FIXED_POINT_SCALE, so results do not depend on summation order.
FIXED_POINT_SCALE = 2**20

# The refinement factor between consecutive grids, and the smoothing radius in cells.
_ZOOM, _BLUR = 8, 2
_KERNEL_RADIUS = _ZOOM * _BLUR + 1

_CELL_KEY = ["across", "up"]
_CORNERS = tuple(product((0, 1), repeat=2))
_FORCE_COLUMNS = [f"push_{axis}{i}{j}" for i, j in _CORNERS for axis in "xy"]


@dataclass(frozen=True)
class Mesh:
    """A grid hierarchy over the square from -1 to 1, the finest at least ``resolution`` cells wide.

    Each tile is ``tile_cells`` cells wide, and the coarsest grid fits in a single tile.
    """

    resolution: int
    tile_cells: int = 192

    @property
    def sizes(self) -> list[int]:
        """The number of cells per side of each grid, coarsest first."""
        size, n_levels = self.resolution, 1
        while size > self.tile_cells:
            size, n_levels = math.ceil(size / _ZOOM), n_levels + 1
        return [size * _ZOOM**level for level in range(n_levels)]

    @property
    def blur(self) -> float:
        """The smoothing radius, within which the repulsion falls off to zero."""
        return 2 * _BLUR / self.sizes[-1]

    def with_push(
        self, df: DataFrame, masses: DataFrame, total_degree: int
    ) -> DataFrame:
        """Add ``push_x`` and ``push_y``, the repulsion from all ``masses`` at each row's position.

        Each mass has ``x``, ``y`` and ``degree``, and exerts a force of its share of
        ``total_degree`` divided by the distance. Each row's ``x`` and ``y`` must coincide with one
        of the masses, which exerts no force on that row.
        """
        result = df.withColumns({f"push_{axis}": F.lit(0.0) for axis in "xy"})
        force_exprs = [
            " + ".join(
                [force_col, *(f"{force_col}{i}{j} * near{i}{j}" for i, j in _CORNERS)]
            )
            + f" AS {force_col}"
            for force_col in ("push_x", "push_y")
        ]
        for level, size in enumerate(self.sizes):
            field = self._field(masses, level, total_degree)
            # The coarsest grid is always a single tile, so broadcast it to avoid shuffling the rows.
            field = field.hint("shuffle_hash") if level else F.broadcast(field)
            result = (
                _with_cell_weights(result, size)
                .join(field, _CELL_KEY)
                .selectExpr(*df.columns, *force_exprs)
            )
        return result

    def array_push(
        self, total_degree: int
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a single-task NumPy version of :meth:`with_push` that takes positions and degrees."""
        grids = [
            (size, self._kernel(level), self._side(level)(size + 1))
            for level, size in enumerate(self.sizes)
        ]
        spectrum_cache = {}

        def compute_repulsion(positions: np.ndarray, degree: np.ndarray) -> np.ndarray:
            total_force = np.zeros(len(positions), complex)
            for size, kernel_fft, fft_size in grids:
                if size not in spectrum_cache:
                    spectrum_cache[size] = kernel_fft(fft_size) / (
                        total_degree * FIXED_POINT_SCALE
                    )
                (frac_x, frac_y), cell = np.modf(
                    np.clip((positions.T + 1) * (size / 2), 0, size - 1e-6)
                )
                cell_x, cell_y = cell.astype(int)
                corner_indices = np.array(
                    [(cell_x + i) * fft_size + cell_y + j for i, j in _CORNERS]
                )
                corner_weights = np.abs(
                    [(1 - i - frac_x) * (1 - j - frac_y) for i, j in _CORNERS]
                )
                corner_masses = degree * np.trunc(corner_weights * FIXED_POINT_SCALE)
                mass_grid = np.bincount(
                    corner_indices.ravel(), corner_masses.ravel(), fft_size**2
                ).reshape(fft_size, fft_size)
                field = np.fft.ifft2(np.fft.fft2(mass_grid) * spectrum_cache[size])
                total_force += (field.ravel()[corner_indices] * corner_weights).sum(
                    axis=0
                )
            return np.column_stack([total_force.real, total_force.imag])

        return compute_repulsion

    def _field(self, masses: DataFrame, level: int, total_degree: int) -> DataFrame:
        """Compute one grid level's force contribution at the four corners of each occupied cell."""
        size = self.sizes[level]
        mass_exprs = (
            f"sum(degree * bigint(near{i}{j} * {FIXED_POINT_SCALE})) AS mass{i}{j}"
            for i, j in _CORNERS
        )
        cells = (
            _with_cell_weights(masses, size)
            .groupBy(*_CELL_KEY)
            .agg(*map(F.expr, mass_exprs))
        )
        for axis in _CELL_KEY:
            low = f"greatest({axis} - {_KERNEL_RADIUS}, 0)"
            high = f"least({axis} + {_KERNEL_RADIUS}, {size - 1})"
            tile_range = (
                f"sequence({low} DIV {self.tile_cells}, {high} DIV {self.tile_cells})"
            )
            cells = cells.selectExpr("*", f"explode({tile_range}) AS tile_{axis}")
        schema = ", ".join(
            [*(f"{c} int" for c in _CELL_KEY), *(f"{c} double" for c in _FORCE_COLUMNS)]
        )
        tiles = cells.groupBy("tile_across", "tile_up")
        return tiles.applyInArrow(
            self._tile_solver(level, total_degree * FIXED_POINT_SCALE), schema
        )

    def _tile_solver(
        self, level: int, total_mass: int
    ) -> Callable[[tuple, pa.Table], pa.Table]:
        """Build a UDF that maps the masses in a tile and its halo to its occupied cells' corner forces."""
        tile_cells = self.tile_cells
        get_fft_size = self._side(level)
        kernel_fft = self._kernel(level)

        # Nested so that it is pickled by value and executors do not need this package installed.
        def solve_tile(tile_key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
            cell_indices = np.column_stack(
                [cells[axis].to_numpy() for axis in _CELL_KEY]
            )
            is_in_tile = (
                cell_indices // tile_cells == [part.as_py() for part in tile_key]
            ).all(axis=1)
            cell_x, cell_y = (cell_indices - cell_indices.min(axis=0)).T
            fft_size = get_fft_size(max(cell_x.max(), cell_y.max()) + 2)
            mass_grid = np.zeros((fft_size, fft_size))
            for i, j in _CORNERS:
                mass_grid[cell_x + i, cell_y + j] += (
                    cells[f"mass{i}{j}"].to_numpy() / total_mass
                )
            field = np.fft.ifft2(np.fft.fft2(mass_grid) * kernel_fft(fft_size))

            corner_forces = (
                field[cell_x[is_in_tile] + i, cell_y[is_in_tile] + j]
                for i, j in _CORNERS
            )
            force_components = [
                part for force in corner_forces for part in (force.real, force.imag)
            ]
            return pa.table(
                [
                    *cells.select(_CELL_KEY).filter(is_in_tile).columns,
                    *force_components,
                ],
                _CELL_KEY + _FORCE_COLUMNS,
            )

        return solve_tile

    @staticmethod
    def _side(level: int) -> Callable[[int], int]:
        """Return a function that pads a span of cells to an FFT size that avoids wraparound."""
        return lambda span: 32 * math.ceil(
            (span + (_KERNEL_RADIUS if level else span)) / 32
        )

    def _kernel(self, level: int) -> Callable[[int], np.ndarray]:
        """Return a function that computes the FFT of a level's unit-mass force kernel at a given size."""
        size = self.sizes[level]
        fine_kernel = make_force_kernel(2 * _BLUR / size)
        coarse_kernel = make_force_kernel(2 * _BLUR * _ZOOM / size)

        def kernel_fft(fft_size: int) -> np.ndarray:
            offsets = np.fft.fftfreq(fft_size, 1 / fft_size) * 2 / size
            displacement = offsets[:, None] + 1j * offsets
            squared_dist = offsets[:, None] ** 2 + offsets**2
            return np.fft.fft2(
                displacement
                * (
                    fine_kernel(squared_dist)
                    - (coarse_kernel(squared_dist) if level else 0)
                )
            )

        return kernel_fft


def _with_cell_weights(points: DataFrame, size: int) -> DataFrame:
    """Add each point's grid cell and its bilinear corner weights (``near*``), which sum to 1."""
    x, y = (
        f"least(greatest(({axis} + 1) * {size / 2}D, 0D), {size - 1e-6}D)"
        for axis in "xy"
    )
    return points.selectExpr(
        "*",
        f"int({x}) AS across",
        f"int({y}) AS up",
        *(
            f"abs(({1 - i} - {x} % 1) * ({1 - j} - {y} % 1)) AS near{i}{j}"
            for i, j in _CORNERS
        ),
    )


def make_force_kernel(smoothing_radius: float) -> Callable[[np.ndarray], np.ndarray]:
    """Return a kernel for force over distance: ``1 / squared_dist``, smoothed within the radius."""
    return lambda squared_dist: (
        2 - np.minimum(squared_dist / smoothing_radius**2, 1)
    ) / np.maximum(squared_dist, smoothing_radius**2)
