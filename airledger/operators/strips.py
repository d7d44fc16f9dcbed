"""Rasters stored as strips: ``vals[i]`` is the cell in row ``iy`` and column ``ix0 + i``.

Cells that aren't stored are 0, and null or NaN elements are missing. Rasters are aligned while still in strip form,
so the shuffle moves one row per strip; cells are exploded and filtered afterwards.

In tables with a ``fire_type`` column, strips with a null fire type hold a variable's values. Strips that match them
on all other labels hold each fire type's share of that variable.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import is_nonzero_or_missing, nan_to_null

# Fire type assigned to variables that have no shares.
UNSPLIT = "ALL"

# Layers are joined on tiles of one row by TILE_WIDTH columns. Cell tables are written in bands of BAND_ROWS rows.
TILE_WIDTH = 16
BAND_ROWS = 128


def row_band(row_col: str) -> Column:
    """Return a grid row's band index. Used with the year to parallelise writes to a table partitioned only by year."""
    return F.floor(F.col(row_col) / BAND_ROWS)


def split_at_tile_borders(strips: DataFrame) -> DataFrame:
    """Split strips at tile borders and add each segment's ``tile`` index."""
    start = F.col("ix0")
    end = F.col("ix0") + F.array_size("vals")
    tiles = F.sequence(
        *(
            F.floor(column / TILE_WIDTH).cast("int")
            for column in (start, F.greatest(end - 1, start))
        )
    )
    segment_start = F.greatest(start, F.col("tile") * TILE_WIDTH)
    segment = F.slice(
        "vals",
        segment_start - start + 1,
        (F.col("tile") + 1) * TILE_WIDTH - segment_start,
    )
    return strips.withColumn("tile", F.explode(tiles)).withColumns(
        {"ix0": segment_start, "vals": segment}
    )


def partition_by_tile(strips: DataFrame) -> DataFrame:
    """Split and repartition strips by tile, so pairing their cells and attaching layers needs no further shuffle."""
    return split_at_tile_borders(strips).repartition("iy", "tile")


def attach_layer(cells: DataFrame, layer: DataFrame, output_col: str) -> DataFrame:
    """Add a layer's value to each cell of strips from ``partition_by_tile``, matching on position and layer labels.

    The layer is also shuffled as strips, then aggregated into one map per tile. Cells it doesn't cover get null.
    """
    keys = [*_other_columns(layer, "iy", "ix0", "vals"), "ix"]
    tiles = to_cells(partition_by_tile(layer), output_col)
    for depth in reversed(range(len(keys))):
        by_key = F.map_from_entries(F.collect_list(F.struct(keys[depth], output_col)))
        tiles = tiles.groupBy("iy", "tile", *keys[:depth]).agg(by_key.alias(output_col))
    joined = cells.join(tiles.hint("shuffle_hash"), ["iy", "tile"], "left")
    return joined.withColumn(
        output_col, reduce(F.try_element_at, keys, F.col(output_col))
    )


def to_cells(strips: DataFrame, value: str = "amount") -> DataFrame:
    """Explode strips to one row per element, with column index ``ix`` and the other columns. NaN becomes null."""
    return _explode_elements(strips, "vals").select(
        *_other_columns(strips, "ix0", "vals"),
        _column_index(),
        nan_to_null("element").alias(value),
    )


def pair_with_shares(strips: DataFrame) -> DataFrame:
    """Return one row per cell and fire type, with the variable's ``value`` and that type's ``share`` of it.

    A variable without shares keeps its null fire type and gets a share of 1.
    """
    is_share = F.isnotnull("fire_type")
    paired = _with_variable_values(strips).where(is_share | (F.col("n_shares") == 0))
    return _explode_elements(paired, "vals").select(
        *_other_columns(strips, "vals"),
        _column_index(),
        nan_to_null(F.get("variable", "position")).alias("value"),
        F.when(is_share, nan_to_null("element")).otherwise(1.0).alias("share"),
    )


def split_by_shares(strips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Like ``split_by_fire_type``, but read ``fire_types`` (empty if unsplit) from a lookup keyed by some labels."""
    paired = _with_variable_values(_drop_empty_shares(strips)).join(
        lookup, _other_columns(lookup, "fire_types")
    )
    return _apply_shares(
        paired, _other_columns(strips, "fire_type", "ix0", "vals"), F.col("fire_types")
    )


def split_by_fire_type(strips: DataFrame, fire_types: Sequence[str]) -> DataFrame:
    """Return cells per fire type with ``amount`` as value times share, null if either is missing. Zeros are dropped.

    Most share strips are all zeros and are filtered out at the scan. They could only contribute a null amount where
    the variable is missing, and the variable's own strip already produces those rows for every fire type.
    """
    paired = _with_variable_values(_drop_empty_shares(strips))
    return _apply_shares(
        paired,
        _other_columns(strips, "fire_type", "ix0", "vals"),
        F.lit(list(fire_types)),
    )


def merge_layers(strips: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Pivot strips from ``partition_by_tile`` to one row per cell and one column per ``layer``, null if missing.

    Strips that are 0 in all layers produce no rows.
    """
    if len(layers) == 1:
        return to_cells(strips.where(_has_nonzero_values()).drop("layer"), *layers)
    labels = _other_columns(strips, "layer", "ix0", "vals")
    pivoted = (
        strips.where(_has_nonzero_values())
        .groupBy(*labels, "ix0")
        .agg(
            *(
                F.first(
                    F.when(F.col("layer") == name, F.col("vals")), ignorenulls=True
                ).alias(name)
                for name in layers
            )
        )
    )
    values = (
        F.when(F.isnull(name), 0.0)
        .otherwise(nan_to_null(F.get(name, "position")))
        .alias(name)
        for name in layers
    )
    return _explode_elements(pivoted, F.coalesce(*layers)).select(
        *labels, _column_index(), *values
    )


def _drop_empty_shares(strips: DataFrame) -> DataFrame:
    return strips.where(F.isnull("fire_type") | _has_nonzero_values())


def _apply_shares(
    paired: DataFrame, labels: Sequence[str], fire_types: Column
) -> DataFrame:
    is_share = F.isnotnull("fire_type")
    is_unsplit = F.array_size(fire_types) == 0
    has_missing = ~F.array_contains("vals", float("nan")).eqNullSafe(False)
    out_types = (
        F.when(is_share, F.array("fire_type"))
        .when(is_unsplit, F.lit([UNSPLIT]))
        .when(has_missing, fire_types)
    )
    value = nan_to_null(F.get("variable", "position"))
    amount = (
        F.when(is_share, value * nan_to_null("element"))
        .otherwise(value)
        .alias("amount")
    )
    return (
        _explode_elements(paired.withColumn("type", F.explode(out_types)), "vals")
        .where(is_unsplit | (is_share == value.isNotNull()))
        .select(*labels, F.col("type").alias("fire_type"), _column_index(), amount)
        .where(is_nonzero_or_missing("amount"))
    )


def _with_variable_values(strips: DataFrame) -> DataFrame:
    """Add the matching ``variable`` values and ``n_shares`` to each strip. Each window has one strip per fire type."""
    location_window = Window.partitionBy(*_other_columns(strips, "fire_type", "vals"))
    variable = F.first(F.when(F.isnull("fire_type"), F.col("vals")), ignorenulls=True)
    new_cols = {
        "variable": variable.over(location_window),
        "n_shares": F.count("fire_type").over(location_window),
    }
    return strips.withColumns(new_cols).where(F.isnotnull("variable"))


def _explode_elements(strips: DataFrame, array_col: Column | str) -> DataFrame:
    return strips.select("*", F.posexplode(array_col).alias("position", "element"))


def _column_index() -> Column:
    return (F.col("ix0") + F.col("position")).alias("ix")


def _has_nonzero_values() -> Column:
    return F.array_size(F.array_remove("vals", 0.0)) > 0


def _other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]
