"""Iterative proportional fitting (IPF): rescale matrices to match target row and column totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.bounded import MAX_BROADCAST_ROWS
from airledger.sources.workspace import checkpoint, stage_as_parquet

# Number of iterations that run as a single Spark job between checkpoints of the scaling factors.
_PASSES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Balancing:
    """Fits one matrix per combination of ``groups``, with cells indexed by the ``row`` and ``column`` columns.

    Each iteration scales the rows and then the columns to their target totals. Cells are partitioned by row once and
    never reshuffled. The only state is one scaling factor per column, so each iteration shuffles only column sums.
    """

    groups: Sequence[str]
    row: str
    column: str
    passes: int = 20

    def apply(self, cells_df: DataFrame) -> DataFrame:
        """Add ``balanced`` by fitting ``start`` to the row and column totals of ``goal``. Both must be positive."""
        # Use the minimum cell id as a surrogate key for each row and column, so iterations don't carry label columns.
        indexed_df = stage_as_parquet(
            cells_df.withColumn("cell", F.monotonically_increasing_id())
        )
        column_keys = [*self.groups, self.column]
        row_window = Window.partitionBy(*self.groups, self.row)
        column_ids_df = checkpoint(
            indexed_df.groupBy(*column_keys).agg(F.min("cell").alias("column_no"))
        )
        join_hint = (
            "broadcast" if column_ids_df.count() <= MAX_BROADCAST_ROWS else "merge"
        )
        row_exprs = {
            "row_no": F.min("cell").over(row_window),
            "row_goal": F.sum("goal").over(row_window),
        }
        keyed_df = stage_as_parquet(
            indexed_df.join(column_ids_df.hint(join_hint), column_keys).withColumns(
                row_exprs
            )
        )

        def scale_rows(df: DataFrame, factors_df: DataFrame) -> DataFrame:
            row_sum = F.sum(F.col("start") * F.col("factor")).over(
                Window.partitionBy("row_no")
            )
            joined_df = df.join(factors_df.hint(join_hint), "column_no")
            return joined_df.withColumn(
                "row_scaled", F.col("start") * F.col("row_goal") / row_sum
            ).drop("factor")

        partitioned_df = keyed_df.select(
            "row_no", "column_no", "start", "goal", "row_goal"
        ).repartition("row_no")
        partitioned_df = partitioned_df.sortWithinPartitions("row_no").persist()
        column_factor = (F.sum("goal") / F.sum("row_scaled")).alias("factor")
        factors_df = column_ids_df.select("column_no", F.lit(1.0).alias("factor"))
        scaled_df = keyed_df.withColumn("row_scaled", F.col("start"))
        try:
            for n_remaining in reversed(range(self.passes)):
                if not n_remaining:
                    scaled_df = scale_rows(keyed_df, factors_df)
                factors_df = (
                    scale_rows(partitioned_df, factors_df)
                    .groupBy("column_no")
                    .agg(column_factor)
                )
                # The result depends on the last two sets of factors, so checkpoint both.
                if n_remaining % _PASSES_PER_CHECKPOINT == 1 or not n_remaining:
                    factors_df = checkpoint(factors_df)
        finally:
            partitioned_df.unpersist()
        balanced = (F.col("row_scaled") * F.col("factor")).alias("balanced")
        return scaled_df.join(factors_df.hint(join_hint), "column_no").select(
            *cells_df.columns, balanced
        )
