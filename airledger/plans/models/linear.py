"""Ridge regression that is fitted in one pass and scored as a plain column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.bounded import collect_bounded, lookup_table
from airledger.sources.tables import read_table, write_table

# Digits beyond this precision depend on the floating-point summation order across tasks.
_STABLE_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one coefficient per named feature. For an intercept, include a constant feature of 1."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column, ridge: float
    ) -> "LinearModel":
        """Fit by least squares with an L2 penalty weighted by ``ridge``. Empty input yields all-zero coefficients.

        Each task computes a partial Gram matrix of the features and label. These are summed, so the driver only
        solves the normal equations, one per feature.
        """
        names = [f"x{i}" for i in range(len(features) + 1)]
        examples = df.select(
            *(x.cast("double") for x in [*features.values(), label])
        ).toDF(*names)
        grouped = examples.select(
            "*", F.posexplode(F.array(*names)).alias("row", "factor")
        ).groupBy("row")
        gram_matrix = np.zeros((len(names), len(names)))
        for row_index, *sums in grouped.agg(
            *(F.sum(F.col("factor") * F.col(name)) for name in names)
        ).collect():
            gram_matrix[row_index] = sums
        solution, *_ = np.linalg.lstsq(
            gram_matrix[:-1, :-1] + ridge * np.eye(len(features)), gram_matrix[:-1, -1]
        )
        return cls(
            dict(
                zip(
                    features,
                    np.around(solution, _STABLE_DECIMALS).tolist(),
                    strict=True,
                )
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_features: int = 10_000
    ) -> "LinearModel":
        """Read a saved model."""
        table = collect_bounded(read_table(spark, path), max_features, "coefficients")
        return cls({row["feature"]: row["coefficient"] for row in table.to_pylist()})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of ``feature, coefficient``."""
        columns = {
            "feature": list(self.coefficients),
            "coefficient": list(self.coefficients.values()),
        }
        write_table(lookup_table(spark, columns, hint=False).coalesce(1), path)

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            feature * self.coefficients[name] for name, feature in features.items()
        )
