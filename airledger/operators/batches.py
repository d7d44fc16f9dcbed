"""Split a stored feed into batches to simulate incremental arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_number(df: DataFrame, arrival: Column, n_batches: int) -> Column:
    """Bucket the numeric ``arrival`` column into equal-width batches numbered 1 to ``n_batches``. Nulls map to 1."""
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return F.lit(1)
    bucket = F.width_bucket(arrival, F.lit(min_arrival), F.lit(max_arrival), n_batches)
    return F.least(F.coalesce(bucket, F.lit(1)), F.lit(n_batches))
