"""Merge the corrections feed into the stored inventory and build its version history.

For each series and year, the most recently issued fix takes precedence, with ties broken by the highest id. Merging
is idempotent and independent of arrival order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null
from airledger.functions.periods import epoch_seconds, month_number, month_number_start
from airledger.operators.aggregate import latest_by
from airledger.operators.batches import batch_number
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.operators.ordering import running_sum
from airledger.plans.inventory.rules import filter_reportable
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.tables import (
    read_table,
    read_upserted,
    overwrite_with_batch,
    upsert_batch,
    write_table,
)
from airledger.sources.workspace import run_folder
from airledger.vocabulary import INVENTORY_LABELS

MERGE_KEY = ("series_id", "yr")
PRECEDENCE_COLUMNS = ("issued_at", "fix_id")
SET, DELETE = "set", "delete"

# Number of batches that a stored feed is split into for merging.
N_BATCHES = 2


def has_known_op() -> Column:
    """Return a predicate that is true when ``op`` is exactly ``set`` or ``delete``."""
    return F.isnotnull("op") & F.col("op").isin(SET, DELETE)


def prepare_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Filter to fixes with a known ``op``, add ``is_deleted``, and set ``amount`` to null for deletes and NaNs."""
    is_deleted = F.col("op") == DELETE
    derived_columns = {
        "is_deleted": is_deleted,
        "amount": F.when(~is_deleted, nan_to_null("amount")),
    }
    return fixes.where(has_known_op()).withColumns(derived_columns)


@dataclass(frozen=True)
class CorrectedInventory:
    """A stored inventory updated by upserting batches of fixes. A merge writes only the changed rows.

    Each corrected row records the fix applied to it, and deleted rows are kept as tombstones, so a late-arriving
    older fix cannot undo an update or a delete.
    """

    spark: SparkSession
    output: str

    def create(self, values: DataFrame) -> None:
        """Overwrite the table with the deduplicated, uncorrected values."""
        deduplicated = values.select(
            *MERGE_KEY, *INVENTORY_LABELS, nan_to_null("amount").alias("amount")
        ).distinct()
        null_fix_columns = {
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "fix_id": F.lit(None).cast("long"),
        }
        overwrite_with_batch(
            deduplicated.withColumns({**null_fix_columns, "is_deleted": F.lit(False)}),
            self._table,
        )

    def merge(self, fixes: DataFrame) -> None:
        """Upsert a batch of fixes and quarantine those with an unknown ``op``."""
        target = read_table(self.spark, self._table)
        incoming = latest_by(
            prepare_valid_fixes(fixes).select(*target.columns),
            MERGE_KEY,
            PRECEDENCE_COLUMNS,
        ).alias("offered")
        applied = target.where(F.isnotnull("fix_id")).alias("applied")
        keys_match = [
            F.col(f"offered.{name}") == F.col(f"applied.{name}") for name in MERGE_KEY
        ]
        updates = incoming.join(
            applied,
            [*keys_match, _precedence_key("offered") <= _precedence_key("applied")],
            "left_anti",
        )
        invalid_fixes = fixes.where(~has_known_op()).distinct()
        run_concurrently(
            self.spark,
            lambda: upsert_batch(updates, self._table, MERGE_KEY),
            lambda: upsert_batch(invalid_fixes, self._quarantine, ["fix_id"]),
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``fix_id`` that set it (null if uncorrected)."""
        return (
            read_upserted(self.spark, self._table, MERGE_KEY)
            .where(~F.col("is_deleted"))
            .drop("issued_at", "is_deleted")
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined fixes."""
        return read_upserted(self.spark, self._quarantine, ["fix_id"])

    @property
    def _table(self) -> str:
        return f"{self.output}/values"

    @property
    def _quarantine(self) -> str:
        return f"{self.output}/quarantine"


def value_history(values: DataFrame, fixes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected value, with the stored value as version 0."""
    changes = (
        prepare_valid_fixes(fixes)
        .select(*MERGE_KEY, *PRECEDENCE_COLUMNS, "amount", "is_deleted")
        .distinct()
    )
    fix_versions = running_sum(
        changes, MERGE_KEY, PRECEDENCE_COLUMNS, F.lit(1), look_ahead="issued_at"
    ).select(
        *MERGE_KEY,
        F.col("running").cast("int").alias("version_no"),
        "fix_id",
        "amount",
        "is_deleted",
        F.col("issued_at").alias("valid_from"),
        F.col("following").alias("valid_to"),
    )
    base_versions = (
        _build_base_versions(values, prepare_valid_fixes(fixes), "issued_at", "inner")
        .where(F.isnotnull("until"))
        .select(*MERGE_KEY, "amount", F.col("until").alias("valid_to"))
        .withColumns({"version_no": F.lit(0), "is_deleted": F.lit(False)})
    )
    return fix_versions.unionByName(base_versions, allowMissingColumns=True)


def compute_month_end_totals(values: DataFrame, fixes: DataFrame) -> DataFrame:
    """Compute world totals by species and year as of the end of each month in which fixes were received.

    The inventory is scanned once rather than once per month: each row version gets a validity interval, rows are
    aggregated per interval, and only the aggregates are exploded into months.
    """
    fixes = fixes.withColumn(
        "since", month_number(F.year("received_at"), F.month("received_at")) + 1
    )
    base_versions = _build_base_versions(
        filter_reportable(values), prepare_valid_fixes(fixes), "since", "left"
    )
    interval_totals = (
        _build_fix_versions(prepare_valid_fixes(fixes))
        .unionByName(base_versions, allowMissingColumns=True)
        .groupBy("em", "yr", "since", "until")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount_kt"))
    )
    months = broadcast_if_few_rows(
        fixes.select(F.col("since").alias("month")).distinct()
    )
    first_month, last_month = (
        fixes.agg(agg_func("since")).scalar() for agg_func in (F.min, F.max)
    )
    return (
        interval_totals.withColumns(
            {
                "first": F.coalesce("since", first_month),
                "last": F.coalesce(F.col("until") - 1, last_month),
            }
        )
        .where(F.col("first") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .join(months, "month")
        .groupBy(month_number_start(F.col("month")).alias("as_of"), "em", "yr")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("amount_kt").alias("amount_kt"))
    )


def _precedence_key(table_alias: str) -> Column:
    return F.struct(*(f"{table_alias}.{name}" for name in PRECEDENCE_COLUMNS))


def _build_fix_versions(fixes: DataFrame) -> DataFrame:
    """Return each key's effective fix after every month it received one. Window partitions hold one row per month."""
    value_columns = [*INVENTORY_LABELS, "amount"]
    monthly = latest_by(
        fixes.select(*MERGE_KEY, "since", *PRECEDENCE_COLUMNS, *value_columns),
        [*MERGE_KEY, "since"],
        PRECEDENCE_COLUMNS,
    )
    key_window = Window.partitionBy(*MERGE_KEY).orderBy("since")
    current_fix = (
        F.max(F.struct(*PRECEDENCE_COLUMNS, *value_columns))
        .over(key_window)
        .alias("current")
    )
    versions = monthly.select(
        "yr", "since", F.lead("since").over(key_window).alias("until"), current_fix
    )
    return filter_reportable(versions.select("*", "current.*")).select(
        "em", "yr", "amount", "since", "until"
    )


def _build_base_versions(
    values: DataFrame, fixes: DataFrame, time_column: str, join_type: str
) -> DataFrame:
    """Return the deduplicated stored rows, each with the earliest ``time_column`` of its fixes as ``until``.

    Both sides are aggregated to one row per series, which removes duplicates before the only shuffle of ``values``.
    """
    first_fixes = fixes.groupBy(*MERGE_KEY).agg(F.min(time_column).alias("until"))
    until_by_year = F.map_from_entries(F.collect_list(F.struct("yr", "until"))).alias(
        "by_year"
    )
    series = values.groupBy("series_id").agg(
        F.collect_set(F.struct("em", "yr", "amount")).alias("rows")
    )
    joined = series.join(
        first_fixes.groupBy("series_id").agg(until_by_year), "series_id", join_type
    )
    exploded = joined.select("series_id", "by_year", F.inline("rows"))
    return exploded.select(
        *MERGE_KEY,
        "em",
        nan_to_null("amount").alias("amount"),
        F.try_element_at("by_year", "yr").alias("until"),
    )


def apply_inventory_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections feed into the stored inventory in batches, in arrival order.

    Returns the table as read back: one row per remaining ``series_id`` and ``yr``, with the ``fix_id`` that set it
    (null if uncorrected).
    """
    inventory = CorrectedInventory(spark, run_folder(spark, "corrected-inventory"))
    fixes = load(spark, data_dir, "inventory_fixes")
    _, batch_column = run_concurrently(
        spark,
        lambda: inventory.create(load(spark, data_dir, "inventory_values")),
        lambda: batch_number(fixes, epoch_seconds("received_at"), N_BATCHES),
    )
    for batch_id in range(1, N_BATCHES + 1):
        inventory.merge(fixes.where(batch_column == batch_id))
    return inventory.read()


def inventory_fix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each corrected inventory value to the history table and read it back.

    Supports point-in-time lookups: version ``version_no`` is valid from ``valid_from`` to ``valid_to``, where null
    means the interval is open-ended.
    """
    path = run_folder(spark, "value-history")
    values = load(spark, data_dir, "inventory_values")
    fixes = load(spark, data_dir, "inventory_fixes")
    write_table(value_history(values, fixes), path)
    return read_table(spark, path)


def inventory_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world totals as of the end of each month in which corrections were received.

    This reproduces previously reported figures: a fix takes effect when it is received, not when it is issued.
    Returns ``amount_kt`` and ``n_rows`` per ``as_of, em, yr``.
    """
    return compute_month_end_totals(
        load(spark, data_dir, "inventory_values"),
        load(spark, data_dir, "inventory_fixes"),
    )
