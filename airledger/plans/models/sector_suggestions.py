"""Suggest a reporting sector for each detailed sector, based on features shared with mapped sectors.

To avoid pairwise comparisons, each feature casts weighted votes based on the target counts of the sectors that have
it. A mapped sector's own contribution is excluded (leave-one-out), so its suggestion is a fair test of the method.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.labels import argmax_label, look_up
from airledger.functions.numbers import or_zero
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.sources.inputs import load
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.workspace import checkpoint

# Vote weight per feature kind. All sectors share "any", which makes the most frequent target the fallback.
FEATURE_WEIGHTS = {
    "name": 8000,
    "branch": 3000,
    "word": 1000,
    "species": 300,
    "any": 10,
}


def suggest_targets(values: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return a ``suggested`` target for each sector in the data, with its vote share as ``confidence``.

    ``mapped_to`` is the sector's current target if it has exactly one, and null otherwise.
    """
    targets = mapping.groupBy("sector").agg(
        F.when(F.count("*") == 1, F.min("report_sector")).alias("mapped_to")
    )
    sector_species = (
        values.where(F.isnotnull("sector")).select("sector", "em").distinct()
    )
    features = checkpoint(
        sector_species.select("sector", F.inline(_extract_features()))
        .distinct()
        .join(targets, "sector", "left")
    )

    feature_keys = ["kind", "trait"]
    target_counts = (
        features.where(F.isnotnull("mapped_to"))
        .groupBy(*feature_keys, F.col("mapped_to").alias("target"))
        .agg(F.count("*").alias("n_target"))
        .withColumn(
            "n_trait", F.sum("n_target").over(Window.partitionBy(*feature_keys))
        )
    )
    support = F.col("n_target") - F.col("target").eqNullSafe(F.col("mapped_to")).cast(
        "int"
    )
    n_others = F.col("n_trait") - F.isnotnull("mapped_to").cast("int")
    # A strong vote requires both high support and high agreement. Decimals make the sum order-independent.
    vote = (
        look_up("kind", FEATURE_WEIGHTS)
        * (support / n_others) ** 2
        * support
        / (n_others + 1)
    ).cast("decimal(18,9)")
    scores = (
        features.join(broadcast_if_few_rows(target_counts), feature_keys, "left")
        .groupBy("sector", "mapped_to", "target")
        .agg(F.sum(F.when(support > 0, vote)).alias("score"))
    )
    confidence = F.try_divide(
        F.max("score").cast("double"), F.sum("score").cast("double")
    )
    return scores.groupBy("sector", "mapped_to").agg(
        argmax_label("target", F.col("score")).alias("suggested"),
        or_zero(confidence).alias("confidence"),
    )


def _extract_features() -> Column:
    """Extract a row's features: full sector name, sector code prefixes (``m``, ``m3``, ``m3a``), words and species."""
    name = F.lower(F.trim("sector"))
    levels = F.regexp_extract_all(
        F.regexp_extract(name, r"\A[a-z0-9]*", 0), F.lit(r"[a-z]+|[0-9]+"), 0
    )
    features = {
        "name": F.array(name),
        "branch": F.transform(
            levels, lambda _, depth: F.array_join(F.slice(levels, 1, depth + 1), "")
        ),
        "word": F.regexp_extract_all(name, F.lit(r"\p{L}{3,}"), 0),
        "species": F.array_compact(F.array("em")),
        "any": F.array(F.lit("")),
    }

    def tag_features(kind: str) -> Column:
        return F.transform(
            features[kind],
            lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("trait")),
        )

    return F.concat(*map(tag_features, features))


def suggest_sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a reporting sector for every detailed sector in the stored inventory, mapped or not.

    ``suggested`` is a recommendation for the mapping sheet's maintainer, with a ``confidence`` from 0 to 1. A
    mismatch with ``mapped_to`` may indicate an error in the sheet.
    """
    return suggest_targets(
        load(spark, data_dir, "inventory_values"), load_sector_mapping(spark, data_dir)
    )
