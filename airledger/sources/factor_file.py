"""Read and write the emission factor text file: grams of each species per kg of dry matter, one column per fire type.

``#`` starts a comment. The header is also a comment and is identified by its fixed line number.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.ordering import running_sum
from airledger.sources.workspace import stage_as_parquet

HEADER_LINE = 16
HEADER_MARKER = ["#", "SPECIE"]


def read_factor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of part files in name order, as ``line_no, line_text`` rows."""
    order_cols = ["file_name", "file_block_start", "row"]
    metadata_cols = (
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        F.lit(path),
    )
    lines = (
        spark.read.text(path)
        .select(*metadata_cols, "value")
        .toDF(*order_cols, "source", "line_text")
    )
    return stage_as_parquet(
        running_sum(lines, ["source"], order_cols, F.lit(1)).select(
            F.col("running").alias("line_no"), "line_text"
        )
    )


def write_factor_file(lines: DataFrame, path: str) -> None:
    """Write numbered lines as ordered text part files, filling any gaps before the header with blank lines."""
    blank_lines = lines.sparkSession.range(1, HEADER_LINE + 1, numPartitions=1).select(
        "id", F.lit("")
    )
    padded_lines = (
        lines.select("line_no", "line_text")
        .union(blank_lines)
        .repartitionByRange("line_no")
    )
    deduplicated_lines = padded_lines.groupBy("line_no").agg(
        F.max("line_text").alias("line_text")
    )
    deduplicated_lines.sortWithinPartitions("line_no").select("line_text").write.text(
        path
    )


def parse_factors(lines: DataFrame, required_species: Iterable[str] = ()) -> DataFrame:
    """Parse lines into ``species, fire_type, factor`` rows. Raise on an invalid header or missing required species."""
    is_header = F.col("line_no") == HEADER_LINE
    words = _split_words(
        F.when(is_header, F.col("line_text")).otherwise(
            F.substring_index("line_text", "#", 1)
        )
    )
    parsed_lines = lines.select(
        is_header.alias("is_header"),
        F.get(words, 0).alias("species"),
        words.alias("words"),
    )

    required_species = list(required_species)
    header, found_species = parsed_lines.agg(
        F.coalesce(F.max(F.when(F.col("is_header"), F.col("words"))), F.array()),
        F.collect_set(
            F.when(F.col("species").isin(required_species), F.col("species"))
        ),
    ).first()
    if header[: len(HEADER_MARKER)] != HEADER_MARKER:
        raise InputError(
            f"line {HEADER_LINE} of the emission factors doesn't start with {' '.join(HEADER_MARKER)!r}"
        )
    missing_species = sorted(set(required_species) - set(found_species))
    if missing_species:
        raise InputError(f"the emission factors lack {', '.join(missing_species)}")

    fire_types = header[len(HEADER_MARKER) :]
    factors = F.array(
        *(F.get("words", index + 1).cast("double") for index in range(len(fire_types)))
    )
    exploded_factors = F.explode(F.map_from_arrays(F.lit(fire_types), factors)).alias(
        "fire_type", "factor"
    )
    return parsed_lines.where(~F.col("is_header") & F.isnotnull("species")).select(
        "species", exploded_factors
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)
