"""Column expressions and join helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    """Cast the ``doc_id`` column to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a null-safe key for joining results back to documents. The text hash disambiguates duplicate IDs."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)`` for each document, nesting its columns in the ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))
