"""Embedding validation, exact cosine similarity, and quantization for compact transfer between tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A code is an L2-normalized vector quantized to 16-bit fixed point.
_CODE_TYPE = np.dtype("<i2")


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``(vec_id, embedding)`` per id, dropping null ids and null, all-zero or non-finite vectors.

    If an id has several valid vectors, the lexicographically smallest is kept.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def join_on_vector(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``embedding``, prefixing the join key with a hash so the sort can avoid comparing full vectors."""
    left_df, right_df = (
        df.withColumn("digest", F.xxhash64("embedding")) for df in (left_df, right_df)
    )
    return left_df.join(right_df, ["digest", "embedding"], how).drop("digest")


def cosine(a: str, b: str) -> Column:
    """Compute the cosine similarity of two vector columns in double precision, zero-padding the shorter vector."""

    def dot_product(left: str, right: str) -> Column:
        products = F.zip_with(
            left,
            right,
            lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)),
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(
        dot_product(a, b), F.sqrt(dot_product(a, a)) * F.sqrt(dot_product(b, b))
    )


def to_unit_vectors(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert valid vectors to a matrix of L2-normalized rows, zero-padded to ``dimension``."""
    matrix = np.zeros((len(embeddings), dimension))
    has_value = (
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def code(embedding_col: str, dimension: int) -> Column:
    """Quantize a column of valid vectors into binary codes."""

    def quantize(embeddings: pa.Array) -> pa.Array:
        quantized = np.rint(
            to_unit_vectors(embeddings, dimension) * np.iinfo(_CODE_TYPE).max
        ).astype(_CODE_TYPE)
        return pa.array(map(np.ndarray.tobytes, quantized), pa.binary())

    return F.arrow_udf(quantize, "binary")(embedding_col).alias("code")


def decode(codes: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Dequantize binary codes into a matrix of L2-normalized rows."""
    matrix = np.frombuffer(
        b"".join(codes.to_numpy(zero_copy_only=False)), _CODE_TYPE
    ).astype(np.float32)
    matrix = matrix.reshape(-1, dimension)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix
