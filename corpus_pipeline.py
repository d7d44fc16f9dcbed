"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Results are materialized as Parquet
between stages, so losing an executor never forces more than one stage to be recomputed.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import queries
from airledger.llm.decontamination import Decontamination
from airledger.llm.language import fit_language_model, filter_by_language
from airledger.llm.line_templates import LineTemplates
from airledger.llm.packing import pack_pieces
from airledger.llm.simhash import drop_near_duplicates
from airledger.session import build_session
from airledger.sources.workspace import run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language is confidently detected for at least half the words."""
    return filter_by_language(
        docs, fit_language_model(docs, queries.load_language_vocabulary())
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first text containing them, and drop documents left empty."""
    return queries.refresh_char_counts(
        LineTemplates(keep_first=True).drop_recurring_lines(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, even if its passages are reordered."""
    return Decontamination().drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split the token IDs into pieces and assign each piece a position in a training sequence."""
    return pack_pieces(queries.tokenize_into_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes to ``<output>/<stage name>``. ``output`` defaults to a new run directory in shared storage.
    """
    output = output or run_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        result = transform(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
