"""Queries that run each operator on a full table from a data directory, using production parameters.

Large outputs, such as token ids and spans, are returned as checksums or short strings so runs are easy to compare.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import personal_data, secret_scan
from airledger.llm.decontamination import Decontamination
from airledger.llm.graph_search import GraphSearch
from airledger.llm.language import Vocabulary, fit_language_model, identify_languages
from airledger.llm.line_templates import LineTemplates
from airledger.llm.neighbour_graph import NeighbourDescent
from airledger.llm.packing import split_into_pieces, pack_pieces
from airledger.llm.simhash import near_duplicate_groups
from airledger.llm.token_files import read_token_files, write_token_files
from airledger.llm.tokens import vocabulary_file
from airledger.llm.toxicity import ToxicityScorer
from airledger.sources.inputs import input_path
from airledger.sources.workspace import run_folder

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
QUERY_EVERY, NEIGHBOURS_PER_QUERY = 50, 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(input_path(data_dir, table_name))


def load_language_vocabulary() -> Vocabulary:
    """Load the public multilingual vocabulary used for language identification."""
    return Vocabulary.from_rank_file(vocabulary_file(LANGUAGE_VOCABULARY))


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, adding a checksum to each piece."""
    return _with_checksum(
        split_into_pieces(
            docs, vocabulary_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
        )
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    return pack_pieces(
        tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, holding out a quarter of the labels from training."""
    is_held_out = _in_fold(2, of=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored = ToxicityScorer().score(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated identifiers, plus the spans of all identifiers."""
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _span_report(
        detections, personal_data.KINDS, lambda span: ~span["disguised"]
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a graph of all embeddings for the five nearest neighbours (excluding self) of each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    search = GraphSearch(NeighbourDescent().build(embeddings))
    return search.nearest(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS_PER_QUERY
    )


def remove_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in ten or more distinct texts."""
    return LineTemplates().clean(read_corpus_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, with the matching tiles as evidence."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontamination().report(docs, benchmark)


def export_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each document's location, length and checksum."""
    output_dir = output or run_folder(spark, "token_ids")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, vocabulary_file(EXPORT_TOKENIZER), EXPORT_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir)).drop("ids")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability, holding out a third from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out), load_language_vocabulary())
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all secrets."""
    detections = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    kinds = [kind for kind in secret_scan.PATTERNS if kind != secret_scan.RANDOM]
    return _span_report(
        detections, kinds, lambda span: span["kind"] != secret_scan.RANDOM
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))


def _span_report(
    detections: DataFrame, kinds: Iterable[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
