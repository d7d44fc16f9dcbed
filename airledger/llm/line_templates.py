"""Boilerplate removal using log template mining: drop lines that recur across documents, even if some fields vary.

Lines are parsed like log messages with a fixed-depth tree (He et al. 2017): the token count and the leading tokens
determine the leaf. Tokens containing a digit are masked up front. Within a leaf, a token is treated as variable if its
document frequency at that position is far below that of the line's main tokens. Counting replaces the usual
incremental clustering, so templates are independent of input order and no leaf is ever collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.llm.documents import document_key, to_keyed_rows
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.sources.workspace import stage_as_parquet

WILDCARD = "<*>"


@dataclass(frozen=True)
class LineTemplates:
    """Detect and remove lines whose template occurs in at least ``min_documents`` distinct texts.

    Exact duplicates of a text count once. When rare tokens are masked, at least ``min_constant_share`` of a line's
    tokens, and no fewer than ``min_constant_tokens``, stay constant; shorter lines can vary only in numeric tokens.
    With ``keep_first``, the first text containing a template keeps its matching lines, so one copy of a passage shared
    by many near-duplicates remains in the corpus.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines have no template and are always kept.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    min_constant_share: float = 0.7
    min_constant_tokens: int = 4
    keep_first: bool = False

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return the document ``key``, zero-based ``line_no`` and ``template`` of each line to drop."""
        lines = stage_as_parquet(self._lines_in_busy_leaves(docs))
        templates = stage_as_parquet(self._templates(lines))
        matches = lines.select("key", "line_no", "shape").join(templates, "shape")
        by_text = matches.groupBy("template_id", "key.text_hash").agg(
            F.min("key").alias("first")
        )
        freq = by_text.groupBy("template_id").agg(
            F.count("*").alias("n_texts"), F.min("first").alias("first")
        )
        to_drop = matches.join(
            broadcast_if_few_rows(freq.where(F.col("n_texts") >= self.min_documents)),
            "template_id",
        )
        if self.keep_first:
            to_drop = to_drop.where(F.col("key.text_hash") != F.col("first.text_hash"))
        return to_drop.select("key", "line_no", "template")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, text, n_lines, n_dropped)`` for every row, with recurring lines removed from the text.

        Null text stays null and has 0 lines. If every line is removed, the text becomes an empty string.
        """
        return self._cleaned(docs.select("doc_id", "text")).select(
            "row.*", "n_lines", "n_dropped"
        )

    def drop_recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Remove recurring lines and drop any document that becomes blank as a result."""
        cleaned = self._cleaned(docs)
        return cleaned.where(
            (F.col("n_dropped") == 0) | F.col("row.text").rlike(r"\S")
        ).select("row.*")

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        dropped_by_doc = (
            self.recurring_lines(docs)
            .groupBy("key")
            .agg(F.collect_set("line_no").alias("dropped"))
        )
        joined = to_keyed_rows(docs).join(dropped_by_doc, "key", "left")
        lines, dropped = F.col("lines"), F.col("dropped")
        kept_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), dropped),
            lambda i: lines[i],
        )
        text = F.when(dropped.isNull(), F.col("row.text")).otherwise(
            F.array_join(kept_lines, "\n")
        )
        return joined.select(
            "row", "dropped", evaluate_once(lines=F.split("row.text", "\n"))
        ).select(
            evaluate_once(row=F.col("row").withField("text", text)),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).alias("n_dropped"),
        )

    def _lines_in_busy_leaves(self, docs: DataFrame) -> DataFrame:
        """Keep lines whose leaf is large enough to hold a recurring template. This prunes most prose by hash alone."""
        texts = docs.select(document_key(), "text")
        lines = texts.select(
            "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        prefix = F.regexp_extract(
            "line", rf"^\s*+((?:\S++\s*+){{0,{self.leading_tokens}}})", 1
        )
        leaf = F.xxhash64(
            F.regexp_count("line", F.lit(r"\S+")), _mask_numeric_tokens(prefix)
        )
        parsed = lines.where(F.col("line").rlike(r"\S")).select(
            "*", evaluate_once(leaf=leaf)
        )
        frequent_leaves = (
            parsed.groupBy("leaf")
            .count()
            .where(F.col("count") >= self.min_documents)
            .select("leaf")
        )
        candidates = parsed.join(
            broadcast_if_few_rows(frequent_leaves), "leaf", "left_semi"
        )
        masked = candidates.select(
            "key",
            "line_no",
            "leaf",
            evaluate_once(masked=_mask_numeric_tokens(F.col("line"))),
        )
        return masked.withColumn("shape", F.xxhash64("masked"))

    def _templates(self, lines: DataFrame) -> DataFrame:
        """Derive the ``template`` and ``template_id`` of each distinct masked line (``shape``) that could recur."""
        text_counts = lines.groupBy("shape").agg(
            F.count_distinct("key.text_hash").alias("n_texts")
        )
        shapes = (
            lines.select("shape", "leaf", "masked")
            .dropDuplicates(["shape"])
            .join(text_counts, "shape")
        )
        fields = shapes.select(
            "shape",
            "leaf",
            "n_texts",
            F.posexplode(F.split("masked", " ")).alias("place", "token"),
        )
        fields = fields.select(
            "shape",
            "n_texts",
            "place",
            F.xxhash64("leaf", "place", "token").alias("field"),
        )
        supports = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
        frequent = fields.join(
            broadcast_if_few_rows(
                supports.where(F.col("support") >= self.min_documents)
            ),
            "field",
        )
        by_support = F.sort_array(
            F.collect_list(F.struct("support", "place")), asc=False
        )
        candidates = shapes.join(
            frequent.groupBy("shape").agg(by_support.alias("common")), "shape"
        )

        tokens = F.col("tokens")
        n_tokens = F.size("tokens")
        min_constant = F.greatest(
            F.ceil(n_tokens * self.min_constant_share), F.lit(self.min_constant_tokens)
        )
        baseline_support = F.try_element_at(
            "common", F.least(min_constant, n_tokens).cast("int")
        )["support"]
        constant_fields = F.filter(
            "common", lambda field: 2 * field["support"] > baseline_support
        )
        variable_positions = F.array_except(
            F.sequence(F.lit(0), n_tokens - 1), constant_fields["place"]
        )
        indexed_tokens = F.concat(
            F.transform(
                constant_fields["place"],
                lambda i: F.struct(i.alias("place"), tokens[i].alias("token")),
            ),
            F.transform(
                variable_positions,
                lambda i: F.struct(i.alias("place"), F.lit(WILDCARD).alias("token")),
            ),
        )
        tokenised = candidates.select(
            "shape", "common", evaluate_once(tokens=F.split("masked", " "))
        )
        template = F.array_join(F.sort_array(indexed_tokens)["token"], " ")
        templates = tokenised.where(baseline_support.isNotNull()).select(
            "shape", evaluate_once(template=template)
        )
        return templates.withColumn("template_id", F.xxhash64("template"))


def _mask_numeric_tokens(line: Column) -> Column:
    """Normalise whitespace and replace tokens containing a digit with a wildcard, unless all tokens contain one."""
    normalised = F.trim(F.regexp_replace(line, r"\s+", " "))
    has_words = line.rlike(r"(?<!\S)[^\s0-9]++(?!\S)")
    return F.when(
        has_words, F.regexp_replace(normalised, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD)
    ).otherwise(normalised)
