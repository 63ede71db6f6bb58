"""Predefined queries that run the operators on whole tables, each taking ``(spark, folder)``.

Large outputs are summarized as counts and digests so that runs are cheap to compare.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from duebook.llm import chat
from duebook.llm.columns import total_span_length, expand_struct, empty_if_null
from duebook.llm.decontamination import find_contamination
from duebook.llm.language import identify_languages, read_pieces, train_language_model
from duebook.llm.minmax import SimilarityConfig
from duebook.llm.near_duplicates import find_near_duplicates
from duebook.llm.packing import assemble_sequences, pack_pieces
from duebook.llm.quality import evaluate_quality
from duebook.llm.secrets import ENTROPY, PATTERNS, scan_secrets
from duebook.llm.sharding import shuffle_into_shards, write_shards
from duebook.llm.substrings import remove_repeated_substrings
from duebook.llm.tables import read_corpus_table, vocabulary_file
from duebook.llm.tokens import token_pieces
from duebook.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import new_scratch_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def get_reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL, covering the columns that SQL can express."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _digest(parts: Column, separator: str = ",") -> Column:
    return sha2(array_join(parts, separator), 256)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then parse each example back and return counts and digests."""
    examples_df = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(col("text")))
    )
    parsed = struct(
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return examples_df.select("*", expand_struct(parsed)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _digest(lines, "").alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the rules."""
    return evaluate_quality(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "(reject_reason IN ('too_short', 'repeated_words')) IS TRUE AS base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
        "reject_reason",
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the ids into pieces no longer than one training sequence."""
    return token_pieces(
        docs, vocabulary_file(PACKING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's position in a training sequence, with a checksum instead of its ids."""
    pieces_df = document_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


def planned_sequences(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Assemble the token id sequences specified by the :func:`packing_plan` of ``docs``."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    pieces_df = document_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    token_ids_df = pieces_df.select(join_key, "ids").dropDuplicates(["key"])
    return assemble_sequences(
        lookup_join(plan.select("*", join_key), token_ids_df, ["key"], "inner")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(_read_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with pattern match counts and digest."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_findings(kind: str) -> Column:
        return size(F.filter("secret_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("secret_spans", lambda span: span["kind"] != ENTROPY)
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ),
        _digest(format_spans(pattern_spans)).alias("base_sha256"),
        array_join(format_spans(col("secret_spans")), ",").alias("spans"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to a model trained on ``labelled_urls``."""
    model = train_url_model(labelled_urls)
    return classify_urls(pages.select("page_id", "url"), model, URL_RULES).drop("url")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_corpus_table(spark, folder, "documents")
    fold = crc32(col("doc_id").cast("string")) % 4
    vocabulary = read_pieces(vocabulary_file(LANGUAGE_VOCABULARY))
    model = train_language_model(docs.where(fold != 2), vocabulary)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to shuffled shards of equal row counts and summarize each written row."""
    row_size = octet_length(empty_if_null("text")).cast("long") + 16
    sharded_df = shuffle_into_shards(_read_documents(spark, folder), SHARDS, row_size)
    return write_shards(sharded_df, new_scratch_folder(spark, "shards")).select(
        "doc_id",
        row_size.alias("size"),
        crc32(empty_if_null("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(percent=85)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark_df = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_documents(spark, folder), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )
