"""The text, page, vector and chat operators with production settings over a folder's tables.

Every job takes ``(spark, folder)`` and reads the named Parquet tables of the folder: ``documents``,
``labels``, ``pages`` and ``embeddings``. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.chat_format import format_conversations, read_turns, unescape
from rankfold.llm.filter_audit import audit_orders, failed_filters, posting_lists
from rankfold.llm.jaccard_join import ngram_jaccard_components
from rankfold.llm.language_id import fit_language_tagger, predict_language
from rankfold.llm.mixing import mix_sources
from rankfold.llm.near_vectors import near_vector_components
from rankfold.llm.packing import pack_documents
from rankfold.llm.quality_classifier import fit_quality_model, score_quality
from rankfold.llm.quality_rules import apply_quality_rules
from rankfold.llm.repeated_passages import remove_repeated_passages
from rankfold.llm.tokens import count_tokens, tokenizer_file
from rankfold.llm.warc import read_archives, write_archives
from rankfold.session import new_run_dir
from rankfold.sources.tables import read_table

CONTEXT_TOKENS = 4096


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have enough text of their own: word statistics, boilerplate and a verdict."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "left_percent")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, and list what the archives hold."""
    archives = write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return read_archives(archives)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", "kept")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of equal label whose cosine is 0.93 or more."""
    return near_vector_components(read_table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or left out at random so that small sources weigh more, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % or more of their three-word sequences."""
    return ngram_jaccard_components(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by hash, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    tagger = fit_language_tagger(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), tagger).alias("p")
                       ).select("doc_id", "held_out", "p.*")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the five."""
    failed = failed_filters(read_table(spark, folder, "documents"))
    return audit_orders(posting_lists(failed, read_table(spark, folder, "labels")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` and ``loss_chars`` the text
    under the loss mask.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x in batch.itertuples(index=False):
                turns = read_turns(x.formatted)
                learned = "".join(unescape(x.formatted[s["start"]:s["end"]]) for s in x.loss_spans)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(x.formatted), x.rewrites_history))
            result = pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                 "formatted_chars", "rewrites_history"])
            result.insert(0, "conv_id", batch["conv_id"].to_numpy())
            yield result
    return format_conversations(conversations).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long, rewrites_history boolean")
