"""Quality rules: text statistics per document and boilerplate lines shared across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.matches import left_join_few
from rankfold.llm.words import (NOT_BLANK, bind, lines_with_words, words,
                                words_in_repeated_windows)
from rankfold.session import materialize, new_run_dir

SYMBOLS = r"[^#*$%&|<>]+"  # everything but the counted symbols


def plain_lines(text: Column) -> Column:
    """The lines of a text without digits, outer spaces and differences of case."""
    plain = F.lower(F.regexp_replace(text, "[0-9]+", ""))
    return F.transform(F.split(plain, "\n", -1), F.trim)


def text_statistics(text: Column) -> Column:
    """Word, symbol and repetition counts of a whole text, as one struct.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words in
    three-word windows that occur twice or more). All are 0 for a null text.
    """
    def counts(w: Column) -> Column:
        lines = lines_with_words(text)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS, "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            words_in_repeated_windows(w, 3).alias("n_repeat_words"),
        )
    return bind(words(text), counts)


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                      min_documents: int = 10, host_share: float = 0.005) -> DataFrame:
    """The boilerplate lines of every text: ``(_host, _text, _lines, _later)``, a row per text.

    A line with a word is boilerplate when more than ``min_documents`` documents and more than
    ``host_share`` of the documents of its host hold it. Documents with the same text count once
    on both sides, so copies of one document neither turn its own lines into boilerplate nor hide
    that of others. ``_lines`` holds the hashes of the boilerplate lines, ``_later`` those of them
    that a text with a smaller hash holds too. A null host is a host of its own. Host and text are named by their hashes.
    """
    host_key, text_key = F.xxhash64(F.col(host)), F.xxhash64(F.col(text))
    worded = F.filter(plain_lines(F.col(text)), lambda x: x.rlike(NOT_BLANK))
    # One row per host, text and line: copies fold together before anything is counted.
    held = docs.select(host_key.alias("_host"), text_key.alias("_text"), F.explode(
        F.array_distinct(F.transform(worded, lambda x: F.xxhash64(x)))).alias("_line")).distinct()
    counted = held.groupBy("_host", "_line").agg(
        F.count("*").alias("texts"), F.min("_text").alias("_first")).where(F.col("texts") > min_documents)
    sizes = docs.select(host_key.alias("_host"), text_key.alias("_text")).distinct().groupBy("_host").agg(
        F.count("*").alias("documents"))
    common = counted.join(sizes, "_host").where(
        F.col("texts") > host_share * F.col("documents")).select("_host", "_line", "_first")
    return held.join(common, ["_host", "_line"]).groupBy("_host", "_text").agg(
        F.collect_set("_line").alias("_lines"),
        F.collect_set(F.when(F.col("_text") != F.col("_first"), F.col("_line"))).alias("_later"))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines that have these hashes."""
    lines = F.arrays_zip(F.split(text, "\n", -1).alias("line"), plain_lines(text).alias("plain"))
    left = F.filter(lines, lambda x: ~F.array_contains(hashes, F.xxhash64(x["plain"])))
    return F.array_join(F.transform(left, lambda x: x["line"]), "\n")


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text",
                        min_words: int = 50, max_repeat_percent: int = 50,
                        min_left_percent: int = 50, copy_percent: int = 80, **line_limits) -> DataFrame:
    """Every row of ``docs`` with its statistics, its text without boilerplate, and a verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``clean_text``, ``left_percent``, ``base_failed`` and ``kept``; columns of ``docs`` with these
    names are replaced. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows. ``left_percent``: the length of
    ``clean_text``, which lacks the lines that ``boilerplate_lines`` (it takes ``line_limits``)
    finds, in percent of the text's. ``kept``: not base_failed, and at least ``min_left_percent`` is left.
    A text of which such lines make up more than ``copy_percent`` counts as a near copy. It gets
    those lines back of which it is the first holder (by hash) on its host, so of many near copies
    of an article one stays whole.

    Null and empty texts have no words and fail. Repeated rows are judged alike and all returned.
    An empty table gives an empty result.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "clean_text", "left_percent", "base_failed", "kept"]
    own = [c for c in docs.columns if c not in added]
    # Written first, so that Spark can split the rows of a text that one host repeats very often.
    common = materialize(boilerplate_lines(docs, host, text, **line_limits),
                         new_run_dir(docs.sparkSession, "boilerplate"))
    named = docs.select(*own, F.xxhash64(F.col(host)).alias("_host"), F.xxhash64(F.col(text)).alias("_text"))
    # As generated columns the statistics are computed once, however often they are used.
    joined = left_join_few(named, common, ["_host", "_text"]).select(
        "*", F.inline(F.array(text_statistics(F.col(text)))))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    own_length = (100 - copy_percent) * F.length(F.col(text))
    clean = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(
        bind(without_lines(F.col(text), F.col("_lines")), lambda x: F.when(
            (100 * F.length(x) >= own_length) | (F.size("_lines") == F.size("_later")), x
        ).otherwise(without_lines(F.col(text), F.col("_later")))))
    left = F.when(F.col("_lines").isNull(), 100.0).otherwise(
        100 * F.length("clean_text") / F.length(F.col(text)))
    cleaned = joined.withColumn("clean_text", clean).withColumn("left_percent", left)
    return cleaned.select(
        *own, *added[:7], failed.alias("base_failed"),
        (~failed & (F.col("left_percent") >= min_left_percent)).alias("kept"))
