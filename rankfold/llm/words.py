"""Column expressions over whole texts: words, lines and repeated word windows.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Everything here stays inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def lines_with_words(text: Column) -> Column:
    """The ``\\n``-separated lines that hold at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike(NOT_BLANK))


def window_hashes(tokens: Column, n: int) -> Column:
    """One 64-bit hash per window of ``n`` consecutive words, by position; empty below n words."""
    def one_per_start(w: Column) -> Column:
        return F.when(
            F.size(w) >= n,
            F.transform(F.sequence(F.lit(0), F.size(w) - n),
                        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)])),
        ).otherwise(F.array().cast("array<bigint>"))
    return bind(tokens, one_per_start)


def words_in_repeated_windows(tokens: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window that the text holds twice or more."""
    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def hash_at(k: Column) -> Column:
                return F.get(s, k)["h"]

            again = F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                             lambda k: (hash_at(k) == hash_at(k - 1)) | (hash_at(k) == hash_at(k + 1)))
            return F.sort_array(F.transform(again, lambda k: F.get(s, k)["i"]))

        # Walk the starts in order; each adds the words beyond the end of the one before.
        start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("n"))
        total = F.aggregate(
            bind(by_hash, starts), start,
            lambda a, p: F.struct((p + n - 1).alias("end"),
                                  (a["n"] + F.least(F.lit(n), p + n - 1 - a["end"])).alias("n")),
            lambda a: a["n"])
        return F.when(F.size(F.array_distinct(h)) < F.size(h), total).otherwise(F.lit(0).cast("long"))
    return bind(window_hashes(tokens, n), covered)
