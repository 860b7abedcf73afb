"""Token counts and token ids of whole texts, for tokenizers whose words do not influence each other.

Both tokenizers used here encode the words between single blanks one by one, so a text of any length
can be split at its blanks, each different word of a batch is encoded once, and the pieces are put
together again. Workers load the tokenizer file by its path, once per Python process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A blank between two other characters (the model writes blanks as ▁): no token crosses it.
LONE_BLANK = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")
# Text handled at a time, and words remembered between batches; both bound a task's memory.
BATCH_CHARS = 4_000_000
WORDS_KEPT = 500_000
# A word of plain letters and the marks behind it are encoded apart, and case makes no difference.
PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,!?;:]*)").fullmatch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_pieces(path: str):
    """The model, and the words it has encoded in this process."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path), {}


@lru_cache(maxsize=2)
def load_words(path: str):
    """The model, and the words and parts of words it has encoded in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    import tokenizers
    return tokenizers.Tokenizer.from_file(path), {}, {}


def by_size(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Runs of consecutive texts of about equal size in characters; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def learn(known: dict, words: list[list[str]], encode: Callable[[list[str]], list]) -> None:
    """Add the encoding of every word that ``known`` lacks."""
    if len(known) > WORDS_KEPT:
        known.clear()
    new = list(set().union(*words).difference(known))
    known.update(zip(new, encode(new)))


def piece_token_counts(path: str) -> Callable[[list[str]], Iterator[int]]:
    """A function from texts to their numbers of tokens under a sentencepiece model."""
    model, known = load_pieces(path)

    def lengths(words: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(words, num_threads=1)]

    def counts(texts: list[str]) -> Iterator[int]:
        for batch in by_size(texts):
            words = [LONE_BLANK.split(x) if "  " in x or "▁" in x or x.strip(" ") != x else x.split(" ")
                     for x in batch]
            learn(known, words, lengths)
            yield from (sum(map(known.__getitem__, w)) for w in words)
    return counts


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of a text under the sentencepiece model at ``path``.

    Counts are those of encoding the whole text without begin, end or other added tokens. Only the
    numbers leave the Python workers. Null and empty texts have 0 tokens.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = piece_token_counts(path)
        for texts in batches:
            yield pd.Series(list(counts(texts.fillna("").tolist())), dtype="int64")
    return count(text)


def word_token_ids(path: str) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to their token ids, each id as four little-endian bytes.

    For tokenizers that lower-case the text, drop blanks and never merge across letters and marks;
    special tokens are not added.
    """
    model, known, parts = load_words(path)

    def encode(words: list[str]) -> list[bytes]:
        found = model.encode_batch_fast(words, add_special_tokens=False)
        return [pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def encode_plain(words: list[str]) -> list[bytes]:
        # Lower-case letters pass the steps before the merges unchanged.
        found = [[x.id for x in model.model.tokenize(word)] for word in words]
        return [pack(f"<{len(x)}I", *x) for x in found]

    def by_parts(words: list[str]) -> list[bytes]:
        plain, other = {}, []
        for word in words:
            if m := PLAIN_WORD(word):
                plain[word] = m[1].lower(), m[2]
            else:
                other.append(word)
        learn(parts, [[x for x, _ in plain.values()]], encode_plain)
        marks = list({x for _, x in plain.values()})
        behind = dict(zip(marks, encode(marks)))
        done = dict(zip(other, encode(other)))
        return [parts[plain[x][0]] + behind[plain[x][1]] if x in plain else done[x] for x in words]

    def ids(texts: list[str]) -> Iterator[bytes]:
        for batch in by_size(texts):
            words = [x.replace("\n", " ").split(" ") for x in batch]
            learn(known, words, by_parts)
            yield from (b"".join(map(known.__getitem__, w)) for w in words)
    return ids
