"""Formatting conversations with a template that is only ever called, never looked into.

The template is any function from a list of ``(role, text)`` turns to one string. Rendering one
turn more at a time and comparing consecutive outputs shows where each turn lies, so loss masks can
be made for every template, and a template that rewrites earlier turns is found out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

# Two private-use characters that stand in for a turn's text to find where it begins and ends.
PROBES = "\ue000", "\ue001"

ESCAPED = re.compile(r"([\\#<:])")
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def headed_turns(turns: Turns) -> str:
    """The default template: ``### role: text</turn>`` and a line feed per turn.

    Backslashes and the first characters of control strings get a backslash in front, so no text
    can open or close a turn, and ``read_turns`` gets every text back as it was.
    """
    return "".join(f"### {ESCAPED.sub(r'\\\1', role)}: {ESCAPED.sub(r'\\\1', text)}</turn>\n"
                   for role, text in turns)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> Turns:
    """The turns of a string that ``headed_turns`` made."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


@dataclass
class Rendered:
    text: str
    spans: list[tuple[int, int]]  # of each turn's own text, without what the template adds
    rewrites: bool


def render_by_turns(turns: Turns, template: Template) -> Rendered:
    """Render successive prefixes and locate each turn's text in the full output.

    ``rewrites`` tells that some output did not begin with the one before, so earlier turns have
    changed; there are no spans then.
    """
    before, spans = template([]), []
    for k, (role, text) in enumerate(turns, 1):
        now = template(turns[:k])
        if not now.startswith(before):
            return Rendered(template(turns), [], True)
        one, other = (template([*turns[:k - 1], (role, probe)]) for probe in PROBES)
        start = len(commonprefix([one, other]))
        spans.append((start, len(now) - (len(one) - start - 1)))
        before = now
    return Rendered(before, spans, False)


def format_conversations(rows: DataFrame, template: Template = headed_turns,
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, n_turns, rewrites_history``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are not read. Turns are put in the
    order of ``turn``, nulls first, ties by role and text; repeated rows are turns of their own,
    and null roles and texts are empty. ``loss_spans`` holds start and end (in code points) of the
    text of every turn whose role is ``learn_from``. A null ``conv_id`` is a conversation too, and
    an empty table gives an empty result.

    A conversation is rendered in one task, once per turn, so its cost grows with the square of
    its number of turns.
    """
    text = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(text)).alias("turns"))

    def format_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for turns in batch["turns"]:
                turns = [(x["role"], x["text"]) for x in turns]
                out = render_by_turns(turns, template)
                spans = [{"start": a, "end": b} for (a, b), (role, _) in zip(out.spans, turns)
                         if role == learn_from]
                found.append((out.text, spans, len(turns), out.rewrites))
            result = pd.DataFrame(found, columns=["formatted", "loss_spans", "n_turns", "rewrites_history"])
            result.insert(0, "conv_id", batch["conv_id"].to_numpy())
            yield result
    kind = dict(rows.dtypes)["conv_id"]
    return whole.mapInPandas(format_batch, f"conv_id {kind}, formatted string, loss_spans "
                             "array<struct<start: long, end: long>>, n_turns long, rewrites_history boolean")
