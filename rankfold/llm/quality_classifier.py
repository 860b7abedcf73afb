"""A quality classifier trained by co-training on two views of a document.

One view sees the text, the other the page's metadata. Over several rounds each judges all unlabelled
documents, and the other learns from those that it is sure about. At the end both views are
calibrated on labelled documents held back from training, and combined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.matches import left_join_few
from rankfold.llm.mixing import uniform
from rankfold.session import materialize, new_run_dir

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def text_features(text: str) -> list[int]:
    """31-bit hashes of the distinct words and marks of a whole text, and of its style.

    Style is the share of tokens that are marks, upper-case or repeat the one before, and the share
    of different tokens, each in tenths.
    """
    tokens = TOKEN.findall(text)
    distinct = set(tokens)
    n = max(1, len(tokens))
    upper = sum(map(str.isupper, tokens))
    marks = sum(1 for x in tokens if not x[0].isalpha())
    repeats = sum(a == b for a, b in zip(tokens, tokens[1:]))
    style = [f"{name} {10 * count // n}" for name, count in
             (("upper", upper), ("marks", marks), ("repeats", repeats))]
    return list({crc32(x.encode()) >> 1 for x in {y.lower() for y in distinct}}.union(
        crc32(x.encode()) >> 1 for x in style))


def text_view(text: Column) -> Column:
    @F.pandas_udf("array<int>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(x) for x in texts.fillna("")], dtype=object)
    return features(text)


def metadata_view(docs: DataFrame, columns: list[str]) -> Column:
    """Hashes of the metadata values; numbers count by their order of magnitude."""
    numbers = {name for name, kind in docs.dtypes if kind in ("int", "bigint", "double", "float")}
    values = [F.floor(2 * F.log2(F.greatest(F.col(c), F.lit(0)) + 1)) if c in numbers else F.col(c)
              for c in columns]
    named = [F.concat_ws(" ", F.lit(c), F.coalesce(v.cast("string"), F.lit("null")))
             for c, v in zip(columns, values)]
    return F.array(*[F.shiftright(F.crc32(x), 1).cast("int") for x in named])


class View:
    """Logistic regression on the presence of features."""

    def __init__(self, min_documents: int):
        self.min_documents = min_documents  # rarer features of a training set are left out
        self.names, self.weights, self.bias = np.array([-1]), np.zeros(1), 0.0  # no hash is -1

    def places(self, features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Row and place in ``names`` of every known feature."""
        flat = features.flatten().to_numpy()
        rows = np.repeat(np.arange(len(features)), np.diff(features.offsets.to_numpy()))
        place = np.searchsorted(self.names, flat)
        known = np.take(self.names, place, mode="clip") == flat
        return rows[known], place[known]

    def scores(self, features: pa.ListArray) -> np.ndarray:
        rows, cols = self.places(features)
        return self.bias + np.bincount(rows, self.weights[cols], len(features))

    def fit(self, features: pa.ListArray, goal: np.ndarray, steps: int, penalty: float = 2e-4) -> None:
        """Learn from documents of the classes ``goal`` (0 or 1), going on from the weights so far."""
        names, count = np.unique(features.flatten().to_numpy(), return_counts=True)
        names = np.union1d(self.names, names[count >= self.min_documents])
        w, b = np.zeros(len(names)), self.bias
        w[np.searchsorted(names, self.names)] = self.weights
        self.names, n = names, len(goal)
        rows, cols = self.places(features)
        mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for step in range(1, steps + 1):
            p = 1 / (1 + np.exp(-(b + np.bincount(rows, w[cols], n))))
            error = (p - goal) / n
            g = np.append(np.bincount(cols, error[rows], len(w)) + penalty * w, error.sum())
            mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
            move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
            w, b = w - move[:-1], b - move[-1]
        self.weights, self.bias = w, b


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights and bias of a small logistic regression, by Newton's method with a light penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 1e-2 * w)
    return w


@dataclass
class QualityModel:
    """What scoring needs: the text's and the metadata's weights by feature hash, and a bias."""

    text: dict[int, float]
    metadata: dict[int, float]
    bias: float


VIEWS = ("text", "metadata")


def packed(column: pa.ChunkedArray) -> pa.ListArray:
    return column.combine_chunks().cast(pa.list_(pa.int32()))


def sure_labels(unlabelled: DataFrame, views: dict[str, View], limits: dict[str, tuple[float, float]],
                rows: int) -> dict[str, tuple[pa.ListArray, np.ndarray]]:
    """For each view, documents that the other one is sure about: features and classes.

    All unlabelled documents are judged where they lie. ``limits`` are the scores up to which a view
    is sure of class 0, and from which of class 1. About ``rows`` of a view's sure documents are
    drawn at random and returned; ``_draw`` holds the random numbers.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in VIEWS:
                score, (low, high) = views[name].scores(batch[name]), limits[name]
                told = np.where(score >= high, 1.0, 0.0)
                batch = batch.append_column(f"by_{name}", pa.array(told, mask=(score > low) & (score < high)))
            yield batch
    judged = unlabelled.mapInArrow(
        judge, "text array<int>, metadata array<int>, _draw double, by_text double, by_metadata double")
    counts = judged.agg(*[F.count(f"by_{name}") for name in VIEWS]).first()
    found = {}
    for learner, name, count in zip(VIEWS[::-1], VIEWS, counts):
        drawn = judged.where(F.col(f"by_{name}").isNotNull() & (F.col("_draw") < rows / max(1, count))).select(
            learner, f"by_{name}", "_draw").toArrow().sort_by("_draw")
        found[learner] = packed(drawn[learner]), drawn[f"by_{name}"].to_numpy()
    return found


def fit_by_cotraining(labelled: dict[str, pa.ListArray], good: np.ndarray, unlabelled: DataFrame,
                      rounds: int, sure: float, drawn_rows: int) -> QualityModel:
    """Train both views on labelled documents and on what the other view is sure about.

    Every fourth labelled document is held back for calibration.
    """
    held = np.arange(len(good)) % 4 == 0
    views = {"text": View(5), "metadata": View(20)}
    learned = {name: labelled[name].filter(pa.array(~held)) for name in VIEWS}
    told = {}
    for turn in range(rounds):
        limits = {}
        for name, view in views.items():
            more, classes = told.get(name, (learned[name][:0], np.zeros(0)))
            view.fit(pa.concat_arrays([learned[name], more]), np.append(good[~held], classes), 40 if turn else 120)
            scale, shift = fit_logistic(view.scores(labelled[name])[held, None], good[held])
            edge = np.log(sure / (1 - sure))
            limits[name] = ((-edge - shift) / scale, (edge - shift) / scale) if scale > 0 else (-np.inf, np.inf)
        if turn < rounds - 1:
            draw = F.pmod(F.col("_place") + turn / rounds, F.lit(1.0))  # other documents in every round
            told = sure_labels(unlabelled.select(*VIEWS, draw.alias("_draw")), views, limits, drawn_rows)
    both = np.column_stack([view.scores(labelled[name]) for name, view in views.items()])
    *share, bias = fit_logistic(both[held], good[held])
    weights = [dict(zip(v.names.tolist(), (a * v.weights).tolist())) for v, a in zip(views.values(), share)]
    return QualityModel(*weights, float(bias + sum(a * v.bias for v, a in zip(views.values(), share))))


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
                      labelled_rows: int = 8000, rounds: int = 4, sure: float = 0.97,
                      drawn_rows: int = 4000, seed: int = 11) -> QualityModel | None:
    """Train on about ``labelled_rows`` labelled documents, chosen by hash, and all unlabelled ones.

    A document is good when ``labels`` gives it ``quality`` 1 and not ``toxic`` 1, and bad when it
    has quality 0 or toxic 1; rows without either are unlabelled. Between rounds each view judges
    every unlabelled document. Of those that it gives a probability of at least ``sure`` for either
    class, the other view learns from about ``drawn_rows``, others each time. None when only one
    class exists.
    """
    spark = docs.sparkSession
    marks = materialize(labels.groupBy(F.col(key).alias("_key")).agg(
        F.when((F.min("quality") == 0) | (F.max("toxic") == 1), 0.0)
        .when(F.min("quality") == 1, 1.0).alias("_good")), new_run_dir(spark, "label-marks"))
    columns = [c for c in metadata if c in docs.columns]
    described = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                            metadata_view(docs, columns).alias("metadata"), uniform(seed, F.col(key)).alias("_place"))
    rows = left_join_few(described, marks, ["_key"])

    def features(part: DataFrame) -> DataFrame:
        return part.select(text_view(F.col("_text")).alias("text"), "metadata", "_good", "_place")

    known = rows.where("_good is not null")
    sample = features(known.where(F.col("_place") < labelled_rows / max(1, known.count()))
                      ).toArrow().sort_by("_place")  # features stay packed numbers on the driver
    good = sample["_good"].to_numpy()
    if len(np.unique(good[::4])) < 2:
        return None
    unlabelled = materialize(features(rows.where("_good is null")), new_run_dir(spark, "unlabelled"))
    return fit_by_cotraining({name: packed(sample[name]) for name in VIEWS}, good, unlabelled,
                             rounds, sure, drawn_rows)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text",
                  metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
                  least: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with ``quality_score`` (0 to 1) and ``kept`` (score >= ``least``).

    Columns of these names are replaced. The whole text is read. Null and empty texts score 0.
    Without a model every other document scores 1. Repeated rows get equal scores; an empty table
    gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("quality_score", "kept")]
    if model is None:
        score = F.lit(1.0)
    else:
        @F.pandas_udf("double")
        def text_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = model.text.keys()
            for texts in batches:
                yield pd.Series([sum(map(model.text.__getitem__, known & text_features(x)))
                                 for x in texts.fillna("")], dtype=float)

        columns = [c for c in metadata if c in docs.columns]
        weights = F.create_map(*[F.lit(x) for pair in model.metadata.items() for x in pair]
                               ) if model.metadata else F.lit(None).cast("map<int,double>")
        of_metadata = F.aggregate(metadata_view(docs, columns), F.lit(0.0),
                                  lambda a, x: a + F.coalesce(F.try_element_at(weights, x), F.lit(0.0)))
        score = 1 / (1 + F.exp(-(F.lit(model.bias) + text_score(F.col(text)) + of_metadata)))
    return docs.select(*own, F.when(F.col(text).rlike(r"\S"), score).otherwise(0.0).alias("quality_score")
                       ).withColumn("kept", F.col("quality_score") >= least)
