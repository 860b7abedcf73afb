"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes in both directions and labels every byte; a document's
probabilities are the mean over all bytes of its whole text. It is trained in numpy by
backpropagation through time on a bounded, documented sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.mixing import uniform

WINDOW = 64
WINDOWS_AT_ONCE = 2048


@dataclass
class ByteTagger:
    """Weights of both directions (byte inputs, recurrent) and of the output layer.

    Arrays hold units in rows and windows in columns, so every gate is one contiguous block. Gates
    are 0.5 + 0.5 tanh(input).
    """

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, languages: list[str], hidden: int, seed: int) -> ByteTagger:
        rng = np.random.default_rng(seed)
        def draw(scale, *shape):
            return rng.normal(0, scale, shape).astype(np.float32)
        weights = {"out": draw(0.1, len(languages), 2 * hidden),
                   "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("on", "back"):
            weights |= {f"{way}_in": draw(0.3, 3 * hidden, 256),
                        f"{way}_re": draw(0.3, 3 * hidden, hidden)}
        return cls(languages, weights)

    def states(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, unit, window); ``keep`` collects what the backward pass needs."""
        given, again = self.weights[f"{way}_in"], self.weights[f"{way}_re"]
        n = again.shape[1]
        out = np.empty((len(x), n, x.shape[1]), np.float32)
        h = np.zeros((n, x.shape[1]), np.float32)
        for t in range(len(x)) if way == "on" else range(len(x) - 1, -1, -1):
            a, g = np.take(given, x[t], axis=1), again @ h
            gates = a[:2 * n]
            gates += g[:2 * n]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = np.tanh(a[2 * n:] + gates[n:] * g[2 * n:])
            if keep is not None:
                keep.append((t, h, gates[:n], gates[n:], new, g[2 * n:]))
            h = np.add(new, gates[:n] * (h - new), out=out[t])
        return out

    def label(self, on: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities of every language at every byte, (time, language, window)."""
        out, n = self.weights["out"], on.shape[1]
        scores = out[:, :n] @ on + out[:, n:] @ back + self.weights["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes but padding, through time."""
        kept = {"on": [], "back": []}
        states = {way: self.states(x, way, kept[way]) for way in kept}
        error = self.label(states["on"], states["back"])
        error[:, y, np.arange(len(y))] -= 1
        real = x > 0
        error *= real[:, None] / np.float32(max(1, real.sum()))
        both = np.concatenate([states["on"], states["back"]], axis=1)
        found = {"out": np.einsum("tlb,thb->lh", error, both), "bias": error.sum((0, 2))[:, None]}
        from_out, n = self.weights["out"].T @ error, states["on"].shape[1]
        for way, part in (("on", from_out[:, :n]), ("back", from_out[:, n:])):
            again = self.weights[f"{way}_re"]
            d_inputs, d_re = np.empty((len(x), 3 * n, len(y)), np.float32), np.zeros_like(again)
            carried = np.zeros((n, len(y)), np.float32)
            for t, before, stay, reset, new, g_new in reversed(kept[way]):
                dh = part[t] + carried
                d_new = dh * (1 - stay) * (1 - new * new)
                d_stay = dh * (before - new) * stay * (1 - stay) * 2
                d_reset = d_new * g_new * reset * (1 - reset) * 2
                d_inputs[t] = np.concatenate([d_stay, d_reset, d_new])
                d_g = np.concatenate([d_stay, d_reset, d_new * reset])
                d_re += d_g @ before.T
                carried = dh * stay + again.T @ d_g
            d_in = [np.bincount(x.ravel(), d_inputs[:, k].ravel(), 256) for k in range(3 * n)]
            found |= {f"{way}_in": np.array(d_in, np.float32), f"{way}_re": d_re}
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int, seed: int) -> None:
        """Adam on random batches with equal shares of every language."""
        rng = np.random.default_rng(seed)
        rows = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            picked = np.concatenate([rng.choice(r, max(1, batch // len(rows))) for r in rows])
            rate = 0.02 * (1 - (step - 1) / steps)
            for k, g in self.gradients(windows[picked].T, labels[picked]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7))

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each whole text, (text, language)."""
        counts = np.array([-(-len(x) // WINDOW) for x in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        padded = b"".join(x.ljust(n * WINDOW, b"\0") for x, n in zip(texts, counts.tolist()))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            x = np.ascontiguousarray(windows[at:at + WINDOWS_AT_ONCE].T)
            found = self.label(self.states(x, "on"), self.states(x, "back"))
            np.add.at(sums, owner[at:at + WINDOWS_AT_ONCE], np.einsum("tlb,tb->bl", found, x > 0))
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def sample_windows(docs: DataFrame, text: str, lang: str, key: str, per_language: int,
                   seed: int) -> pd.DataFrame:
    """About ``per_language`` documents of every language, each with one window of its text.

    The shares are set from counts over all labelled documents, and the window's place is random
    in the whole text, so the sample has a bounded size whatever the input's.
    """
    labelled = docs.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    shares = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    place = F.floor(uniform(seed + 1, F.col("key"))
                    * F.greatest(F.length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    return labelled.join(shares, "lang").where(uniform(seed, F.col("key")) < F.col("share")).select(
        "lang", F.substring("text", place, F.lit(WINDOW)).alias("window")).toPandas()


def fit_language_tagger(docs: DataFrame, text: str = "text", lang: str = "lang",
                        key: str = "doc_id", per_language: int = 4000, hidden: int = 8,
                        steps: int = 400, batch: int = 256, seed: int = 7) -> ByteTagger | None:
    """Train the network on windows of the labelled rows of ``docs``; None without any."""
    sample = sample_windows(docs, text, lang, key, per_language, seed).sort_values(["lang", "window"])
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    padded = b"".join(x.encode()[:WINDOW].ljust(WINDOW, b"\0") for x in sample["window"])
    tagger = ByteTagger.start(languages, hidden, seed)
    tagger.fit(np.frombuffer(padded, np.uint8).reshape(-1, WINDOW),
               sample["lang"].map(languages.index).to_numpy(), steps, batch, seed)
    return tagger


def predict_language(text: Column, tagger: ByteTagger | None) -> Column:
    """A struct ``(lang_pred, score)``: the most probable language and its probability.

    Texts that are null or have no letter get ``und`` and 0, and so does every text without a
    trained network. The whole text counts, in windows, however long it is.
    """
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if tagger is None:
        return unknown

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = tagger.document_probabilities([x.encode() for x in texts.fillna("")])
            best = found.argmax(1) if len(found) else np.zeros(0, int)
            yield pd.DataFrame({"lang_pred": np.array(tagger.languages, object)[best],
                                "score": np.clip(found.max(1, initial=0), 0, 1)})
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
