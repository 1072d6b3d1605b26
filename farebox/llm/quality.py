"""Document quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import training_part

#: Most labelled documents a model is fitted on, each with all its passages.
LABEL_ROWS = 12_000
PASSAGE_WORDS = 60
HIDDEN = 12

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_STOPS = b".,;:'\"-"
_MARKS = b"!?"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~()"
_ASCII = bytes(range(128))
FEATURES = 14


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of ``PASSAGE_WORDS`` words; a text without words is one row of zeros."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    rows = []
    for i in range(0, len(words), PASSAGE_WORDS):
        part = words[i : i + PASSAGE_WORDS]
        n, joined, different = len(part), b"".join(part), set(part)
        size = len(joined)
        share = lambda chars: (size - len(joined.translate(None, chars))) / size
        lengths = [len(w) for w in part]
        rows.append((
            size / n / 10, share(_UPPER), share(_DIGITS), share(_STOPS), share(_MARKS), share(_SYMBOLS), 1 - share(_ASCII),
            len(different) / n, sum(a == b for a, b in zip(part, part[1:])) / n, sum(w[-1:].isalnum() or w[-1] > 127 for w in part) / n,
            sum(w.isalnum() or not w.isascii() for w in part) / n, sum(x == 1 for x in lengths) / n, min(max(lengths), 100) / 100, n / PASSAGE_WORDS))
    return np.array(rows, np.float32)


class QualityModel(NamedTuple):
    """Gated attention over encoded passages: tanh and sigmoid gates weigh each passage, the weighted sum is classified."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray  # features + 1 -> hidden
    attend: np.ndarray  # hidden -> hidden, tanh
    gate: np.ndarray  # hidden -> hidden, sigmoid
    weigh: np.ndarray  # hidden
    classify: np.ndarray  # hidden + 1

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages stand one after another, with all values that training needs."""
        sizes = np.diff(np.append(starts, len(passages)))
        x = np.hstack([(passages - self.mean) / self.scale, np.ones((len(passages), 1))])
        h = np.tanh(x @ self.encode)
        t, g = np.tanh(h @ self.attend), 1 / (1 + np.exp(-h @ self.gate))
        e = np.exp((t * g) @ self.weigh)
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ self.classify[:-1] + self.classify[-1], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        f = self.forward(passages, starts)
        h, t, g, a, sizes = f["h"], f["t"], f["g"], f["a"], f["sizes"]
        d_score = (f["p"] - labels) / len(labels)
        d_z = np.repeat(d_score[:, None] * self.classify[:-1], sizes, axis=0)
        d_a = (d_z * h).sum(1)
        d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
        d_t, d_g = d_e[:, None] * self.weigh * g * (1 - t * t), d_e[:, None] * self.weigh * t * g * (1 - g)
        d_h = (a[:, None] * d_z + d_t @ self.attend.T + d_g @ self.gate.T) * (1 - h * h)
        return [f["x"].T @ d_h, h.T @ d_t, h.T @ d_g, (t * g).T @ d_e, np.append(f["z"].T @ d_score, d_score.sum())]


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, seed: int = 5) -> QualityModel:
    """Fit the model with Adam; the same bags in the same order give the same model."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate(bags).astype(float)
    start = [rng.normal(0, 0.3, s) for s in ((FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,))]
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-3, *start)
    first, second, step = [np.zeros_like(p) for p in start], [np.zeros_like(p) for p in start], 0
    batch = max(16, min(256, len(bags) // 8))
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(bags), batch):
            own, step = order[i : i + batch], step + 1
            starts = np.cumsum([0, *(len(bags[k]) for k in own[:-1])])
            grads = model.gradients(np.concatenate([bags[k] for k in own]).astype(float), starts, labels[own])
            new = []
            for k, (p, d) in enumerate(zip(model[2:], grads)):
                d = d + 1e-5 * p
                first[k], second[k] = 0.9 * first[k] + 0.1 * d, 0.999 * second[k] + 0.001 * d * d
                rate = 0.01 * (1 - epoch / epochs) + 0.0005
                new.append(p - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8))
            model = QualityModel(model.mean, model.scale, *new)
    return model


def fit(docs: DataFrame, labels: DataFrame, label_rows: int = LABEL_ROWS) -> QualityModel | None:
    """Fit a model on at most ``label_rows`` labelled documents of the training part, picked by a hash of the id.

    Returns None if no label is left to learn from.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & training_part(F.col("doc_id"), 5))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bags = [encode_passages(t).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"].astype(float), "bag": bags})

    kind = dict(docs.dtypes)["doc_id"]
    rows = sample.mapInPandas(encode, f"doc_id {kind}, quality double, bag binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "bag"])
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["bag"]]
    return train(bags, (rows["quality"] > 0).to_numpy(float))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from all its passages.

    Null and empty texts score as one empty passage; without a model every score is 0.5.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if model is None or b.empty:
                yield b[["doc_id"]].assign(score=0.5)
                continue
            bags = [encode_passages(t) for t in b["text"]]
            starts = np.cumsum([0, *(len(x) for x in bags[:-1])])
            yield b[["doc_id"]].assign(score=model.forward(np.concatenate(bags).astype(float), starts)["p"])

    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
