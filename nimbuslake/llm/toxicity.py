"""Toxicity scores from subword embeddings.

A word's vector is the mean of the embeddings of its character n-grams, a
span's vector the mean of its words', and a linear softmax turns that into the
chance that the span is toxic. A misspelt or inflected insult shares most
n-grams with the words seen in training. A document is as toxic as its worst
span of a few words, so length doesn't dilute an insult. Embeddings and
softmax are trained together, on a bounded sample of labelled documents; every
document is then scored whole, where it is read."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import add_columns, documents
from nimbuslake.llm.words import BLANKS, U, words_of

SEPARATORS = BLANKS + b".,;:!?\"()"
SIZES = (3, 4, 5, 6)  #: of n-grams, in bytes, with a blank at either end of a word
BUCKET_BITS = 18
SPAN = 5


class Model(NamedTuple):
    weights: np.ndarray  #: what each n-gram bucket adds to the log odds: embeddings times softmax
    bias: float


def _ngrams(data: np.ndarray) -> dict[int, np.ndarray]:
    """By size, the bucket of the n-gram that starts at each byte of ``data``,
    which ends with as many blanks as the longest n-gram has bytes."""
    longest = max(SIZES)
    packed = np.zeros(len(data) - longest, U)
    with np.errstate(over="ignore"):
        for i in range(longest):
            packed = (packed << U(8)) | data[i:len(data) - longest + i]
        return {size: (((packed >> U(8 * (longest - size))) * U(0x9E3779B97F4A7C15 + 2 * size)) >> U(64 - BUCKET_BITS))
                .astype(np.int32) for size in SIZES}


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in small letters with blanks for separators, word edges, and each text's first word."""
    words = words_of(texts, SEPARATORS)
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(SEPARATORS)] = 32
    data = np.r_[np.uint8(32), table[words.data], np.full(max(SIZES) + 1, 32, np.uint8)]
    return data, words.start, words.end + 2, words.first  # edges take in one blank on either side


def word_scores(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean weight of each word's n-grams, and each text's first word."""
    data, start, end, first = _folded(texts)
    total, count = np.zeros(len(start)), np.zeros(len(start))
    for size, buckets in _ngrams(data).items():
        sums = np.r_[0.0, np.cumsum(weights[buckets])]
        last = np.maximum(end - size + 1, start)
        total += sums[last] - sums[start]
        count += last - start
    return total / np.maximum(count, 1), first


def _spans(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end word of every span of ``size`` words (or a shorter text), and each text's first span."""
    n = np.diff(first)
    spans = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    edges = np.r_[0, np.cumsum(spans)]
    start = np.arange(edges[-1]) - np.repeat(edges[:-1] - first[:-1], spans)
    return start, np.minimum(start + size, np.repeat(first[1:], spans)), edges


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance, 0 to 1, that each text is toxic. A text without words has the chance of a neutral span."""
    words, first = word_scores(texts, model.weights)
    start, end, edges = _spans(first, SPAN)
    sums = np.r_[0.0, np.cumsum(words)]
    means = (sums[end] - sums[start]) / np.maximum(end - start, 1)
    worst = np.zeros(len(texts))
    some = np.diff(edges) > 0
    if some.any():
        worst[some] = np.maximum.reduceat(means, edges[:-1][some])
    return 1 / (1 + np.exp(-np.clip(worst + model.bias, -50, 50)))


def _first_guess(grams, owner, word, first, toxic, size: int) -> np.ndarray:
    """The log ratio of an n-gram's frequency in words of toxic and of other texts."""
    label = np.repeat(toxic, np.diff(first))
    in_toxic = np.bincount(word, label)
    in_all = np.bincount(word)
    bad, every = np.bincount(grams, in_toxic[owner], size), np.bincount(grams, in_all[owner], size)
    rate = (label.sum() + 1) / (len(label) + 2)
    return np.log((bad + 3 * rate) / (every - bad + 3 * (1 - rate)) * (1 - rate) / rate)


def train(texts: list[str | None], toxic: list[int], dimensions: int = 8, steps: int = 25, least_count: int = 8,
          seed: int = 7) -> Model:
    """Fit embeddings and softmax by gradient descent (Adam) on whole texts.

    Embeddings start from how much more often n-grams occur in toxic texts. At
    first all spans of a text share its label; step by step the most toxic ones
    get the larger part. Both classes weigh the same."""
    column = pa.array(texts, pa.large_string())
    data, start, end, first = _folded(column)
    names = words_of(column, SEPARATORS, lower=True).name
    _, one, word = np.unique(names, return_index=True, return_inverse=True)
    grams, owner = [], []
    for size, buckets in _ngrams(data).items():
        n = np.maximum(end[one] - size + 1 - start[one], 0)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[one], n)
        grams.append(buckets[at])
        owner.append(np.repeat(np.arange(len(one)), n))
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    share = 1 / np.maximum(np.bincount(owner, minlength=len(one)), 1)[owner]
    seen = np.bincount(grams, np.bincount(word, minlength=len(one))[owner], 1 << BUCKET_BITS)
    frequent = seen[grams] >= least_count
    owner, share = owner[frequent], share[frequent]
    used, grams = np.unique(grams[frequent], return_inverse=True)
    a, b, edges = _spans(first, SPAN)
    text = np.repeat(np.arange(len(texts)), np.diff(edges))
    y = np.array(toxic, float)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    rng = np.random.default_rng(seed)
    direction = rng.normal(0, 1, dimensions)
    direction /= np.linalg.norm(direction)
    p = [np.outer(_first_guess(grams, owner, word, first, y, len(used)), direction), direction, np.zeros(1)]
    m, v = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, steps + 1):
        u = p[0] @ p[1]
        by_word = np.bincount(owner, u[grams] * share, minlength=len(one))
        sums = np.r_[0.0, np.cumsum(by_word[word])]
        means = (sums[b] - sums[a]) / (b - a)
        sharp = np.exp(np.clip(means * 6 * step / steps, -50, 50))
        part = sharp / np.bincount(text, sharp, minlength=len(texts))[text]
        logit = np.bincount(text, part * means, minlength=len(texts)) + p[2]
        slope = weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y)
        per_span = slope[text] * part / (b - a)
        by_place = np.cumsum(np.bincount(a, per_span, len(word) + 1) - np.bincount(b, per_span, len(word) + 1))[:-1]
        du = np.bincount(grams, np.bincount(word, by_place, len(one))[owner] * share, len(used))
        gradients = [du[:, None] * p[1] + 1e-7 * p[0], du @ p[0], np.array([slope.sum()])]
        for i, g in enumerate(gradients):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.99 * v[i] + 0.01 * g * g
            p[i] = p[i] - 0.05 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = p[0] @ p[1]
    return Model(weights, float(p[2][0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, doc_id: str = "doc_id") -> DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class, chosen
    by a hash of their id. Only so many ids are broadcast."""
    labels = labels.dropna(subset=[doc_id, "toxic"])
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64(doc_id), doc_id).limit(per_class) for k in (0, 1)]
    return docs.select(doc_id, "text").join(F.broadcast(chosen[0].unionByName(chosen[1]).select(doc_id, "toxic")), doc_id)


def fitted(docs: DataFrame, labels: DataFrame, per_class: int = 1200) -> Model:
    """A model trained on a sample of the labelled documents. Without labels of
    both classes every score is one half."""
    sample = sorted(tuple(r) for r in labelled_sample(docs, labels, per_class).collect())
    texts, toxic = [t for _, t, _ in sample], [k for _, _, k in sample]
    return train(texts, toxic) if len(set(toxic)) == 2 else Model(np.zeros(1 << BUCKET_BITS), 0.0)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that each text is toxic. A null text counts as empty."""
    model = Model(model.weights.astype(np.float32), model.bias)
    return add_columns(docs, lambda rows: {name: score(rows.column(text), model)}, {name: "double"}, text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, with a third of the ids held out from training."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, fitted(docs, labels), name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
