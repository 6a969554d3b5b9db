"""The language of a text from its bytes, by a small convolutional network.

Filters of several widths slide over windows of fixed length; each filter keeps
its strongest response in a window, and a softmax layer turns these into
probabilities of the languages.  A text's probabilities are the mean over all
its windows, so the whole text counts.  The network is trained with numpy on a
bounded sample of labelled texts and sent to the tasks, which score in batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheenlab.llm.common import parts, table
from sheenlab.llm.words import text_bytes
from sheenlab.shipping import ship_package

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows scored at a time.
BATCH_WINDOWS = 4096

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


@dataclass
class ByteNetwork:
    """``filters[i]`` holds, for width WIDTHS[i], a row of weights for each place in the filter and byte."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it is."""
        values, places = [], []
        for weights in self.filters:
            width = len(weights)
            n = windows.shape[1] - width + 1
            total = weights[0][windows[:, :n]]
            for k in range(1, width):
                total += weights[k][windows[:, k : k + n]]
            places.append(total.argmax(axis=1))
            values.append(np.take_along_axis(total, places[-1][:, None, :], axis=1)[:, 0])
        return np.concatenate(values, axis=1) + self.bias, np.concatenate(places, axis=1)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from windows to probabilities that looks up two bytes at a time."""
        pair = [np.concatenate([(w[0][:, None] + w[1][None, :]).reshape(65536, FILTERS) for w in self.filters], axis=1)]
        pair.append((self.filters[2][2][:, None] + self.filters[2][3][None, :]).reshape(65536, FILTERS))
        third = self.filters[1][2]

        def probabilities(windows: np.ndarray) -> np.ndarray:
            values = []
            for part in (windows[i : i + 64] for i in range(0, len(windows), 64)):
                pairs = part[:, :-1].astype(np.int64) * 256 + part[:, 1:]
                total = pair[0].take(pairs, axis=0)
                total[:, :-1, FILTERS : 2 * FILTERS] += third.take(part[:, 2:], axis=0)
                total[:, :-2, 2 * FILTERS :] += pair[1].take(pairs[:, 2:], axis=0)
                total[:, -1:, FILTERS:] = total[:, -2:, 2 * FILTERS :] = -np.inf  # filters that would reach past the window
                values.append(total.max(axis=1))
            return _softmax(np.maximum(np.concatenate(values) + self.bias, 0) @ self.out + self.out_bias)

        return probabilities


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts with Adam on the cross-entropy of single windows."""
    languages = sorted(set(labels))
    if not languages:  # nothing to learn from: no text's language can be told
        return ByteNetwork([], [], *[np.zeros(0, dtype=np.float32)] * 3)
    windows, owner = text_windows(*text_bytes(pa.array(texts, pa.string())))
    target = np.searchsorted(languages, labels)[owner]
    random = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [random.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(size, dtype=np.float32),
        random.normal(0, 0.3, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    weights = [*net.filters, net.bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for begin in range(0, len(order), 256):
            own = order[begin : begin + 256]
            x, y = windows[own], target[own]
            raw, places = net.responses(x)
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ net.out + net.out_bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.out.T) * (raw > 0)
            slopes = []
            for i, w in enumerate(WIDTHS):
                slope = np.zeros_like(net.filters[i])
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(w):
                    np.add.at(slope[k], (np.take_along_axis(x, places[:, part] + k, axis=1), np.arange(FILTERS)[None, :]), back[:, part])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def text_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of WINDOW_BYTES, the last of each filled up with spaces, and the text each belongs to."""
    count = -(-np.diff(bounds) // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[owner] + within * WINDOW_BYTES
    at = start[:, None] + np.arange(WINDOW_BYTES)
    inside = at < bounds[owner + 1][:, None]
    return np.where(inside, _FOLD[data[np.where(inside, at, 0)]], 32) if len(owner) else np.empty((0, WINDOW_BYTES), np.uint8), owner


def training_sample(labelled: DataFrame, order: Column, texts_per_language: int) -> tuple[list[str], list[str]]:
    """At most ``texts_per_language`` texts of each language, and of each a stretch of 512 characters from anywhere in it."""
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 511, F.lit(1))).cast("int") + 1
    ranked = labelled.select("lang", F.substring("text", begin, F.lit(512)).alias("text"), order.alias("order"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    rows = ranked.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).orderBy("lang", "order").collect()
    return [r.text for r in rows], [r.lang for r in rows]


def identified(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability, 0 to 1) to every row.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text
    for a network that knows no language.  Input columns of those names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    if not network.languages:
        return kept.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*network.languages, UNDETERMINED], dtype=object)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = network.scorer()
        for batch in parts(batches, text):
            data, bounds = text_bytes(batch.column(text))
            windows = -(-np.diff(bounds) // WINDOW_BYTES)
            total = np.zeros((batch.num_rows, len(network.languages)))
            ends = np.cumsum(windows)
            for begin in range(0, int(ends[-1]) if len(ends) else 0, BATCH_WINDOWS):
                numbers = np.arange(begin, min(begin + BATCH_WINDOWS, int(ends[-1])))
                owner = np.searchsorted(ends, numbers, side="right")
                start = bounds[owner] + (numbers - ends[owner] + windows[owner]) * WINDOW_BYTES
                at = start[:, None] + np.arange(WINDOW_BYTES)
                inside = at < bounds[owner + 1][:, None]
                bytes_ = np.where(inside, _FOLD[data[np.where(inside, at, 0)]], 32)
                np.add.at(total, owner, probabilities(bytes_) * inside.sum(axis=1)[:, None])
            mean = total / np.maximum(np.diff(bounds), 1)[:, None]
            known = np.array([t is not None and bool(_LETTER.search(t)) for t in batch.column(text).to_pylist()], dtype=bool)
            best = np.where(known, mean.argmax(axis=1), len(network.languages))
            score = np.where(known, np.clip(mean.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64())], names=schema.names
            )

    return kept.mapInArrow(work, schema)


def learned_from_documents(docs: DataFrame, texts_per_language: int = 600) -> ByteNetwork:
    """Train on labelled documents whose checksum of the id leaves 0 or 2 when divided by three; the others are held out."""
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    return train(*training_sample(labelled, F.xxhash64("doc_id", "text"), texts_per_language))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every whole document."""
    docs = table(spark, tables_dir, "documents")
    network = learned_from_documents(docs)
    return identified(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network).drop("text")
