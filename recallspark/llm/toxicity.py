"""Score texts for toxicity with a small convolutional network.

Each word is the sum of hashed embeddings of the word and its first letters,
so inflected and compound forms share what their stem taught. Filters over one,
two and three words are max-pooled over the whole text and weighed into a
logit. The network is trained here, with numpy, on a bounded sample of labelled
texts; each language then gets the threshold that parts its own calibration
texts best. The language is told from the text's function words alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallspark.llm.hashing import BASE, SpanHash, find_words, mix, text_batches, utf8

#: Labelled texts of each class to learn from.
SAMPLE = 4000
#: Characters of the longest text to learn from. With SAMPLE it bounds what the
#: driver holds; scoring reads texts of any length.
LONGEST = 20_000
BUCKETS = 2**18
PREFIXES = (4, 5, 6)
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it as with was on are by this be at from",
    "de": "der die und das den ein nicht von mit ist des auf für im dem sich auch",
    "fr": "le la les des et est du une que dans pour qui pas au sur elle il",
    "es": "el los las que en y del se por un con no una su para es al lo",
}


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (a row: its first letters, then the whole word), and
    the first word of each text and the end. Words are runs of letters."""
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = letters[128:] = True
    words = find_words(data, offsets, letters)
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    table[65:91] = table[97:123]
    hashed = SpanHash(table[data])
    ends = [np.minimum(words.starts + n, words.ends) for n in PREFIXES] + [words.ends]
    return np.stack([hashed.of(words.starts, e) >> np.uint64(46) for e in ends], axis=1).astype(np.int32), words.first


@dataclass
class Network:
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[int, float] = field(default_factory=dict)

    def convolve(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded words and the value of every filter at every word."""
        x = self.embedding[words].sum(axis=1)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(x))
        parts = []
        for f in self.filters:
            out = np.zeros((len(x), FILTERS), np.float32)
            for k in range(len(f)):
                # Past the end of its text a filter sees nothing.
                out[: len(x) - k] += (x[k:] @ f[k]) * (left[: len(x) - k, None] > k)
            parts.append(out)
        return x, np.concatenate(parts, axis=1)

    def pool(self, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        out = np.zeros((len(first) - 1, values.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(first) > 0)
        if len(full):
            out[full] = np.maximum(np.maximum.reduceat(values, first[full], axis=0), 0)
        return out

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pool(self.convolve(words, first)[1], first) @ self.weights + self.bias


def languages(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language whose function words a text has most of (0 for none)."""
    votes = []
    for listed in FUNCTION_WORDS.values():
        known = np.zeros(BUCKETS, bool)
        known[word_features(*utf8(pa.array([listed])))[0][:, -1]] = True
        votes.append(np.diff(np.concatenate(([0], np.cumsum(known[words[:, -1]])))[first]))
    votes = np.array(votes)
    return np.where(votes.max(axis=0) > 0, votes.argmax(axis=0) + 1, 0)


def initial(texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """A network whose first dimension is how much a bucket speaks for toxicity:
    the log odds of texts with it, shrunk where it is rare."""
    with_good, with_bad = counts = np.zeros((2, BUCKETS), np.int64)
    for words, bad in zip(texts, toxic, strict=True):
        counts[int(bad), np.unique(words)] += 1
    odds = np.log((with_bad + 0.5) / (toxic.sum() + 1)) - np.log((with_good + 0.5) / ((~toxic).sum() + 1))
    count = with_bad + with_good
    embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = odds * count / (count + 3)
    filters = []
    for width in WIDTHS:
        f = rng.normal(0, 0.05, (width, SIZE, FILTERS)).astype(np.float32)
        f[:, 0, 0] = 1 / width
        filters.append(f)
    weights = rng.normal(0, 0.05, FILTERS * len(WIDTHS)).astype(np.float32)
    weights[::FILTERS] = 1 / len(WIDTHS)
    return Network(embedding, filters, weights, -4.0)


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 3, rate: float = 0.02, seed: int = 0) -> Network:
    """Fit the network to the word features of texts by stochastic gradient
    descent, and the thresholds on a fifth of them that the network has not seen."""
    rng = np.random.default_rng(seed)
    held = rng.random(len(texts)) < 0.2
    part = lambda rows: (np.concatenate([texts[i] for i in rows]), np.cumsum([0, *(len(texts[i]) for i in rows)]))
    learn = np.flatnonzero(~held)
    net = initial([texts[i] for i in learn], toxic[learn], rng)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 32)):
            if not any(len(texts[i]) for i in rows):
                continue
            w, f = part(rows)
            x, values = net.convolve(w, f)
            pooled = net.pool(values, f)
            error = ((1 / (1 + np.exp(-(pooled @ net.weights + net.bias))) - toxic[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            net.weights = net.weights - rate * error @ pooled
            net.bias -= rate * float(error.sum())
            for i in np.flatnonzero(np.diff(f)):
                # Only the word at which a filter was highest learns.
                at = f[i] + values[f[i] : f[i + 1]].argmax(axis=0)
                for c in np.flatnonzero(back[i]):
                    bank, column = net.filters[c // FILTERS], c % FILTERS
                    for k in range(min(len(bank), f[i + 1] - at[c])):
                        step = rate * back[i, c] * bank[k, :, column]
                        bank[k, :, column] -= rate * back[i, c] * x[at[c] + k]
                        net.embedding[w[at[c] + k]] -= step
    rows = np.flatnonzero(held)
    judged = [(net.logits(*x), languages(*x)) for x in (part(some) for some in np.array_split(rows, len(rows) // 32 + 1) if len(some))]
    scores, language = (np.concatenate([np.zeros(0), *x]) for x in (zip(*judged, strict=True) if judged else ((), ())))
    everywhere = best_threshold(scores, toxic[rows], 0.0)
    net.thresholds = {k: best_threshold(scores[language == k], toxic[rows][language == k], everywhere) for k in range(len(FUNCTION_WORDS) + 1)}
    return net


def best_threshold(scores: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The middle of the widest gap with the fewest errors; the default if a class has few texts."""
    if min(toxic.sum(), (~toxic).sum()) < 5:
        return default
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + (~toxic).sum() - np.cumsum(~toxic)[:-1]
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(scores[best + 1] - scores[best])]
    return float((scores[k] + scores[k + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Network:
    """Train on up to ``sample`` labelled texts of each class, picked by a hash of the id,
    but for those of more than LONGEST characters.

    Rows without an id or a label are not used. If a class is missing, the
    network calls no text toxic."""
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropna().dropDuplicates(["_id"])
    picked = None
    for value in (0, 1):
        some = labels.filter(F.col("_toxic") == value).orderBy(F.xxhash64("_id"), "_id").limit(sample)
        picked = some if picked is None else picked.union(some)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches, "_text"):
            words, first = word_features(data, offsets)
            # Repeated words make these small; the driver's JVM copies them several times.
            packed = pa.array([zlib.compress(words[a:b].tobytes(), 1) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_toxic"), packed], ["_id", "_toxic", "words"])

    sampled = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text")).filter(F.length("_text") <= LONGEST).join(F.broadcast(picked), "_id").select("_id", "_toxic", "_text")
    rows = sampled.mapInArrow(features, StructType(sampled.schema.fields[:2]).add("words", "binary")).toArrow().sort_by([("_id", "ascending"), ("words", "ascending")])
    toxic = rows["_toxic"].to_numpy() == 1
    if not len(toxic) or toxic.all() or not toxic.any():
        return Network(np.zeros((BUCKETS, SIZE), np.float32), [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32), -4.0)
    return train([np.frombuffer(zlib.decompress(x.as_buffer()), np.int32).reshape(-1, len(PREFIXES) + 1) for x in rows["words"]], toxic)


def score(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1; 0.5 is the threshold of the text's language) and
    ``predicted`` (1 if toxic). Null and empty texts are scored as having no words."""
    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches, text_col):
            words, first = word_features(data, offsets)
            limit = np.array([net.thresholds.get(k, 0.0) for k in range(len(FUNCTION_WORDS) + 1)])[languages(words, first)]
            value = 1 / (1 + np.exp(-np.clip(net.logits(words, first).astype(np.float64) - limit, -500, 500)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(value), pa.array((value >= 0.5).astype(np.int32))],
                                             [*(f.name for f in kept), "score", "predicted"])

    return docs.select(*(f.name for f in kept)).mapInArrow(run, StructType(list(kept)).add("score", "double").add("predicted", "integer"))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a network that has not seen the held-out labels."""
    net = fit(docs, labels.filter(~held_out()))
    return score(docs.select("doc_id", "text", held_out().alias("held_out")), net).drop("text")
