"""Toxicity scores from a small convolutional network over hashed word embeddings.

Filters of several widths slide over the words of a text; the largest response
of each filter goes to a logistic output, so a short insult counts as much in
a long text as in a short one. The network is fitted on every labelled text: in each
epoch, all tasks go on from the same network, each with its own texts, and what they
change is averaged. The scores are calibrated for each language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.llm.language import UNKNOWN, LanguageModel
from donorflow.llm.texts import FITTED_AT_ONCE, in_parts, text_udf, with_fields
from donorflow.session import checkpointed

BUCKETS = 1 << 26
WIDTHS = (1, 2, 3)
FILTERS = 6
BLOCK = 1 << 16  # words convolved at once
ROWS = 1 << 16  # words with a row of their own: those that speak most for or against toxicity
THRESHOLD = 0.7
PAD, OTHER = 0, 1  # table rows of the padding and of every word that training rarely saw
FIND_WORDS = re.compile(r"\w+").findall


class WordRows(dict):
    """What each word stands for, remembered up to a bounded number of words.

    Without `rows` that is the word's hashed bucket, with them the bucket's row in a model's table.
    """

    def __init__(self, rows: dict[int, int] | None = None) -> None:
        super().__init__()
        self.rows = rows

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        bucket = 2 + zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS - 2)
        row = self[word] = bucket if self.rows is None else self.rows.get(bucket, OTHER)
        return row


def word_ids(text: bytes, rows: WordRows) -> np.ndarray:
    """Numbers of the lower-case words, between pads that let every filter fit."""
    words = FIND_WORDS(text.decode("utf-8", "replace").lower())
    pads = WIDTHS[-1] - 1
    ids = np.full(len(words) + 2 * pads, PAD, np.int32)
    ids[pads : pads + len(words)] = np.fromiter(map(rows.__getitem__, words), np.int32, len(words))
    return ids


@dataclass
class ConvolutionalNetwork:
    """buckets: the hashed words that have a row, in order, after PAD and OTHER; embeddings: (row, dimension); kernels: for each width (place, dimension, filter)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: float

    def tables(self) -> list[list[np.ndarray]]:
        """What each word adds to each filter at each place: scoring is then only look-ups and sums."""
        return [[(self.embeddings @ place).astype(np.float32) for place in kernel] for kernel in self.kernels]

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Table rows of hashed words."""
        at = np.minimum(np.searchsorted(self.buckets, ids), len(self.buckets) - 1)
        return np.where(self.buckets[at] == ids, at, OTHER)

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter, and where it was found; long texts are taken block by block."""
        peaks = np.full((len(WIDTHS), FILTERS), -np.inf)
        places = np.zeros((len(WIDTHS), FILTERS), np.int64)
        for start in range(0, len(ids), BLOCK):
            vectors = self.embeddings[ids[start : start + BLOCK + WIDTHS[-1] - 1]]
            for w, kernel in enumerate(self.kernels):
                n = len(vectors) - len(kernel) + 1
                if n > 0:
                    response = sum(vectors[k : k + n] @ kernel[k] for k in range(len(kernel)))
                    at = response.argmax(0)
                    found = response[at, np.arange(FILTERS)]
                    places[w] = np.where(found > peaks[w], at + start, places[w])
                    peaks[w] = np.maximum(found, peaks[w])
        return peaks.ravel() + self.biases, list(places)

    def dense(self) -> np.ndarray:
        """All numbers but the embeddings."""
        return np.concatenate([kernel.ravel() for kernel in self.kernels] + [self.biases, self.output, [self.offset]])

    def moved(self, places: np.ndarray, embeddings: np.ndarray, dense: np.ndarray) -> ConvolutionalNetwork:
        """The network with changes added to the embeddings at some places and to all other numbers."""
        changed = self.embeddings.copy()
        changed[places] += embeddings
        sizes = [kernel.size for kernel in self.kernels] + [self.biases.size, self.output.size]
        *kernels, biases, output, offset = np.split(self.dense() + dense, np.cumsum(sizes))
        kernels = [new.reshape(old.shape) for new, old in zip(kernels, self.kernels)]
        return replace(self, embeddings=changed, kernels=kernels, biases=biases, output=output, offset=float(offset[0]))


def logit_of(ids: np.ndarray, network: ConvolutionalNetwork, tables: list[list[np.ndarray]]) -> float:
    """The network's output for a text of any length, convolved block by block."""
    peaks = np.full(len(WIDTHS) * FILTERS, -np.inf)
    for start in range(0, len(ids), BLOCK):
        part = ids[start : start + BLOCK + WIDTHS[-1] - 1]
        for w, places in enumerate(tables):
            n = len(part) - len(places) + 1
            if n > 0:
                response = places[0][part[:n]]
                for k in range(1, len(places)):
                    response += places[k][part[k : k + n]]
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                peaks[own] = np.maximum(peaks[own], response.max(0))
    return float(np.maximum(peaks + network.biases, 0) @ network.output + network.offset)


def least_pair(ids: np.ndarray) -> int:
    """The smallest hash of a text's word pairs: near copies share nearly all pairs, and so nearly always this one."""
    words = ids[1:-1].astype(np.uint64)  # one pad at each end
    pairs = words[:-1] * np.uint64(BUCKETS) + words[1:]
    mixed = (pairs ^ (pairs >> np.uint64(15))) * np.uint64(0x9E3779B97F4A7C15)
    return int((mixed ^ (mixed >> np.uint64(31))).min() >> np.uint64(1))


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def starting_network(words: np.ndarray, evidence: np.ndarray, dimension: int = 8, seed: int = 11) -> ConvolutionalNetwork:
    """A network whose first embedding coordinate is what each word says about toxicity; the others start at random."""
    rng = np.random.default_rng(seed)
    buckets = np.union1d([PAD, OTHER], words).astype(np.int32)
    net = ConvolutionalNetwork(
        buckets,
        rng.normal(0, 0.01, (len(buckets), dimension)),
        [rng.normal(0, 0.1, (width, dimension, FILTERS)) for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, -0.3),
        rng.uniform(0.1, 0.3, len(WIDTHS) * FILTERS),
        -2.0,
    )
    net.embeddings[np.searchsorted(buckets, words), 0] = evidence
    net.embeddings[[PAD, OTHER]] = 0
    for kernel in net.kernels:
        kernel[:, 0] = rng.uniform(0.2, 1.0, (len(kernel), FILTERS)) / len(kernel)
    return net


def train(net: ConvolutionalNetwork, texts: list[np.ndarray], labels: list[int], toxic_weight: float, step: float, seed: int) -> None:
    """Go once through the texts by stochastic gradient descent; only the words at a filter's peak are moved."""
    for i in np.random.default_rng(seed).permutation(len(texts)):
        ids = texts[i]
        peaks, places = net.pooled(ids)
        hidden = np.maximum(peaks, 0)
        error = (toxic_weight if labels[i] else 1.0) * (sigmoid(hidden @ net.output + net.offset) - labels[i])
        if abs(error) < 1e-3:
            continue
        back = error * net.output * (peaks > 0)
        net.output -= step * np.clip(error * hidden, -1, 1)
        net.offset -= step * error
        net.biases -= step * back
        for w, kernel in enumerate(net.kernels):
            own = back[w * FILTERS : (w + 1) * FILTERS]
            for k in range(len(kernel)):
                words = ids[places[w] + k]
                seen = net.embeddings[words]
                np.subtract.at(net.embeddings, words, 0.2 * step * own[:, None] * kernel[k].T)
                kernel[k] -= step * np.clip(seen.T * own, -1, 1)


@dataclass
class ToxicityModel:
    """A network and, for each language, the line that turns its output into a probability."""

    network: ConvolutionalNetwork
    languages: LanguageModel
    calibration: dict[str, tuple[float, float]]

    def __post_init__(self) -> None:
        self.tables = self.network.tables()
        self.rows = WordRows({int(bucket): row for row, bucket in enumerate(self.network.buckets)})

    def predict(self, text: bytes) -> tuple[float, int]:
        language = self.languages.predict(text)[0] if len(self.calibration) > 1 else UNKNOWN
        slope, threshold = self.calibration.get(language, self.calibration[UNKNOWN])
        score = calibrated(logit_of(word_ids(text, self.rows), self.network, self.tables), slope, threshold)
        return score, int(score >= THRESHOLD)


def calibrated(logit: float, slope: float, threshold: float) -> float:
    """A probability that is THRESHOLD where the network's output is `threshold`."""
    return float(sigmoid(slope * (logit - threshold) + np.log(THRESHOLD / (1 - THRESHOLD))))


def best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest wrong texts, in the middle of the gap between its neighbours.

    logits: different outputs in ascending order; toxic and clean: how many texts have each.
    """
    wrong = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    edges = np.concatenate(([logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]))
    return float(edges[np.flatnonzero(wrong == wrong.min())].mean())


def calibrate(network: ConvolutionalNetwork, languages: LanguageModel, aside: DataFrame, enough: int = 15) -> ToxicityModel:
    """Choose each language's threshold on texts set aside; one with few toxic texts takes the common threshold.

    aside: (_label, ids, language). Outputs are counted to a hundredth, so what is collected doesn't grow with the texts.
    """
    shared = aside.sparkSession.sparkContext.broadcast((network, network.tables()))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, tables = shared.value
        for batch in batches:
            found = [round(100 * np.clip(logit_of(net.rows_of(ids.values.to_numpy()), net, tables), -1000, 1000)) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["_label"], batch["language"], pa.array(found, pa.int32())], ["_label", "language", "output"])

    counted = aside.mapInArrow(outputs, "_label int, language string, output int").groupBy("language", "output").agg(
        F.count_if(F.col("_label") == 1).alias("toxic"), F.count_if(F.col("_label") == 0).alias("clean")
    ).toPandas()
    lines = {UNKNOWN: (1.0, 0.0)}
    for language, own, least in [(UNKNOWN, counted, 0), *((name, own, enough) for name, own in counted.groupby("language"))]:
        own = own.groupby("output")[["toxic", "clean"]].sum()
        if own.toxic.sum() and min(own.toxic.sum(), own.clean.sum()) >= least:
            lines[str(language)] = (1.0, best_threshold(own.index.to_numpy() / 100, own.toxic.to_numpy(), own.clean.to_numpy()))
    return ToxicityModel(network, languages, lines)


def word_evidence(fitted: DataFrame, n_toxic: int, n_clean: int, smoothing: float = 10.0) -> DataFrame:
    """(word, evidence): the logarithm of how much likelier a hashed word is in a toxic text than in a clean one.

    Each word is counted as if it had also occurred in `smoothing` average texts. Words of a single text are left out.
    """
    share = n_toxic / (n_toxic + n_clean)
    counts = fitted.select("_label", F.explode(F.array_distinct("ids")).alias("word")).groupBy("word").agg(
        F.sum("_label").alias("toxic"), F.count(F.lit(1)).alias("texts")
    )
    toxic, clean = F.col("toxic") + smoothing * share, F.col("texts") - F.col("toxic") + smoothing * (1 - share)
    return counts.where("texts > 1").select("word", F.log(toxic / n_toxic / (clean / n_clean)).alias("evidence"))


def fit(docs: DataFrame, labels: DataFrame, languages: LanguageModel, epochs: int = 4, rate: float = 0.02, text: str = "text",
        label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Fit on every whole text with a label 0 or 1.

    Other labels are not used; a key with both counts as 0. A quarter of the texts, chosen by a checksum of the key, is set
    aside for calibration. Of near copies with the same label only one is used, so that a much-copied text
    doesn't teach its common words.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_label"))
    aside = F.shiftright(F.crc32(F.col("_key").cast("string")), 6) % 4 == 0
    held = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(usable, "_key").withColumn("_aside", aside)
    buckets = WordRows()

    def reduced(value: bytes) -> tuple:
        ids = word_ids(value, buckets)
        return ids, least_pair(ids)

    language = text_udf("language string, score double, accepted boolean", languages.predict)(F.when(F.col("_aside"), F.col("_text")))
    words = held.select("_key", "_label", "_aside", text_udf("ids array<int>, pair long", reduced)("_text").alias("_w"), language.alias("_l"))
    same = F.when(F.col("_aside"), F.xxhash64("_key")).otherwise(F.col("_w.pair"))
    one_of_each = words.groupBy("_label", "_aside", same.alias("_same")).agg(F.min(F.struct("_key", "_w.ids", "_l.language")).alias("_t"))
    texts = checkpointed(one_of_each.select("_label", "_aside", "_t.ids", "_t.language"))

    fitted = texts.where("not _aside").select("_label", "ids")
    n, toxic = fitted.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0))).first()
    n_toxic, n_clean = max(1, toxic), max(1, n - toxic)
    known = word_evidence(fitted, n_toxic, n_clean).orderBy(F.abs("evidence").desc(), "word").limit(ROWS).toArrow().sort_by("word")
    network = starting_network(known["word"].to_numpy(), known["evidence"].to_numpy())
    for epoch in range(epochs):
        network = improved(network, in_parts(fitted, n), float(np.sqrt(n_clean / n_toxic)), rate * (1 - epoch / epochs), epoch)
    return calibrate(network, languages, texts.where("_aside").select("_label", "ids", "language"))


def improved(network: ConvolutionalNetwork, fitted: DataFrame, toxic_weight: float, step: float, seed: int) -> ConvolutionalNetwork:
    """The network after one more pass over all texts: every part of them changes a copy, and the changes are averaged.

    A word's changes are averaged over the parts that moved it.
    """
    shared = fitted.sparkSession.sparkContext.broadcast(network)

    def changes(texts: list[np.ndarray], labels: list[int]) -> pa.RecordBatch:
        start = shared.value
        net = start.moved(np.zeros(0, int), np.zeros((0, start.embeddings.shape[1])), np.zeros(start.dense().size))
        train(net, [net.rows_of(ids) for ids in texts], labels, toxic_weight, step, seed)
        change = net.embeddings - start.embeddings
        places = np.flatnonzero(change.any(1))
        values = [net.dense() - start.dense(), *change[places]]
        return pa.RecordBatch.from_arrays([pa.array([-1, *places], pa.int32()), pa.array(values, pa.list_(pa.float64()))], ["place", "change"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [ids.values.to_numpy() for ids in batch["ids"]]
            labels += batch["_label"].to_pylist()
            if len(labels) >= FITTED_AT_ONCE:
                yield changes(texts, labels)
                texts, labels = [], []
        if labels:
            yield changes(texts, labels)

    moved = fitted.mapInArrow(run, "place int, change array<double>").select("place", F.posexplode("change").alias("i", "change"))
    means = moved.groupBy("place", "i").agg(F.avg("change").alias("change")).groupBy("place").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "change"))), lambda x: x["change"]).alias("change")
    ).toArrow().sort_by("place")
    if not len(means):
        return network
    dense, *embeddings = (np.array(change) for change in means["change"].to_pylist())
    return network.moved(means["place"].to_numpy()[1:], np.array(embeddings).reshape(-1, network.embeddings.shape[1]), dense)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from a score of 0.7) to every document, from its whole text.

    Null and empty texts are scored like a text without words. Columns named
    like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_fields(docs, text_udf("score double, predicted int", lambda value: shared.value.predict(value))(text))
