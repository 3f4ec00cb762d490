"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is fitted on every labelled text. Each task reduces its texts to counts of
hashed character n-grams and fits embeddings and softmax layer to them. Their product
is linear in the counts, so the average of all tasks' products is one model that has
learned from all texts. It has a fixed size, however many and however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.llm.texts import chunks, in_parts, text_udf, with_fields
from donorflow.session import checkpointed

BUCKETS = 1 << 14
ORDERS = (2, 3, 4)
BLOCK = 1 << 18  # code points hashed at once
UNKNOWN = "und"
SHARPNESS = tuple(2.0**k for k in range(-4, 5))


@cache
def letter_table() -> np.ndarray:
    """The lower-case code of every letter; 32 (a space) for every other code point."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lowered = letter.lower()
            table[code] = ord(lowered) if len(lowered) == 1 else code
    return table


def subword_counts(text: bytes) -> np.ndarray:
    """How often each hashed character n-gram occurs in the text; all zero without a letter."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), BLOCK):
        letters = letter_table()[codes[start : start + BLOCK]]
        letters = np.concatenate(([32], letters, [32])).astype(np.uint32)
        spaces = letters == 32
        letters = letters[~(spaces & np.roll(spaces, 1))] if spaces.any() else letters
        if len(letters) < 2:
            continue
        hashed, found = letters, []
        for order in range(2, ORDERS[-1] + 1):
            if len(letters) < order:
                break
            hashed = hashed[:-1] * np.uint32(0x01000193) + letters[order - 1 :]
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(18))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """`weights` scores each n-gram for each language: the embeddings times the softmax layer."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return (counts / max(1, counts.sum())).astype(self.weights.dtype) @ self.weights + self.bias

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """(language, calibrated probability, accepted); (und, 0, False) for a text without letters."""
        counts = subword_counts(text)
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0, False
        chances = softmax(self.logits(counts) * self.sharpness)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.reject_below)


def softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(counts: list[tuple[np.ndarray, np.ndarray]], target: list[int], languages: int, dimension: int = 16, epochs: int = 5,
          rate: float = 0.3, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias, fitted by stochastic gradient descent on (n-gram, count) pairs of each text."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimension)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dimension, languages)).astype(np.float32)
    bias = np.zeros(languages, np.float32)
    for epoch in range(epochs):
        step, still_learning = np.float32(rate * (1 - epoch / epochs)), False
        for i in rng.permutation(len(target)):
            grams, n = counts[i]
            share = (n / n.sum()).astype(np.float32)
            hidden = share @ embeddings[grams]
            error = softmax(hidden @ layer + bias)
            error[target[i]] -= 1
            if error[target[i]] > -0.02:
                continue
            still_learning = True
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            bias -= step * np.float32(0.1) * error
            # Common n-grams move most; the factor keeps steps independent of the text's length.
            embeddings[grams] -= np.outer(step * np.minimum(1, share * 50), back)
        if not still_learning:
            break
    return embeddings @ layer, bias


def fit(labelled: DataFrame, accuracy: float = 0.99, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on every whole text with a language.

    Rows with a null key or language are not used, nor texts without letters. A fifth of the
    texts, chosen by a hash of the key, is set aside. On those texts the sharpness of the
    probabilities is calibrated, and the rejection threshold is the lowest one at which accepted
    predictions reach `accuracy`, to a thousandth.
    """
    usable = labelled.where(F.col(key).isNotNull() & F.col(language).isNotNull()).select(
        (F.pmod(F.xxhash64(key), F.lit(5)) == 0).alias("_aside"), F.col(text).alias("_text"), F.col(language).alias("_label")
    )
    sizes = usable.groupBy("_label").agg(F.count(F.lit(1)).alias("n"), F.count_if("_aside").alias("aside")).collect()  # one row for each language
    languages, total, aside = tuple(sorted(r._label for r in sizes)), sum(r.n for r in sizes), sum(r.aside for r in sizes)
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    if total < 25:  # too few to set any aside
        fitted = checked = usable
    else:
        fitted, checked = usable.where("not _aside"), usable.where("_aside")

    def fit_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in chunks(batches):
            counts = [gram_counts(value) for value in texts]
            known = [i for i, (grams, _) in enumerate(counts) if len(grams)]
            if known:
                weights, bias = train([counts[i] for i in known], [languages.index(labels[i]) for i in known], len(languages))
                values = pa.array((np.vstack([weights, bias]) * len(known)).astype(float).tolist(), pa.list_(pa.float64()))
                places, n = np.arange(BUCKETS + 1, dtype=np.int32), np.full(BUCKETS + 1, len(known))
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n), values], ["place", "n", "values"])

    parts = in_parts(fitted.select("_text", "_label"), total).mapInArrow(fit_part, "place int, n long, values array<double>")
    means = [(F.sum(F.col("values")[i]) / F.sum("n")).alias(f"_{i}") for i in range(len(languages))]
    found = parts.groupBy("place").agg(*means).toArrow().sort_by("place")  # one row for each bucket, and the bias
    if not len(found):
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    averaged = np.column_stack([found[f"_{i}"].to_numpy() for i in range(len(languages))])
    return calibrated(LanguageModel(languages, averaged[:-1].astype(np.float32), averaged[-1]), checked, accuracy)


def calibrated(model: LanguageModel, checked: DataFrame, accuracy: float) -> LanguageModel:
    """Choose sharpness and rejection threshold on (_text, _label) rows."""
    shared = checked.sparkSession.sparkContext.broadcast(model)

    def tried(value: bytes) -> tuple:
        counts = subword_counts(value)
        if not counts.any():
            return None, None
        chances = [softmax(shared.value.logits(counts) * sharpness) for sharpness in SHARPNESS]
        return int(chances[0].argmax()), np.array(chances).ravel()

    each = text_udf("best int, chances array<double>", tried)("_text")
    truth = F.array_position(F.array(*map(F.lit, model.languages)), F.col("_label")).cast("int") - 1
    n = len(model.languages)
    scored = checkpointed(checked.select(truth.alias("truth"), each.alias("_c")).select(
        (F.col("truth") == F.col("_c.best")).alias("right"),
        *[F.get("_c.chances", F.col("_c.best") + k * n).alias(f"chance_{k}") for k in range(len(SHARPNESS))],
        *[(-F.log(F.get("_c.chances", F.col("truth") + k * n) + 1e-12)).alias(f"loss_{k}") for k in range(len(SHARPNESS))],
    ))
    scored = scored.where("chance_0 is not null")  # texts with letters
    losses = scored.agg(*[F.avg(f"loss_{k}") for k in range(len(SHARPNESS))]).first()
    if losses[0] is None:
        return model
    k = int(np.argmin(losses))
    steps = scored.groupBy(F.floor(F.col(f"chance_{k}") * 1000).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("right"))
    ranked = sorted(steps.collect(), key=lambda r: r.step)  # at most a thousand
    right, every = (np.cumsum([r[name] for r in reversed(ranked)])[::-1] for name in ("right", "n"))
    reached = right / every >= accuracy
    reject_below = ranked[int(reached.argmax())].step / 1000 if reached.any() and not reached[0] else 0.0
    return LanguageModel(model.languages, model.weights, model.bias, SHARPNESS[k], reject_below)


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = subword_counts(text)
    grams = np.flatnonzero(counts)
    return grams.astype(np.int32), counts[grams].astype(np.int32)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score and accepted to every document, from its whole text.

    lang_pred is the likeliest learned language and score its calibrated
    probability; accepted is false where the score is below the model's
    rejection threshold. A null text or one without a letter gives `und`, 0 and
    false. Columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_fields(
        docs, text_udf("lang_pred string, score double, accepted boolean", lambda value: shared.value.predict(value))(text)
    )
