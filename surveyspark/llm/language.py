"""Language identification with averaged hashed subword embeddings.

A text's subwords are its runs of 2 to 4 bytes that lie within a word, word
edges included.  Each is hashed to an embedding; their mean goes through a
linear softmax.  Embeddings and weights are trained by stochastic gradient
descent in NumPy on a bounded sample of labelled rows.  Because the model is
linear behind the mean, prediction needs only the product of embeddings and
weights: one row of scores for each bucket.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.word_sets import in_slices

BUCKET_BITS = 16
DIMENSIONS = 16
#: Labelled rows taken for each language at most, chosen by a hash of the id.
SAMPLE_PER_LANGUAGE = 1500
#: Every so many sampled rows are kept out of training to calibrate the scores.
CALIBRATION_EVERY = 5
#: Share of accepted predictions that must be right on the calibration rows, apart from wrong labels.
PRECISION = 0.99
UNKNOWN = "und"

#: a-z and the bytes of non-ASCII letters as they are; all else separates words.
_LETTER = np.full(256, 0x20, dtype=np.uint32)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: the bucket of every subword, and how many each text has."""
    data = _LETTER[np.frombuffer(b" " + b" ".join(texts) + b"    ", dtype=np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    inner = data != 0x20
    code = data[:-3]
    for n in (2, 3, 4):
        code = code | (data[n - 1 : len(data) - 4 + n] << np.uint32(8 * (n - 1)))
        if n == 2:
            valid = inner[:-3] | inner[1:-2]
        elif n == 3:
            valid = inner[1:-2].copy()
        else:
            valid &= inner[2:-1]
        at = np.flatnonzero(valid)
        hashed = (code[at] + np.uint32(n)) * np.uint32(0x9E3779B1)
        yield hashed >> np.uint32(32 - BUCKET_BITS), np.diff(np.searchsorted(at, ends), prepend=0)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each bucket for each language, and the calibrated decision rule."""

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float

    def logits(self, texts: list[bytes]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for buckets, n in subwords(texts):
            some = np.flatnonzero(n)
            if len(some):
                starts = (np.cumsum(n) - n)[some]
                total[some] += np.add.reduceat(self.bucket_scores[buckets], starts, axis=0,
                                               dtype=np.float64)
            counts += n
        return total / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(self.logits(texts) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def pack_bag(text: bytes) -> bytes:
    """How often each bucket occurs in a text: the numbers of the used buckets, then their counts."""
    counts = np.zeros(1 << BUCKET_BITS, dtype="<u4")
    for buckets, _ in subwords([text]):
        np.add.at(counts, buckets, np.uint32(1))
    used = np.flatnonzero(counts)
    return used.astype("<u2").tobytes() + counts[used].tobytes()


def unpack_bag(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The used buckets and each one's share of all subwords."""
    n = len(bag) // 6
    counts = np.frombuffer(bag, dtype="<u4", offset=2 * n)
    return np.frombuffer(bag, dtype="<u2", count=n), counts / max(counts.sum(), 1)


def fit(bags: list[bytes], labels: list[str], epochs: int = 4, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on the packed subwords of labelled texts; part of them calibrates the scores."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    held = np.arange(len(bags)) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            used, share = unpack_bag(bags[i])
            mean = share @ embeddings[used]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            # Shares are small, so embeddings take a step in proportion to the largest one.
            scale = step / max(share.max(initial=0), 1e-9)
            embeddings[used] -= np.outer(share * min(scale, 50.0), weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error

    scores = (embeddings @ weights).astype(np.float32)
    check = np.flatnonzero(held) if held.any() else train
    logits = np.array([share @ scores[used] + bias for used, share in (unpack_bag(bags[i]) for i in check)])
    rows = np.arange(len(check))

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(logits * sharpness)[rows, target[check]] + 1e-12).mean()

    sharpness = min((2.0 ** k for k in np.arange(-2, 5, 0.5)), key=loss)
    chances = _softmax(logits * sharpness)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == target[check]
    return LanguageModel(languages, scores, bias, float(sharpness),
                         lowest_accepted(score, right))


def lowest_accepted(score: np.ndarray, right: np.ndarray) -> float:
    """The lowest score down to which ``PRECISION`` of the predictions are right.

    Wrong labels make right predictions look wrong at every score, wrong
    predictions gather at low ones.  So errors only count as far as they exceed
    the rate among the better half of the scores, by more than chance explains.
    """
    order = np.argsort(-score, kind="stable")
    n, half = np.arange(1, len(order) + 1), (len(order) + 1) // 2
    wrong = np.cumsum(~right[order])
    mislabelled = wrong[half - 1] / half
    chance = np.sqrt(mislabelled * (1 - mislabelled) * n * (1 + n / half))
    precise = wrong <= (1 - PRECISION + mislabelled) * n + chance
    # If all of them may be accepted, a text still needs a majority for one language.
    if precise[-1]:
        return 0.5
    return max(0.5, float(score[order][np.flatnonzero(precise)[-1]])) if precise.any() else 1.0


def train_language_model(docs: DataFrame, usable: Column | None = None) -> LanguageModel | None:
    """A model learnt from ``docs(doc_id, text, lang)``; None if no row is labelled.

    ``usable`` restricts the rows to learn from.  The sample has about
    ``SAMPLE_PER_LANGUAGE`` rows of each language, the same ones on every run.
    Their subwords are counted by the tasks; no text reaches the driver.
    """
    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    rows = rows.filter(usable) if usable is not None else rows
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        share = min(1.0, SAMPLE_PER_LANGUAGE / n)
        chosen = chosen | ((F.col("lang") == lang) & (place < int(1_000_000 * share) + 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [pack_bag(x.as_py().encode()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(bags, pa.binary())],
                ["doc_id", "lang", "bag"])

    sample = rows.filter(chosen).select(F.col("doc_id").cast("string").alias("doc_id"), "lang", "text").mapInArrow(
        pack, "doc_id string, lang string, bag binary").toArrow()
    if not sample.num_rows:
        return None
    order = pc.sort_indices(sample, [(c, "ascending") for c in ("doc_id", "lang", "bag")]).to_pylist()
    # Views, so that the sample is in memory once.
    return fit([sample["bag"][i].as_buffer() for i in order], [sample["lang"][i].as_py() for i in order])


def language_of(text: str, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for a text column.

    The whole text is judged.  A null text, a text without any letter and, if
    there is no model, every text get ``und`` with score 0 and are rejected.
    Other texts get the likeliest learnt language, rejected if the score lies
    below the model's calibrated threshold.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("rejected"))
    if model is None:
        return unknown

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def judge(column: pa.Array) -> pa.Array:
        chances = [model.probabilities(texts) for texts in in_slices(x.as_py() for x in column)]
        chances = np.concatenate(chances) if chances else np.zeros((0, len(model.languages)))
        score = chances.max(axis=1)
        return pa.StructArray.from_arrays([
            pa.array([model.languages[i] for i in chances.argmax(axis=1)], pa.string()),
            pa.array(score), pa.array(score < model.threshold),
        ], ["lang_pred", "score", "rejected"])

    return F.when(F.col(text).rlike(r"\p{L}"), judge(text)).otherwise(unknown)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the three columns of ``language_of``, which replace columns of their names."""
    names = ["lang_pred", "score", "rejected"]
    found = docs.drop(*names).withColumn(
        "_language", language_of("text", model))
    return found.select("*", *(f"_language.{x}" for x in names)).drop("_language")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a model learnt from their own labels rejects.

    If no row is labelled, nothing can be learnt and all rows stay.
    """
    model = train_language_model(docs)
    if model is None:
        warnings.warn("no labelled document to learn languages from; all are kept", stacklevel=2)
        return docs
    return docs.filter(~language_of("text", model)["rejected"])
