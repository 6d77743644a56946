"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.staging import labelled_sample

#: Hash buckets of the n-grams, and their lengths in characters.
BUCKETS, LENGTHS = 1 << 15, (1, 2, 3)
#: Documents of each language that a model is fitted on at most.
PER_LANGUAGE = 2000
#: N-grams that are scored together.
PART_GRAMS = 200_000
#: Result for texts without a letter.
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


class Model:
    """Log probabilities: a row for each bucket, a column for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        smoothed = counts.T + 0.5
        self.languages = np.array(languages, object)
        self.log_prob = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """A model of the languages in ``docs (doc_id, text, lang)``.

    Learns from at most ``per_language`` whole texts of each language; rows without ``lang`` and held-out
    documents are left out.  The tasks count n-grams and send one vector for each language.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    counts: dict[str, np.ndarray] = {}
    for row in labelled_sample(docs, labels, per_language).repartition(8).mapInArrow(_count, "label string, counts binary").collect():
        counts[row.label] = counts.get(row.label, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(counts)
    return Model(languages, np.array([counts[x] for x in languages], np.float64).reshape(-1, BUCKETS))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs (doc_id, text)``.

    ``lang_pred`` is ``und``, with score 0, if the text is NULL or has no letter or the model knows no language.  Ties
    go to the first language by name.  ``score`` is the share of the best language when each has the
    geometric mean of its probabilities over the square root of the number of n-grams, so
    long texts do not all score 1.  Repeated rows stay, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_prob = shared.value.languages, shared.value.log_prob
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            texts, start = batch.column("text"), 0
            while start < batch.num_rows and len(languages):
                grams, held = [], 0
                while start + len(grams) < batch.num_rows and held < PART_GRAMS:
                    grams.append(_grams(texts[start + len(grams)].as_py()))
                    held += len(grams[-1])
                sizes = np.array([len(g) for g in grams])
                told = np.flatnonzero(sizes)
                if len(told):
                    total = summed(log_prob, np.concatenate(grams), sizes[told])
                    share = np.exp((total - total.max(axis=1, keepdims=True)) / np.sqrt(sizes[told, None]))
                    names[start + told], scores[start + told] = languages[total.argmax(axis=1)], share.max(axis=1) / share.sum(axis=1)
                start += len(grams)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def summed(log_prob: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, the sum of the rows that its n-grams select.  ``grams`` has those of all texts, ``sizes`` how many each has."""
    total, starts = np.zeros((len(sizes), log_prob.shape[1])), np.cumsum(sizes) - sizes
    for begin in range(0, len(grams), PART_GRAMS):
        first = np.searchsorted(starts, begin, "right") - 1
        last = np.searchsorted(starts, begin + PART_GRAMS)
        cuts = np.maximum(starts[first:last] - begin, 0)
        total[first:last] += np.add.reduceat(log_prob[grams[begin : begin + PART_GRAMS]], cuts, axis=0, dtype=np.float64)
    return total


def _grams(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of the lower-case words; none if the text has no letter."""
    letters = _NO_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found, mixed = [], np.zeros(len(codes) + 1, np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        mixed = (mixed[:-1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in LENGTHS:
            found.append(mixed % np.uint32(BUCKETS))
    return np.concatenate(found).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            counts[label] = counts.get(label, 0) + np.bincount(_grams(text.as_py()), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                     ["label", "counts"])
