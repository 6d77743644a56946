"""Document toxicity by multiple-instance learning.

Only documents have labels, but single sentences offend.  Each sentence gets a
probability from the words in it; a document is toxic unless all of its
sentences are harmless (noisy-or).  The words' weights are fitted so that the
documents' probabilities match their labels, and the sentence
probabilities then tell where the offence is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.staging import held_out, labelled_sample

#: Documents with either label that a model is fitted on at most.
PER_LABEL = 4000
#: Characters of a word's beginning, which stands for all of its endings.
PREFIX = 5
#: How many standard errors more often a word must occur in toxic documents to be weighed.
MIN_EVIDENCE = 4.0
#: Sentence probability from which a sentence is reported, and document score from which a document is.
SENTENCE_LIMIT, DOCUMENT_LIMIT = 0.3, 0.7
#: Fitting: steps, step size and pull of the weights to zero.
STEPS, RATE, DECAY = 600, 0.1, 1e-5

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORDS = re.compile(r"\w+").findall


def _features(text: str) -> set[str]:
    """The distinct lower-case words, and the beginnings that longer words share (``beginning*``)."""
    words = set(_WORDS(text.lower()))
    return words | {word[:PREFIX] + "*" for word in words if len(word) > PREFIX}


class Model:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words and beginnings of words."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights


def fit(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Model:
    """A model of ``labels (doc_id, toxic)`` over ``docs (doc_id, text)``.

    Learns from at most ``per_label`` whole texts with either label (0 or 1); rows with another or no label and held-out documents
    are left out.  Documents weigh as much as their label has in the rest of the table.  The
    sample is reduced to word sets before it reaches the driver.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    rows = labelled_sample(docs, known, per_label).repartition(8).mapInArrow(
        _word_counts, "label long, docs long, words array<string>, counts array<long>").collect()
    texts, seen = Counter(), {0: Counter(), 1: Counter()}
    for row in rows:
        texts[row.label] += row.docs
        seen[row.label].update(dict(zip(row.words, row.counts)))
    if not texts[0] or not texts[1]:
        return Model(-20.0 if texts[0] or not texts[1] else 20.0, {})
    words = []
    for word, count in seen[1].items():
        clean = (seen[0][word] + 0.5) / (texts[0] + 1)
        if count > 2 and count - clean * texts[1] > MIN_EVIDENCE * np.sqrt(texts[1] * clean * (1 - clean)):
            words.append(word)
    chosen = docs.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(sorted(words))})
    sample = labelled_sample(docs, known, per_label).mapInArrow(
        lambda batches: _marked_sentences(batches, chosen.value), "label long, sentences long, marked array<array<int>>").collect()
    weight = np.array([totals[r.label] / texts[r.label] for r in sample])
    return _fitted(sorted(words), sample, weight / weight.mean())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``docs (doc_id, text)``.

    ``sentences`` lists the offending ones as (start, end, score), in code points of
    the text, end exclusive.  NULL and empty texts score 0.  Repeated rows stay, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = shared.value.bias, shared.value.weights
        harmless = np.logaddexp(0, bias)
        for batch in batches:
            scores, places = [], []
            for text in batch.column("text"):
                safe, found = 0.0, []
                for sentence in _SENTENCE.finditer(text.as_py() or ""):
                    marked = weights.keys() & _features(sentence[0])
                    if not marked:
                        safe += harmless
                        continue
                    exponent = np.logaddexp(0, bias + sum(weights[w] for w in sorted(marked)))
                    safe += exponent
                    if (p := -np.expm1(-exponent)) >= SENTENCE_LIMIT:
                        found.append({"start": sentence.start(), "end": sentence.end(), "score": float(p)})
                scores.append(float(-np.expm1(-safe)))
                places.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(places, kind)],
                                             ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label, the number of texts and of texts with each word; words of single clean texts are left out."""
    docs, seen = Counter(), {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            docs[label] += 1
            seen[label].update(_features(text.as_py() or ""))
    kept = {label: {w: n for w, n in seen[label].items() if label or w in seen[1] or n > 1} for label in seen}
    yield pa.RecordBatch.from_arrays(
        [pa.array([0, 1], pa.int64()), pa.array([docs[0], docs[1]], pa.int64()),
         pa.array([list(kept[0]), list(kept[1])], pa.list_(pa.string())),
         pa.array([list(kept[0].values()), list(kept[1].values())], pa.list_(pa.int64()))],
        ["label", "docs", "words", "counts"])


def _marked_sentences(batches: Iterator[pa.RecordBatch], words: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The number of sentences of each text, and the weighed words of those that have any."""
    for batch in batches:
        sentences = [[words.keys() & _features(s) for s in _SENTENCE.findall(text.as_py() or "")]
                     for text in batch.column("text")]
        marked = [[sorted(words[w] for w in s) for s in text if s] for text in sentences]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int64()), pa.array(map(len, sentences), pa.int64()), pa.array(marked, pa.list_(pa.list_(pa.int32())))],
            ["label", "sentences", "marked"])


def _fitted(words: list[str], sample: list, weight: np.ndarray) -> Model:
    """Minimises the weighted log loss of the noisy-or by Adam steps over the whole sample."""
    toxic = np.array([r.label for r in sample]) == 1
    plain = np.array([r.sentences - len(r.marked) for r in sample], float)
    sentence_doc = np.repeat(np.arange(len(sample)), [len(r.marked) for r in sample])
    sets = [s for r in sample for s in r.marked]
    word = np.array([w for s in sets for w in s], np.int64)
    word_sentence = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(([-6.0], np.ones(len(words))))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        odds = values[0] + np.bincount(word_sentence, values[1:][word], len(sets))
        safe = plain * np.logaddexp(0, values[0]) + np.bincount(sentence_doc, np.logaddexp(0, odds), len(sample))
        pull = weight * np.where(toxic, -1 / np.expm1(np.maximum(safe, 1e-6)), 1.0) / len(sample)
        by_sentence = pull[sentence_doc] / (1 + np.exp(-odds))
        slope = np.concatenate(([pull @ plain / (1 + np.exp(-values[0])) + by_sentence.sum()],
                                np.bincount(word, by_sentence[word_sentence], len(words)) + DECAY * values[1:]))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(float(values[0]), dict(zip(words, values[1:].tolist())))
