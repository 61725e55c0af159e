"""A quality classifier for documents, co-trained on two views of them.

One classifier sees the words of a text, the other its metadata and layout: source, language,
length, and shares of capitals, digits, signs and repeated words. Both start from the labelled
documents, of which training takes a bounded sample (SAMPLE_LABELLED). In each round both score
all other documents and label those that they are sure of, by probabilities calibrated on
labelled documents held back. Each learns from the other's labels, which reach the driver as
sums only: in how many documents of each kind a word is, and the sums of a regression. At the
end the two calibrated views are weighed against each other and score every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.dense_sums import BLOCK, BLOCKS, blocks_of, numbers_of, sum_blocks
from paddock.llm.shared import slices
from paddock.llm.words import bytes_of, word_hashes

SAMPLE_LABELLED = 20_000
ROUNDS = 3
SURE = 0.98
KEEP = 0.5
WORD_BITS = 20
STRONGEST = 4  # words whose evidence the text view takes one by one
NO_WORD = tuple(b for b in range(128) if not chr(b).isalpha())
BYTE_KINDS = {"capitals": range(65, 91), "digits": range(48, 58), "signs": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], "bars": [124], "lines": [10]}
SOURCE_SLOTS, LANGUAGE_SLOTS = 32, 8
# Regression sums are added up as integers, in units of one over this, so that their order doesn't matter.
UNITS = 1 << 20
DESCRIBED = ["doc_id", "text", "source", "lang"]


def describe(batch: pa.RecordBatch | pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct words (as numbers of WORD_BITS) and the metadata row of each document."""
    data, edges = bytes_of(batch["text"])
    size = np.maximum(np.diff(edges), 1)
    columns = [np.log1p(np.diff(edges))]
    for kind in BYTE_KINDS.values():
        counted = np.zeros(256, np.int32)
        counted[list(kind)] = 1
        sums = np.concatenate([[0], np.cumsum(counted[data])])
        columns.append((sums[edges[1:]] - sums[edges[:-1]]) / size)
    hashes, firsts = word_hashes(batch["text"], lower=True, separators=NO_WORD)
    words, repeats = [], []
    for start, end in zip(firsts.tolist(), firsts[1:].tolist()):
        distinct, counts = np.unique(hashes[start:end] >> np.uint64(64 - WORD_BITS), return_counts=True)
        words.append(distinct.astype(np.uint32))
        total = max(end - start, 1)
        # Long texts repeat more words, so distinct words are set against the root of all.
        repeats.append((len(distinct) / total, len(distinct) / total**0.5, counts.max(initial=0) / total))
    slots = []
    for name, count in (("source", SOURCE_SLOTS), ("lang", LANGUAGE_SLOTS)):
        codes = [sum(v.encode()) % count if v is not None else -1 for v in batch[name].to_pylist()]
        slots.append(np.array(codes)[:, None] == np.arange(count))
    return words, np.column_stack([*columns, np.array(repeats).reshape(-1, 3), *slots]).astype(np.float64)


@dataclass
class Learned:
    """What the views' confident labels taught each other, as sums over documents."""

    documents: np.ndarray  # bad and good ones by the metadata view
    words: np.ndarray  # in how many of these each word is
    labelled: int  # documents that the text view labelled
    slope: np.ndarray  # of the metadata regression over them, at the weights ``at``
    curvature: np.ndarray
    at: np.ndarray


def _share(own: int, learned: float) -> float:
    """How much each learned label counts, so that together they count no more than the ``own`` ones."""
    return min(1.0, own / max(learned, 1))


def _slope_and_curvature(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.column_stack([features, np.ones(len(features))])
    chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    return rows.T @ (good - chance), (rows * (chance * (1 - chance))[:, None]).T @ rows


def _logistic(features: np.ndarray, good: np.ndarray, learned: Learned | None = None, towards: Sequence[float] = ()) -> np.ndarray:
    """Weights of a logistic regression, the last for a constant, by Newton's method.

    The fewer rows, the closer the weights stay to ``towards``, or to zero. ``learned`` adds other documents by their
    slope and curvature at the weights of the round before. Steps that would make the fit worse are shortened: where
    the start is far too sure, whole steps would run away.
    """
    expected = np.pad(np.array(towards, float), (0, features.shape[1] + 1 - len(towards)))
    weights = expected.copy()
    ridge = (1 + 40 / len(features)) * np.eye(len(weights))
    ridge[-1, -1] = 1e-3 + 1 / len(features)
    share = _share(len(features), learned.labelled) if learned else 0

    def misfit(at: np.ndarray) -> float:
        total = np.logaddexp(0, np.where(good, -1, 1) * (features @ at[:-1] + at[-1])).sum() + (at - expected) @ ridge @ (at - expected) / 2
        if share:
            moved = at - learned.at
            total += share * (moved @ learned.curvature @ moved / 2 - learned.slope @ moved)
        return total

    for _ in range(50):
        slope, curvature = _slope_and_curvature(features, good, weights)
        if share:
            slope += share * (learned.slope - learned.curvature @ (weights - learned.at))
            curvature += share * learned.curvature
        step = np.linalg.solve(curvature + ridge, slope - ridge @ (weights - expected))
        reached = misfit(weights)
        while np.abs(step).max() >= 1e-6 and misfit(weights + step) > reached + 1e-9 * abs(reached):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def count_words(words: list[np.ndarray]) -> np.ndarray:
    """In how many documents each word is."""
    return np.bincount(np.concatenate([np.zeros(0, np.uint32), *words]), minlength=1 << WORD_BITS)


class TextView:
    """Judges a document by its words: the few that speak most for and against it, and the mean."""

    def fit(self, words: list[np.ndarray], good: np.ndarray, learned: Learned | None) -> "TextView":
        half = np.arange(len(words)) % 2 == 0  # each half is judged by the evidence of the other
        rows = np.zeros((len(words), 2 * STRONGEST + 1))
        for own in (half, ~half):
            rows[own] = self.features([w for w, o in zip(words, own) if o], self._weigh([w for w, o in zip(words, own) if not o], good[~own], learned))
        self.weights, self.evidence = _logistic(rows, good), self._weigh(words, good, learned)
        return self

    @staticmethod
    def _weigh(words: list[np.ndarray], good: np.ndarray, learned: Learned | None) -> np.ndarray:
        """For each word, the log-odds that a document with it is good, less one standard error."""
        counts = [count_words([w for w, g in zip(words, good) if g == kind]).astype(float) for kind in (0, 1)]
        documents = np.array([(good == kind).sum() for kind in (0, 1)], float)
        if learned:
            share = _share(len(words), learned.documents.sum())
            counts = [own + share * other for own, other in zip(counts, learned.words)]
            documents += share * learned.documents
        bad, fine = ((c + 0.5) / (total + 1) for c, total in zip(counts, documents))
        spread = np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
        evidence = np.log(fine / bad)
        return (np.sign(evidence) * np.maximum(0, np.abs(evidence) - spread)).astype(np.float32)

    @staticmethod
    def features(words: list[np.ndarray], evidence: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(words), 2 * STRONGEST + 1))
        for row, own in zip(rows, words):
            ordered = np.sort(evidence[own])
            few = min(STRONGEST, len(ordered))
            row[:few] = ordered[:few]
            row[STRONGEST : STRONGEST + few] = ordered[::-1][:few]
            row[-1] = ordered.mean() if few else 0
        return rows

    def odds(self, words: list[np.ndarray]) -> np.ndarray:
        return _odds(self.features(words, self.evidence), self.weights)


class MetadataView:
    """Judges a document by its metadata and layout."""

    def fit(self, rows: np.ndarray, good: np.ndarray, learned: Learned | None) -> "MetadataView":
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        self.weights = _logistic(self.features(rows), good, learned)
        return self

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.column_stack([scaled, np.square(scaled[:, : len(BYTE_KINDS) + 4])])

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return _odds(self.features(rows), self.weights)


@dataclass
class QualityModel:
    """Both views, the calibration of each, and their weights together."""

    text: TextView
    metadata: MetadataView
    calibration: list[np.ndarray]
    together: np.ndarray

    def views(self, words: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        """The calibrated log-odds of each view that a document is good."""
        return np.column_stack([_odds(v[:, None], c) for v, c in zip((self.text.odds(words), self.metadata.odds(rows)), self.calibration)])

    def chance(self, words: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_odds(_joined(self.views(words, rows)), self.together)))


def _joined(views: np.ndarray) -> np.ndarray:
    return np.column_stack([views, views.min(axis=1)])  # one view's doubt may be enough


def _held_back(good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which documents to train on and which to calibrate on: every fourth of each kind, or all where these are too few."""
    held = np.zeros(len(good), bool)
    for kind in (0, 1):
        held[np.flatnonzero(good == kind)[3::4]] = True
    everything = np.ones(len(good), bool)
    return (~held, held) if len(np.unique(good[held])) == 2 else (everything, everything)


def co_train(words: list[np.ndarray], rows: np.ndarray, good: np.ndarray, exchange: Callable[[QualityModel], Learned]) -> QualityModel:
    """Train on labelled documents and on what ``exchange`` finds that the views teach each other about the rest."""
    own, held = _held_back(good)
    own_words, held_words = ([w for w, chosen in zip(words, some) if chosen] for some in (own, held))
    learned = None
    for turn in range(ROUNDS + 1):
        text, metadata = TextView().fit(own_words, good[own], learned), MetadataView().fit(rows[own], good[own], learned)
        calibration = [_logistic(v[:, None], good[held], towards=[1]) for v in (text.odds(held_words), metadata.odds(rows[held]))]
        model = QualityModel(text, metadata, calibration, np.zeros(4))
        if turn < ROUNDS:
            learned = exchange(model)
    model.together = _logistic(_joined(model.views(held_words, rows[held])), good[held], towards=[0.5, 0.5])
    return model


def _exchange(spark: SparkSession, documents: DataFrame, model: QualityModel) -> Learned:
    """Let both views label all ``documents`` that they are sure of, and sum up what the other can learn from it."""
    shared, size, width = spark.sparkContext.broadcast(model), 1 << WORD_BITS, len(model.metadata.weights)
    length = 3 + width + width * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_in, sums, metadata = np.zeros((2, size), np.int64), np.zeros(length, np.int64), shared.value.metadata
        for batch in slices(batches):
            words, rows = describe(batch)
            by_text, by_metadata = (1 / (1 + np.exp(-shared.value.views(words, rows)))).T
            for kind, sure in enumerate((by_metadata < 1 - SURE, by_metadata > SURE)):
                words_in[kind] += count_words([w for w, s in zip(words, sure) if s])
                sums[kind] += sure.sum()
            sure = (by_text < 1 - SURE) | (by_text > SURE)
            slope, curvature = _slope_and_curvature(metadata.features(rows[sure]), by_text[sure] > SURE, metadata.weights)
            sums[2] += sure.sum()
            sums[3:] += np.rint(np.concatenate([slope, curvature.ravel()]) * UNITS).astype(np.int64)
        yield from blocks_of(np.concatenate([words_in.ravel(), sums]))

    total = np.zeros((-(-(2 * size + length) // BLOCK), BLOCK), np.int64)
    for row in sum_blocks(documents.select(*DESCRIBED).mapInArrow(run, BLOCKS)).collect():
        total[row.block] = numbers_of(row.numbers)
    words_in, sums = np.split(total.ravel(), [2 * size])
    slope, curvature = np.split(sums[3:length] / UNITS, [width])
    return Learned(sums[:2], words_in.reshape(2, size), int(sums[2]), slope, curvature.reshape(width, width), model.metadata.weights)


def _sample(documents: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Words, metadata and the column ``good`` of a bounded number of documents, on the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = describe(batch)
            columns = [batch["doc_id"], batch["good"], pa.array([w.tobytes() for w in words], pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "good", "words", "row"])

    found = documents.select(F.col("doc_id").cast("long"), *DESCRIBED[1:], "good").mapInArrow(extract, "doc_id long, good int, words binary, row binary").collect()
    found.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, bytes(r.words)))
    rows = np.array([np.frombuffer(r.row) for r in found])
    return [np.frombuffer(r.words, np.uint32) for r in found], rows, np.array([r.good or 0 for r in found])


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from labels (doc_id, quality, toxic): good is of quality and not toxic.

    Where labels of a document differ, the worst counts; labels without a quality are left
    out. None if the labelled documents are all of one kind.
    """
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("good")
    )
    chosen = judged.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_LABELLED)
    words, rows, good = _sample(documents.select(*DESCRIBED).join(F.broadcast(chosen), "doc_id"))
    if len(np.unique(good)) < 2:
        return None
    others = documents.select(*DESCRIBED).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    return co_train(words, rows, good, lambda model: _exchange(spark, others, model))


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with the columns quality_score, the chance from 0 to 1 that it is good, and keep.

    keep is true from KEEP on. Every row is scored, whatever is null or repeated in it; a null
    text counts as empty. If the labels don't allow training, all scores are null and all
    documents are kept. Columns of the same names are replaced.
    """
    model = train(spark, documents, labels)
    plain = documents.drop("quality_score", "keep")
    if model is None:
        return plain.withColumns({"quality_score": F.lit(None).cast("double"), "keep": F.lit(True)})
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chance = shared.value.chance(*describe(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance), pa.array(chance >= KEEP)], [*batch.schema.names, "quality_score", "keep"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(score, f"{kinds}, quality_score double, keep boolean")
