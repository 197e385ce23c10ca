"""Language identification: first the family, then the language within it.

A text is described by the counts of its byte pairs and triples, hashed into a
fixed number of cells. Linear support vector machines, one for each pair of
classes, vote first for a language family and then, among that family's
languages only, for the language, so that close relatives are told apart by
machines that saw nothing else.

The machines are trained on at most ``SAMPLE_ROWS`` labelled documents, spread
evenly over the languages; prediction reads every whole text and shuffles none.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.words import slices

#: Most labelled documents used for training, and most of one language.
SAMPLE_ROWS, SAMPLE_PER_LANGUAGE = 4000, 300
CELLS = 1 << 12

#: Related languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_DIGIT_OR_SIGN = np.zeros(256, bool)
_DIGIT_OR_SIGN[[*range(33, 65), *range(91, 97), *range(123, 128)]] = True


def features(column: pa.Array) -> np.ndarray:
    """Root-scaled counts of byte pairs and triples of each text, as rows of length one (zero for a text without any)."""
    out = [np.zeros((0, CELLS), np.float32)]
    for at, to, raw, bounds in slices(column):
        codes = np.where(_DIGIT_OR_SIGN[raw], np.uint32(32), _LOWER[raw])
        row = np.repeat(np.arange(to - at) * CELLS, np.diff(bounds))
        counts = np.zeros((to - at) * CELLS, np.int64)
        for n in (2, 3):
            if len(codes) >= n:
                gram = codes[: len(codes) - n + 1].copy()
                for k in range(1, n):
                    gram = (gram << np.uint32(8)) | codes[k: len(codes) - n + 1 + k]
                cell = (gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(20)
                inside = row[: len(gram)] == row[n - 1:]
                counts += np.bincount((row[: len(gram)] + cell)[inside], minlength=len(counts))
        x = np.sqrt(counts.reshape(to - at, CELLS).astype(np.float32))
        out.append(x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9))
    return np.concatenate(out)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    out = np.zeros(len(column), bool)
    for at, to, raw, bounds in slices(column):
        letter = np.concatenate(([0], np.cumsum((raw | 32) - np.uint8(97) < 26)))
        out[at:to] = letter[bounds[1:]] > letter[bounds[:-1]]
        for i in np.flatnonzero(~out[at:to]):
            part = raw[bounds[i]: bounds[i + 1]]
            if (part > 127).any():
                out[at + i] = any(map(str.isalpha, part.tobytes().decode("utf-8", "ignore")))
    return out


def fit_machine(x: np.ndarray, positive: np.ndarray, regularised: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated gradient descent; classes weigh the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        slope = np.append(-2 * (gap @ x), -2 * gap.sum()).astype(np.float32)
        slope[:-1] += regularised * ahead[:-1]
        new = ahead - 0.25 * slope
        ahead, w = new + (k / (k + 3)) * (new - w), new
    return w[:-1], float(w[-1])


class Model:
    """Machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        self.languages = sorted(set(labels))
        labels = np.array(labels, object)
        family = np.array([_FAMILY.get(c, c) for c in labels], object)
        members = {f: sorted(set(labels[family == f])) for f in sorted(set(family))}
        self.between = self._pairs(x, family, list(members))
        self.within = {f: self._pairs(x, labels, codes) for f, codes in members.items()}

    @staticmethod
    def _pairs(x, labels, classes):
        machines = []
        for a, b in itertools.combinations(range(len(classes)), 2):
            rows = (labels == classes[a]) | (labels == classes[b])
            machines.append((a, b, *fit_machine(x[rows], labels[rows] == classes[a])))
        return classes, machines

    @staticmethod
    def _vote(x, group) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each row and the least probability by which it beat another one."""
        classes, machines = group
        p = np.ones((len(classes), len(classes), len(x)), np.float32)
        for a, b, w, bias in machines:
            p[a, b] = 1 / (1 + np.exp(-np.clip(4 * (x @ w + bias), -30, 30)))
            p[b, a] = 1 - p[a, b]
        won = (p > 0.5).sum(1) + p.sum(1) / (len(classes) + 1)
        best = won.argmax(0)
        return np.array(classes, object)[best], p.min(1)[best, np.arange(len(x))]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self._vote(x, self.between)
        language = np.empty(len(x), object)
        for f in set(family):
            rows = np.flatnonzero(family == f)
            language[rows], inner = self._vote(x[rows], self.within[f])
            score[rows] = np.minimum(score[rows], inner)
        return language, score


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id") -> Model | None:
    """A model from a bounded, reproducible sample of rows with a label; None when no row has one."""
    rows = labelled.select(id_col, text_col, label_col).where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = rows.select(id_col, label_col).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE_PER_LANGUAGE)
    chosen = chosen.orderBy("_rank", label_col).limit(SAMPLE_ROWS).select(F.col(id_col).alias("_id"))
    sample = rows.join(F.broadcast(chosen.distinct()), F.col(id_col) == F.col("_id"), "left_semi").select(text_col, label_col)

    def described(batches):
        for b in batches:
            cells = features(b.column(0)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([r.tobytes() for r in cells], pa.binary())], names=["label", "cells"])

    got = sample.mapInArrow(described, "label string, cells binary").orderBy("label", "cells").toArrow()
    if not len(got):
        return None
    x = np.frombuffer(b"".join(got["cells"].to_pylist()), np.float16).reshape(len(got), CELLS).astype(np.float32)
    return Model(x, got["label"].to_pylist())


def _predictions(column: pa.Array, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    known = has_letter(column) if model else np.zeros(len(column), bool)
    language, score = np.full(len(column), "und", object), np.zeros(len(column))
    for at in range(0, len(column), 1000):
        rows = at + np.flatnonzero(known[at: at + 1000])
        if len(rows):
            language[rows], score[rows] = model.predict(features(column.take(pa.array(rows))))
    return language, score


def with_language(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    A null text or one without any letter is ``und`` with score 0, as is every text when nothing could be learned.
    Columns of ``docs`` that have one of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)
    fields = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        for b in batches:
            language, score = _predictions(b.column(at), shared.value)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                             names=[*b.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, fields)


def is_held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
