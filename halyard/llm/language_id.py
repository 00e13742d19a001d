"""Hierarchical language identification.

A text's family is predicted first; linear support vector machines, one for
each pair of languages, then tell the closely related languages of that family
apart.  Families are told apart in the same way.  The features are hashed
three-byte sequences of the folded text.

The model is fitted on a bounded sample: up to about ``per_language`` distinct
labelled texts of each language, drawn by a hash, so its cost grows neither with
the corpus nor with the copies in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import hashing

FEATURES = 2048
UNDETERMINED = "und"
PER_LANGUAGE = 600
#: Families of common languages; a language that is not listed forms its own family.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}

#: Upper-case ASCII letters fold to lower case, other ASCII characters to a space; bytes of other scripts stay.
FOLD = np.array([b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else 32
                 for b in range(256)], np.uint8)


def features(column: pa.Array) -> np.ndarray:
    """A row of unit length per text: damped counts of hashed three-byte sequences (all zero without any)."""
    data, offsets = hashing.string_bytes(column)
    folded = FOLD[data].astype(np.uint32)
    starts, text = hashing.window_starts(offsets, 3)
    code = (folded[starts] << 16) | (folded[starts + 1] << 8) | folded[starts + 2]
    filled = code != 0x202020
    slot = ((code[filled] * np.uint32(2654435761)) >> np.uint32(16)) % FEATURES
    counts = np.bincount(text[filled] * FEATURES + slot, minlength=len(column) * FEATURES)
    rows = np.sqrt(counts.reshape(-1, FEATURES)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script (null: no)."""
    data, offsets = hashing.string_bytes(column)
    ascii_letter = np.r_[0, np.cumsum((FOLD[data] != 32) & (data < 128))]
    found = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 10.0, epochs: int = 12) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine, by dual coordinate descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    signs = np.where(positive, 1.0, -1.0)
    curvature = (rows**2).sum(axis=1) + 0.5 / penalty
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    shuffle = np.random.default_rng(5)
    for _ in range(epochs):
        for i in shuffle.permutation(len(rows)):
            slope = signs[i] * (rows[i] @ weights) - 1 + duals[i] * 0.5 / penalty
            dual = max(duals[i] - slope / curvature[i], 0.0)
            weights += (dual - duals[i]) * signs[i] * rows[i]
            duals[i] = dual
    return weights.astype(np.float32)


@dataclass
class OneVersusOne:
    """A machine for each pair of classes; the class that wins most comparisons is predicted."""

    classes: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = sorted(set(labels))
        machines = [fit_machine(rows[pick], labels[pick] == a) for a, b in combinations(classes, 2)
                    for pick in [np.isin(labels, [a, b])]]
        return cls(classes, np.array(machines, np.float32).reshape(-1, rows.shape[1] + 1))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class numbers, and how surely each beat its closest rival (0 to 1)."""
        if len(self.classes) == 1:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.machines[:, :-1].T + self.machines[:, -1]
        wins = np.zeros((len(rows), len(self.classes)))
        closest = np.full(wins.shape, np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for side, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, side] += (margin > 0) + 1e-3 * np.tanh(margin)
                closest[:, side] = np.minimum(closest[:, side], margin)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * closest[np.arange(len(rows)), best]))


@dataclass
class LanguageModel:
    families: OneVersusOne
    languages: list[OneVersusOne]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, families: dict[str, str] = FAMILIES) -> LanguageModel:
        family = np.array([families.get(x, x) for x in labels], object)
        top = OneVersusOne.fit(rows, family)
        return cls(top, [OneVersusOne.fit(rows[family == f], labels[family == f]) for f in top.classes])

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(rows)
        names = np.full(len(rows), UNDETERMINED, object)
        for k, machines in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            if own.size:
                language, sure = machines.predict(rows[own])
                names[own] = np.array(machines.classes, object)[language]
                score[own] *= sure
        return names, score


def draw_labelled(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame | None:
    """``lang, text``: about ``per_language`` distinct labelled texts of each language; None where there are none."""
    labelled = (docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
                .select("lang", "text", F.xxhash64("text", F.lit("sample")).alias("key")))
    counts = {row["lang"]: row["count"] for row in labelled.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = labelled.filter(F.pmod("key", F.lit(1_000_003)) <= share[F.col("lang")] * 1_000_003)
    return drawn.dropDuplicates(["lang", "key"]).select("lang", "text")


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on labelled texts (``text``, ``lang``); None where there are none.

    About ``per_language`` distinct texts of each language are used, however many there are.
    """
    drawn = draw_labelled(docs, per_language)
    if drawn is None:
        return None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text", rows=256):
            rows = features(piece.column(1))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([x.tobytes() for x in rows], pa.binary())],
                                             names=["lang", "features"])

    sample = drawn.mapInArrow(describe, "lang string, features binary").toArrow()
    if not sample.num_rows:
        return None
    rows = np.frombuffer(b"".join(sample.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    labels = np.array(sample.column("lang").to_pylist(), object)
    order = np.lexsort((rows[:, :64].sum(axis=1), labels.astype(str)))
    return LanguageModel.fit(rows[order], labels[order])


def predict(docs: DataFrame, model: LanguageModel | None, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns of each row plus ``lang_pred`` and ``score``, from the whole text alone.

    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text where no labelled text was there to learn from.
    """
    chosen = docs.select(F.struct(*keep).alias("kept"), "text")
    kept_type = chosen.schema["kept"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text", rows=256):
            texts = piece.column(1)
            names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = has_letter(texts)
            if model is not None and known.any():
                guessed, sure = model.predict(features(texts))
                names[known], score[known] = guessed[known], sure[known]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             names=["kept", "lang_pred", "score"])

    return (chosen.mapInArrow(run, f"kept {kept_type}, lang_pred string, score double")
            .select("kept.*", "lang_pred", "score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every stored document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs, model, ["doc_id", held_out(F.col("doc_id")).alias("held_out")])
