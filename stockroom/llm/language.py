"""Language identification with string kernels.

Two texts are as alike as the sets of short letter sequences (one to three
letters, the blended spectrum) that occur in them.  A sample of labelled texts
serves as Nyström landmarks: the kernel between a text and every landmark gives
its features, on which one ridge regression per language is fitted against all
the others.  Scoring a block of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.characters import character_table, code_points
from stockroom.sources.tables import read_table

#: Letter sequences are told apart by a hash of so many bits.
GRAM_BITS = 16
LONGEST_GRAM = 3
DOCS_PER_BLOCK = 64
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def letter_grams(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Which hashed letter sequences occur in a text; None if it has no letter.

    Runs of anything but letters count as one blank, so word starts and ends
    are part of the sequences.
    """
    codes = code_points(text)
    codes = np.where(letters[codes], codes, 0).astype(np.uint64)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    if not codes.any():
        return None
    present = np.zeros(1 << GRAM_BITS, bool)
    hashed = np.zeros(len(codes), np.uint64)
    for size in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        tail = codes[size - 1 :]
        hashed = (hashed[: len(tail)] + tail + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        present[hashed >> np.uint64(64 - GRAM_BITS)] = True
    return present


def fit(
    docs: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 1e-3
) -> LanguageModel:
    """Fit the classifier on columns ``text`` and ``lang``.

    About ``per_language`` rows of each language are used, chosen by a hash of
    the text, so what reaches the driver is bounded: one bit set of 8 kB a row.
    Rows without a language or without a letter teach nothing.
    """
    labelled = docs.select("text", "lang").where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros((0, 0)))
    share = F.element_at(
        F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang")
    )
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)

    letters = character_table(str.isalpha)

    def packed(text: str) -> bytes | None:
        grams = letter_grams(text, letters)
        return None if grams is None else np.packbits(grams).tobytes()

    bits = F.udf(packed, T.BinaryType())(F.col("text"))
    rows = labelled.where(drawn).select("lang", bits.alias("bits")).where("bits is not null").collect()
    rows = sorted(rows, key=lambda row: (row["bits"], row["lang"]))
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros((0, 0)))
    bits = np.array([np.frombuffer(row["bits"], np.uint8) for row in rows])
    grams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits[:landmarks])))
    norms = np.sqrt(np.bitwise_count(bits).sum(axis=1, keepdims=True), dtype=np.float32)
    # Only sequences that occur in a landmark can count.
    present = np.array([np.unpackbits(row)[grams] for row in bits], np.float32) / norms
    marks = present[:landmarks]

    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = (present @ marks.T) @ whiten
    target = np.array([[row["lang"] == lang for lang in languages] for row in rows], float)
    gram = features.T @ features + ridge * len(rows) * np.eye(len(marks))
    weights = whiten @ np.linalg.solve(gram, features.T @ target)
    return LanguageModel(languages, grams, marks.T.astype(np.float32), weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has seen no language.  All rows and columns are
    kept; earlier columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text_col)
    schema = T.StructType([*kept.schema, *T._parse_datatype_string("lang_pred string, score double")])

    letters = character_table(str.isalpha)

    def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
        found = [None if text is None else letter_grams(text, letters) for text in texts]
        rows = [i for i, grams in enumerate(found) if grams is not None]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if rows and model.languages:
            present = np.array([found[i] for i in rows])
            kernel = present[:, model.grams].astype(np.float32) @ model.landmarks
            outputs = (kernel / np.sqrt(present.sum(axis=1, keepdims=True))) @ model.weights
            for i, output in zip(rows, outputs):
                best = int(output.argmax())
                names[i], scores[i] = model.languages[best], float(np.clip(output[best], 0, 1))
        return names, scores

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), DOCS_PER_BLOCK):
                block = batch.slice(first, DOCS_PER_BLOCK)
                names, scores = score(block.column(at).to_pylist())
                columns = [*block.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.record_batch(columns, schema.names)

    return kept.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of all documents, on which no classifier is fitted."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, fitted on labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
