"""Language identification by the nearest of several centroids per language.

A text is a unit vector of weighted counts of letter pairs and triples. The weights are inverse document frequencies
over all learned texts. Each language's vectors are clustered, so kinds of text that differ within a language have
centroids of their own. A text gets the language of the centroid with the highest cosine; texts much farther from
it than the ones it was learned from are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import text_blocks
from ledgerline.llm.text import unit_hash

#: Buckets that letter pairs and triples are hashed to; the length of a vector.
DIMENSIONS = 4096
#: Texts per language that its centroids are fitted on, on average, and the centroids it gets.
SAMPLE, CENTROIDS = 500, 4
#: Share of a language's sample that a centroid must hold; a few mislabelled texts get none.
LEAST_SHARE = 0.02
#: Share of a language's own sample that lies beyond its rejection distance.
REJECTED_SHARE = 0.01
#: Labels that can be told apart. All centroids then take 64 MB; there are fewer written languages with texts to learn from.
MOST_LANGUAGES = 1000

_ROUNDS = 10
_SHIFT = np.uint32(32 - (DIMENSIONS - 1).bit_length())
# Lower-cased letters as they are, and 0 for every other ASCII character.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint32)


def _counts(text: str) -> np.ndarray:
    """Damped counts of the letter pairs and triples of a whole text. A run of other characters counts as one."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    pairs = letters[:-1] * np.uint32(257) + letters[1:]
    triples = pairs[:-1] * np.uint32(257) + letters[2:]
    grams = np.concatenate((pairs, triples)) * np.uint32(2654435761) >> _SHIFT
    return np.log1p(np.bincount(grams, minlength=DIMENSIONS)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts have each bucket; the last entry is the number of texts."""
    total = np.zeros(DIMENSIONS + 1, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            total[:-1] += _counts(text.as_py()) > 0
            total[-1] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["bucket", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [_counts(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"])


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` unit vectors: spherical k-means, started from vectors drawn by their distance to each other."""
    draw = np.random.default_rng(0)
    centroids = vectors[draw.integers(len(vectors), size=1)]
    while len(centroids) < min(CENTROIDS, len(vectors)):
        distance = np.maximum(1 - (vectors @ centroids.T).max(axis=1), 1e-9).astype(np.float64)
        centroids = np.vstack((centroids, vectors[draw.choice(len(vectors), p=distance / distance.sum())]))
    for _ in range(_ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        centroids = _unit(centroids)
    held = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[held >= max(1, LEAST_SHARE * len(vectors))]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the buckets, and for each centroid its language, vector and least accepted cosine."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Learn from all rows that have a ``text`` and a ``lang``.

    Bucket weights come from all these rows. Centroids are fitted on a sample of ``SAMPLE`` texts per language, drawn
    by a hash of the text and each taken once, so a rerun gives the same model and copies do not fill the sample. Without such rows the model knows no language.
    """
    learned = documents.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    frequency = learned.mapInArrow(_document_frequency, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    frequency = np.array([n for _, n in sorted(frequency)] or [0] * (DIMENSIONS + 1))
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32)

    per_language = learned.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(per_language) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages to learn; is lang a language column?")
    shares = documents.sparkSession.createDataFrame([(r[0], SAMPLE / r[1]) for r in per_language], "lang string, share double")
    sample = learned.join(F.broadcast(shares), "lang").filter(unit_hash("text") < F.col("share")).select("text", "lang").distinct()

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v, dtype=np.float32) for v in sorted(rows["vector"])])
        vectors = _unit(vectors * weights)
        centroids = _clusters(vectors)
        least = np.quantile((vectors @ centroids.T).max(axis=1), REJECTED_SHARE)
        return pd.DataFrame({"lang": key[0], "vector": [c.tobytes() for c in centroids.astype(np.float32)], "least": float(least)})

    fitted = sample.mapInArrow(_vectors, "lang string, vector binary")
    rows = sorted(fitted.groupBy("lang").applyInPandas(fit, "lang string, vector binary, least double").collect())
    centroids = np.stack([np.frombuffer(r.vector, dtype=np.float32) for r in rows]) if rows else np.zeros((0, DIMENSIONS), np.float32)
    return LanguageModel(weights, [r.lang for r in rows], centroids, np.array([r.least for r in rows]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``documents``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. ``rejected`` marks texts beyond the distance that
    holds all but ``REJECTED_SHARE`` of the language's own texts: junk, mixtures and unknown languages. Null texts and
    texts without a letter, such as empty ones, are ``und`` with score 0 and rejected; so is every text if the model
    knows no language. Texts are read whole, repeated rows stay, and further columns are ignored.
    """
    weights, centroids, languages = model.weights, model.centroids.T, pa.array(model.languages, pa.string())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                texts = rows.column("text").fill_null("")
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (len(languages) > 0)
                nearest, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
                for place in np.flatnonzero(known):
                    cosines = _unit(_counts(texts[place].as_py()) * weights) @ centroids
                    nearest[place], score[place] = cosines.argmax(), min(max(float(cosines.max()), 0.0), 1.0)
                found = languages.take(pa.array(nearest, mask=~known)).fill_null("und")
                rejected = ~known | (score < model.least[nearest] if len(languages) else True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), found, pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {id_type}, lang_pred string, score double, rejected boolean"
    )
