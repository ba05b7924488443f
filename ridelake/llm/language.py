"""Language identification from character n-grams.

The model is a multinomial logistic regression over hashed TF-IDF weights of
character 1- to 3-grams. Training follows the regularised leader (FTRL) with
an elastic-net penalty, which leaves most weights at zero. A temperature
fitted on documents kept out of training turns scores into probabilities.

Document frequencies cover all training documents and are counted on the
cluster. The weights are fitted on a sample whose size is a parameter, drawn
in equal parts from all languages; only its feature counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import blocks, map_blocks
from ridelake.llm.words import kept, mix, text_blocks, text_bytes

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
LONGEST = 3
#: Documents that the weights are fitted on, at most about this many.
SAMPLE = 4000
#: What a text without any letter is.
UNKNOWN = "und"
ANY_LETTER = r"\p{L}"

_SEEDS = mix(np.arange(1, LONGEST + 1, dtype=np.uint64))


def _folded() -> np.ndarray:
    """The lower-case form of each letter up to U+FFFF, and a space for anything else."""
    lowered = (chr(c).lower() if chr(c).isalpha() else " " for c in range(0x10000))
    return np.array([ord(c[0]) for c in lowered], dtype=np.uint64)


def features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The feature number of the n-gram at each character, for n from 1 on, and where each text starts.

    An n-gram that would leave its text is cut there, as if spaces followed.
    """
    fold = kept("letters", _folded)
    data, offsets = text_bytes(texts)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    letters = np.where(points < 0x10000, fold[np.minimum(points, 0xFFFF)], points.astype(np.uint64))
    padded = np.append(letters, np.full(LONGEST, 32, dtype=np.uint64))
    code, out = letters.copy(), []
    for n in range(LONGEST):
        if n:
            following = padded[n : n + len(letters)].copy()
            for back in range(1, n + 1):  # the last characters of a text have no n-th neighbour
                at = starts[1:] - back
                following[at[at >= starts[:-1]]] = 32
            code = (code << np.uint64(20)) | following
        out.append((((code ^ _SEEDS[n]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return out, starts


@dataclass
class LanguageModel:
    """``weights[f, k]`` already hold feature f's IDF; ``languages[k]`` names column k."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language's number and its probability for each text."""
        grams, starts = features(texts)
        sums = np.zeros((len(starts) - 1, len(self.languages)))
        filled = starts[:-1] < starts[1:]
        if filled.any():
            for k in range(len(self.languages)):
                column = np.ascontiguousarray(self.weights[:, k], dtype=np.float64)
                total = sum(column[g] for g in grams)
                sums[filled, k] = np.add.reduceat(total, starts[:-1][filled])
        scores = sums / np.maximum(np.diff(starts) * LONGEST, 1)[:, None] + self.bias
        chances = softmax(scores / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _distinct(values: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """The distinct values, by writing each value's place to its slot: the last writer counts."""
    places = np.arange(len(values))
    slot[values] = places
    return values[slot[values] == places]


def document_frequencies(documents: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """How many documents there are, and in how many each feature occurs.

    The result has a fixed number of entries, whatever the input.
    """

    def count(batches):
        seen, slot, rows = np.zeros(FEATURES, dtype=np.int64), np.zeros(FEATURES, dtype=np.int64), 0
        for block in blocks(batches, text):
            grams, starts = features(block.column(text))
            rows += len(block)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                seen[_distinct(np.concatenate([g[a:b] for g in grams]), slot)] += 1
        if rows:
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows))], ["feature", "n"]
            )

    counted = documents.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    feature, n = counted["feature"].to_numpy(), counted["n"].to_numpy()
    frequencies = np.zeros(FEATURES)
    frequencies[feature[feature >= 0]] = n[feature >= 0]
    return int(n[feature < 0].sum()), frequencies


def _sample(labelled: DataFrame, size: int, text: str, language: str) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Feature counts of about ``size`` documents, as many from each language where there are enough."""
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for name, n in sorted(counts.items()):
        share = F.when(F.col(language) == name, size / len(counts) / n).otherwise(share)
    chosen = labelled.where(F.rand(11) < share).limit(2 * size)

    def count(block: pa.RecordBatch) -> dict:
        grams, starts = features(block.column(0))
        found, times = [], []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            used, n = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
            found.append(used.astype(np.int32))
            times.append((n / max((b - a) * LONGEST, 1)).astype(np.float32))
        return {"language": block.column(1), "features": found, "parts": times}

    schema = "language string, features array<int>, parts array<float>"
    table = map_blocks(chosen.select(text, language), text, count, schema).toArrow()
    columns = zip(table["language"].to_pylist(), table["features"], table["parts"], strict=True)
    rows = [(name, used.values.to_numpy(), parts.values.to_numpy()) for name, used, parts in columns]
    return sorted(rows, key=lambda row: (row[0], len(row[1]), int(row[1].sum())))


def _train(rows: list[tuple[str, np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray, passes: int, l1: float, l2: float) -> LanguageModel:
    """FTRL-proximal over the sample; every fifth document is kept for the temperature."""
    k, step, smooth = len(languages), 2.0, 1.0
    z, n = np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k))

    def example(row: tuple[str, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        """Made when needed, as all of them at once would take more memory than the sample."""
        name, found, share = row
        parts = np.append(share * idf[found] * 100, 1.0).astype(np.float32)  # the last feature is the bias
        return np.append(found, np.int32(FEATURES)), parts, languages.index(name)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((smooth + np.sqrt(n[at])) / step + l2)

    order = np.random.default_rng(5)
    kept_out = rows[::5] if len(rows) >= 50 else rows
    learned = [row for i, row in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    for _ in range(passes):
        for i in order.permutation(len(learned)):
            used, parts, label = example(learned[i])
            now = weights(used)
            error = softmax(parts @ now)
            error[label] -= 1
            gradient = parts[:, None] * error
            sigma = (np.sqrt(n[used] + gradient**2) - np.sqrt(n[used])) / step
            z[used] += gradient - sigma * now
            n[used] += gradient**2
    final = weights(slice(None))
    scores = np.array([parts @ final[used] for used, parts, _ in map(example, kept_out)]).reshape(-1, k)
    labels = np.array([languages.index(name) for name, *_ in kept_out], dtype=np.int64)
    grid = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, final[:-1] * idf[:, None] * 100, final[-1], float(grid[int(np.argmin(losses))]))


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample: int = SAMPLE,
    passes: int = 3,
    l1: float = 0.05,
    l2: float = 0.01,
) -> LanguageModel | None:
    """Fit a model on documents whose language is known; None if there are none.

    Rows with a NULL text or language are left out. ``sample`` bounds the
    documents whose feature counts are fitted on the driver.
    """
    labelled = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"))
    rows = _sample(labelled, sample, "text", "language")
    if not rows:
        return None
    documents, frequencies = document_frequencies(labelled)
    idf = np.log((documents + 1) / (frequencies + 1)) + 0.1
    return _train(rows, sorted({name for name, *_ in rows}), idf, passes, l1, l2)


def detect_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is NULL or has no letter, and any text if there is no model,
    is ``und`` with score 0. Only the text is looked at. All other columns
    stay; columns that already have one of the new names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    unknown = F.lit(model is None) | ~F.coalesce(F.col(text).rlike(ANY_LETTER), F.lit(False))
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    guess = _guess(model)(F.col(text))
    out = documents.withColumn("_guess", guess)
    return out.withColumns(
        {
            "lang_pred": F.when(unknown, UNKNOWN).otherwise(F.col("_guess.language")),
            "score": F.when(unknown, 0.0).otherwise(F.col("_guess.score")),
        }
    ).drop("_guess")


def _guess(model: LanguageModel) -> Callable[..., Column]:
    @F.arrow_udf("language string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        languages = pa.array(model.languages)
        found = [model.predict(texts.slice(a, n)) for a, n in text_blocks(texts)]
        which = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
        score = np.concatenate([x for _, x in found]) if found else np.zeros(0)
        return pa.StructArray.from_arrays([languages.take(pa.array(which)), pa.array(score)], ["language", "score"])

    return guess
