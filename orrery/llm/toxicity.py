"""Toxicity from a weighted lexicon, matched by one Aho-Corasick automaton per worker.

Texts are folded before matching, so that look-alike letters of other scripts
and digits in place of letters don't hide a word. Accents stay: they tell words
apart in many languages. Lexicon entries are word stems
with a weight, learned from labelled documents; words that share a stem but
stand in clean texts become exceptions. The matched weight, alone and relative
to the text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.quality import training_rows
from orrery.llm.tables import written

#: Labelled documents that the lexicon and the score are fitted to, at most.
TRAINING_ROWS = 12_000
#: Entries of the lexicon, and of its exceptions, at most.
LEXICON_SIZE = 4_000
#: Stems have between so many letters.
STEM_LETTERS = (4, 12)
#: An entry must be in at least this many toxic documents, and this many times (as a logarithm) likelier there.
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 3.0

#: Letters of other scripts, digits and signs that stand in for Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d", "ß": "ss", "æ": "ae", "œ": "oe",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Invisible characters that may split a word.
INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans(
    {c: " " for c in "\t\n\v\f\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…–—¿¡ "} | LOOK_ALIKES | {c: None for c in INVISIBLE}
)


def fold(text: str) -> str:
    """The text in lower case without disguises, its words set off by spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted stems, stems and phrases that cancel matches inside them, and the score's coefficients."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.lexicon.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase), None))
        found.make_automaton()
        return found


def matched_weight(folded: str, automaton: ahocorasick.Automaton) -> float:
    """The weights of all matches, a word counting with its heaviest stem, without those inside an exception."""
    if not len(automaton):
        return 0.0
    best: dict[int, float] = {}
    excepted = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    total, reached = 0.0, -1
    excepted.sort(reverse=True)
    for at in sorted(best):
        while excepted and excepted[-1][0] <= at:
            reached = max(reached, excepted.pop()[1])
        total += best[at] if at > reached else 0.0
    return total


def _measures(texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
    """For each text: the logarithm of its matched weight, and of that weight per hundred words."""
    rows = []
    for text in texts:
        folded = fold(text.as_py() or "")
        weight = matched_weight(folded, automaton)
        rows.append((np.log1p(weight), np.log1p(100 * weight / (1 + len(folded.split()))) if weight else 0.0))
    return np.array(rows, dtype=float).reshape(-1, 2)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Intercept and slopes by Newton's method, with a small penalty on the slopes."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def _stem_counts(rows: DataFrame) -> DataFrame:
    """``(stem, toxic, clean)``: the labelled documents of either kind with a word that starts so."""

    @F.arrow_udf("array<string>")
    def stems(texts: pa.Array) -> pa.Array:
        def of(text: str) -> list[str]:
            words = {w for w in fold(text).split() if w.isalpha() and len(w) >= STEM_LETTERS[0]}
            return list({w[:k] for w in words for k in range(STEM_LETTERS[0], min(len(w), STEM_LETTERS[1]) + 1)})

        return pa.array([of(t.as_py()) for t in texts], pa.list_(pa.string()))

    return (
        rows.select("label", F.explode(stems("text")).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )


def _without_longer(entries: list[tuple[str, float]]) -> dict[str, float]:
    """Leave out stems that a shorter one with nearly the same weight already covers."""
    kept: dict[str, float] = {}
    for stem, weight in sorted(entries, key=lambda e: (len(e[0]), e[0])):
        if all(kept.get(stem[:k], -np.inf) < weight - 1 for k in range(1, len(stem))):
            kept[stem] = weight
    return kept


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most: int = TRAINING_ROWS,
    exceptions: tuple[str, ...] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn lexicon and score from labelled documents (label 1: toxic), ``most`` of them at the most.

    ``exceptions`` adds phrases that are harmless although a stem occurs in
    them. The Spark driver gets the best stems and two numbers per document.
    Without labels of both kinds the lexicon is empty and all scores are equal.
    """
    rows = written(training_rows(docs, labels, label, most, id_column, text_column), "labelled-texts")
    totals = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, (totals[1] or 0) - (totals[0] or 0)
    if not toxic or not clean:
        return ToxicityModel({}, (), (-3.0 if clean or not toxic else 3.0, 0.0, 0.0))
    share_toxic, share_clean = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    counts = written(
        _stem_counts(rows).where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", F.log(share_toxic / share_clean)),
        "stems",
    )
    best = counts.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "stem").limit(LEXICON_SIZE)
    lexicon = _without_longer([(r["stem"], r["weight"]) for r in best.collect()])

    # Longer stems that are as common in clean texts although they start with an entry.
    starts = F.expr(f"transform(sequence({STEM_LETTERS[0]}, greatest(length(stem) - 1, {STEM_LETTERS[0]})), k -> left(stem, k))")
    harmless = counts.where("weight < 0.5").where(F.arrays_overlap(starts, F.lit(sorted(lexicon)) if lexicon else F.array(F.lit(""))))
    learned = [r["stem"] for r in harmless.orderBy("weight", "stem").limit(LEXICON_SIZE).collect()]
    phrases = (fold(e).strip() for e in exceptions)
    model = ToxicityModel(lexicon, tuple(sorted({*learned, *(p for p in phrases if p)})))

    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array(list(_measures(texts, model.automaton())), pa.list_(pa.float64()))

    found = rows.select("id", "label", measures("text").alias("x")).groupBy("id").agg(F.max("label").alias("y"), F.max("x").alias("x"))
    table = found.orderBy("id").toPandas()
    fitted = _fit_logistic(np.stack(table["x"].to_numpy()), table["y"].to_numpy(dtype=float))
    return ToxicityModel(model.lexicon, model.exceptions, fitted)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from 0 to 1. A null or empty text scores as one without matches."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        base, *slopes = model.coefficients
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(base + _measures(texts, automaton) @ np.array(slopes), -30, 30))))

    return score(text)


ship_by_value(__name__)
