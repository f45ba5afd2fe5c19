"""Quality rules for texts: fixed limits first, then boosted trees over statistics of the text.

The statistics come from whole texts, a batch at a time. The trees are fitted
to labelled documents. Where more of something can only speak against a text
(symbols, repeated lines, repeated phrases), the score may only fall with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.boosted_trees import Trees, fit_trees
from orrery.llm.shingles import mix64, range_hashes, utf8_slices, window_hashes, word_bounds

#: Texts with fewer words fail.
MIN_WORDS = 50
#: Texts fail if more than this percentage of their words stand in repeated phrases.
MAX_REPEATED_PERCENT = 50
#: Labelled documents that the trees are fitted to, at most.
TRAINING_ROWS = 20_000
#: Share of the labelled good documents that the trees' limit must let pass.
GOOD_KEPT = 0.998

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether the score may only fall (-1) as it grows.
FEATURES = {
    "log_words": 0,
    "mean_word": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "digits": 0,
    "exclamations": -1,
    "bars": -1,
    "other_marks": 0,
    "words_per_line": 0,
    "distinct_words": 0,
}

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("\"'()+-/:;=?@[\\]^_`{}~")


def _seen_before(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one comes before it in its group, and whether the group has more than one."""
    key = mix64(hashes + mix64(group.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    earlier, several = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    earlier[order] = same[:-1]
    several[order] = same[:-1] | same[1:]
    return earlier, several


def _slice_statistics(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(bounds) - 1

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    starts, ends, text_of = word_bounds(data, bounds)
    words = range_hashes(data, starts, ends, fold_case=False)
    n_words = np.bincount(text_of, minlength=n)
    in_word = ~_SPACE[data]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    line_of = np.sort(np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, side="right") - 1]), kind="stable")
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[line_ends] > filled[line_starts]
    line_starts, line_ends, line_of = line_starts[filled], line_ends[filled], line_of[filled]
    repeated_line, _ = _seen_before(line_of, range_hashes(data, line_starts, line_ends, fold_case=False))

    windows = window_hashes(words, 3)
    inside = text_of[: len(windows)] == text_of[len(text_of) - len(windows) :]
    _, several = _seen_before(text_of[: len(windows)][inside], windows[inside])
    covered = np.zeros(len(words) + 3, dtype=bool)
    at = np.flatnonzero(inside)[several]
    for k in range(3):
        covered[at + k] = True
    repeated_word, _ = _seen_before(text_of, words)

    def per_text(groups: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(groups[mask], minlength=n)

    word_chars = count(in_word & ((data & 0xC0) != 0x80))
    symbols = count(_SYMBOLS[data])
    duplicate_lines = per_text(line_of, repeated_line)
    repeat_words = per_text(text_of, covered[: len(words)])
    some, lines = np.maximum(n_words, 1), np.maximum(np.bincount(line_of, minlength=n), 1)
    features = [
        np.log1p(n_words),
        word_chars / some,
        symbols / some,
        duplicate_lines / lines,
        repeat_words / some,
        count(_CAPITALS[data]) / np.maximum(count(_LETTERS[data]), 1),
        count(_DIGITS[data]) / some,
        count(data == ord("!")) / some,
        count(data == ord("|")) / some,
        count(_MARKS[data]) / some,
        n_words / lines,
        1 - per_text(text_of, repeated_word) / some,
    ]
    return np.stack([n_words, word_chars, symbols, duplicate_lines, repeat_words], axis=1), np.stack(features, axis=1)


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and ``FEATURES`` of each text, a row each. A null text counts as an empty one."""
    parts = [_slice_statistics(*s) for s in utf8_slices(texts)]
    if not parts:
        return np.zeros((0, len(COUNTS)), np.int64), np.zeros((0, len(FEATURES)))
    return np.concatenate([c for c, _ in parts]), np.concatenate([f for _, f in parts])


@dataclass(frozen=True)
class QualityModel:
    """Trees and the least score they keep; without trees, the fixed limits decide alone."""

    trees: Trees | None
    limit: float = 0.0


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, text, label)`` of at most ``most`` labelled ids, picked by hash; contradicting labels count as the larger."""
    picked = (
        labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "id")


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Fit the trees to labelled documents (label 1: good).

    Of the labelled ids, ``most`` are used at the most; their statistics are all
    that reaches the Spark driver. A quarter of them is held back to set the
    limit so that ``GOOD_KEPT`` of the good ones pass. Without labels of both
    kinds there are no trees.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)[1]), pa.list_(pa.float64()))

    rows = training_rows(docs, labels, label, most, id_column, text_column)
    table = rows.select("id", "label", features("text").alias("x")).groupBy("id").agg(F.max("label").alias("label"), F.max("x").alias("x"))
    found = table.orderBy("id").toPandas()
    y = found["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return QualityModel(None)
    x = np.stack(found["x"].to_numpy())
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[~held])) < 2:
        held[:] = False
    trees = fit_trees(x[~held], y[~held], list(FEATURES.values()))
    good = np.sort(trees.score(x[held & (y == 1)] if (held & (y == 1)).any() else x[y == 1]))
    return QualityModel(trees, float(min(0.5, good[int((1 - GOOD_KEPT) * len(good))])))


def judge_quality(text: Column, model: QualityModel) -> Column:
    """A struct of the ``COUNTS``, ``base_failed``, the trees' ``score`` and ``kept`` for each text.

    A null text has no words, so it fails like every short one.
    """
    fields = ", ".join(f"{c}: bigint" for c in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, score: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        counts, features = text_statistics(texts)
        words, repeated = counts[:, 0], counts[:, 4]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
        score = model.trees.score(features) if model.trees else np.ones(len(words))
        columns = [*counts.T.astype(np.int64), failed, score, ~failed & (score >= model.limit)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "score", "kept"])

    return judge(text)


ship_by_value(__name__)
