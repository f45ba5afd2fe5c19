"""Quality scores for texts: ridge regression on random Fourier features of text statistics.

The cosines of random projections approximate a Gaussian kernel over the
statistics, so a linear model on them can follow curved borders. Fitting needs
only sums over the labelled rows (the normal equations), which every partition
adds up by itself; no row leaves its task. The sums are kept per fold, so the
penalty is chosen, and the scores are calibrated, on rows that a fit did not
see. Calibration is isotonic: the higher score is never the less likely one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.quality import FEATURES, text_statistics
from orrery.llm.tables import written

#: Random cosines, and the parts that the labelled rows are dealt into.
COSINES, FOLDS = 256, 4
#: Penalties on the weights to choose from.
PENALTIES = (0.01, 0.1, 1.0, 10.0)
#: Statistics further from their mean than so many deviations count as that far.
FARTHEST = 4.0
#: Scores are calibrated in steps of one part in so many.
STEPS = 1000


def statistics(text: Column) -> Column:
    """The statistics of a whole text as an array; a null text has those of an empty one."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)[1]), pa.list_(pa.float64()))

    return measured(text)


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(FEATURES))


@dataclass(frozen=True)
class Cosines:
    """Random features of a Gaussian kernel over standardised statistics, and a constant."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def new(cls, mean: np.ndarray, deviation: np.ndarray, seed: int) -> Cosines:
        rng = np.random.default_rng(seed)
        # The usual width: as many deviations as the root of the number of statistics.
        directions = rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), COSINES))
        return cls(mean, np.where(deviation > 0, deviation, 1.0), directions, rng.uniform(0, 2 * np.pi, COSINES))

    def of(self, x: np.ndarray) -> np.ndarray:
        near = np.clip((x - self.mean) / self.deviation, -FARTHEST, FARTHEST)
        return np.column_stack([np.sqrt(2 / COSINES) * np.cos(near @ self.directions + self.phases), np.ones(len(x))])


@dataclass(frozen=True)
class KernelModel:
    """Weights of the features, and the raw scores ``steps`` with their probabilities ``levels``."""

    cosines: Cosines | None
    weights: np.ndarray | None
    steps: np.ndarray
    levels: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.cosines is None:
            return np.full(len(x), self.levels[0])
        return np.interp(self.cosines.of(x) @ self.weights, self.steps, self.levels)


def _normal_equations(rows: DataFrame, cosines: Cosines) -> np.ndarray:
    """Per fold, the products of all features and the label with each other, summed over the rows.

    Each partition gives one matrix per fold. Those are summed on the cluster
    in as many groups as the square root of their number, and the rest here.
    """
    side = COSINES + 2
    shape = "fold int, sums array<double>"

    def batch_of(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))], ["fold", "sums"]
        )

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, labels = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            z = np.column_stack([cosines.of(_matrix(batch.column(2))), labels])
            for fold in np.unique(folds).tolist():
                own = z[folds == fold]
                sums[fold] = sums.get(fold, 0) + own.T @ own
        yield batch_of(sums)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[fold] = sums.get(fold, 0) + own.values.to_numpy()
        yield batch_of(sums)

    parts = written(rows.select("fold", F.col("label").cast("double"), "x").mapInArrow(products, shape), "normal-equations")
    groups = math.isqrt(max(parts.count(), 1))
    total = np.zeros((FOLDS, side, side))
    for fold, sums in parts.repartition(groups).mapInArrow(added, shape).collect():
        total[fold] += np.reshape(sums, (side, side))
    return total


def _solved(sums: np.ndarray, penalty: float) -> np.ndarray:
    ridge = penalty * np.eye(len(sums) - 1)
    ridge[-1, -1] = 1e-9
    return np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])


def _squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Of these weights over the rows behind the sums."""
    signed = np.append(weights, -1.0)
    return float(signed @ sums @ signed)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to the values in weighted squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, count in zip(values.tolist(), counts.tolist()):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, c, n = pools.pop()
            u, b, m = pools.pop()
            pools.append([(u * b + v * c) / (b + c), b + c, m + n])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_kernel(texts: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", seed: int = 0) -> KernelModel:
    """Fit to all labelled texts; ``texts`` has ids and their ``statistics`` in ``x``.

    Labels other than 0 and 1 and those without an id are left out; an id with
    both counts as 1. With one kind of label, all texts score the share of ones;
    without any, 0.5. What reaches the Spark driver does not grow with the input.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("id"))
    known = known.agg(F.max(label).cast("int").alias("label"))
    rows = texts.select(F.col(id_column).alias("id"), "x").join(known, "id")
    rows = written(rows.select(F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"), "label", "x"), "labelled-statistics")
    places = range(len(FEATURES))
    moments = rows.agg(F.avg("label"), *(f(F.get("x", k)) for f in (F.avg, F.stddev_pop) for k in places)).first()
    if moments[0] in (None, 0.0, 1.0):
        share = 0.5 if moments[0] is None else moments[0]
        return KernelModel(None, None, np.zeros(1), np.array([share]))
    cosines = Cosines.new(np.array(moments[1 : len(places) + 1]), np.array(moments[len(places) + 1 :]), seed)
    sums = _normal_equations(rows, cosines)
    whole = sums.sum(axis=0)

    def held_out_error(penalty: float) -> float:
        return sum(_squared_error(own, _solved(whole - own, penalty)) for own in sums)

    penalty = min(PENALTIES, key=held_out_error)
    by_fold = np.stack([_solved(whole - own, penalty) for own in sums])

    @F.arrow_udf("int")
    def step(folds: pa.Array, x: pa.Array) -> pa.Array:
        raw = (cosines.of(_matrix(x)) * by_fold[folds.to_numpy()]).sum(axis=1)
        return pa.array(np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int32))

    found = rows.groupBy(step("fold", "x").alias("step")).agg(F.count("*").alias("n"), F.avg("label").alias("share")).orderBy("step").toPandas()
    levels = isotonic(found["share"].to_numpy(), found["n"].to_numpy())
    return KernelModel(cosines, _solved(whole, penalty), found["step"].to_numpy() / STEPS, levels)


def kernel_score(x: Column, model: KernelModel) -> Column:
    """The probability of label 1 from a text's ``statistics``, from 0 to 1."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(rows)))

    return score(x)


ship_by_value(__name__)
