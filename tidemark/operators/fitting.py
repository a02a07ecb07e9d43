"""Fitting models to tables that no single task could hold.

``solve_systems`` solves many sparse linear systems at once by conjugate gradients: vectors
and matrices are tables, and each step is a join and two aggregates. ``fit_logistic`` fits a
logistic regression by Newton's method; each step sums over the rows, and only these sums,
whose number depends on the features alone, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence as Seq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import stored


def solve_systems(matrix: DataFrame, right: DataFrame, tolerance: float = 1e-6,
                  most_steps: int = 1000) -> DataFrame:
    """(system, node, x) that solves ``matrix`` x = ``right`` for each system.

    ``matrix`` (system, node, other, value) holds the entries of symmetric positive definite
    matrices, ``right`` (system, node, value) the right sides with every node. A system is done when
    no entry of its remainder exceeds ``tolerance``. Systems must not be NULL. Each step is
    written to the shared folder, so a lost executor costs one step at most.

    Rows and columns are scaled to a diagonal of ones, which keeps the steps few however much the
    diagonal varies. A number stands for each node of each system, as a step shuffles little else.
    """
    matrix = matrix.groupBy("system", "node", "other").agg(F.sum("value").alias("value"))
    scales = matrix.where("node = other").select("system", "node", F.sqrt("value").alias("scale"))
    nodes = stored(right.join(scales, ["system", "node"]).select("system", "node", "value", "scale").withColumn("at", F.monotonically_increasing_id()), "solver-nodes")
    rows = nodes.select("system", "node", "at", F.col("scale").alias("row_scale"))
    columns = nodes.select("system", F.col("node").alias("other"), F.col("at").alias("from"), F.col("scale").alias("column_scale"))
    parts = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stays where each step looks for it, so that only vectors are shuffled
    matrix = (matrix.where("node <> other").join(rows, ["system", "node"]).join(columns, ["system", "other"])
              .select("at", "from", (F.col("value") / F.col("row_scale") / F.col("column_scale")).alias("value"))
              .repartition(parts, "from").persist())
    start = (F.col("value") / F.col("scale")).cast("double")
    state = nodes.select("system", "at", "scale", F.lit(0.0).alias("x"), start.alias("rest"), start.alias("way"))

    def dot(a: str, b: str) -> Column:
        return F.sum(F.col(a) * F.col(b))

    for _ in range(most_steps):
        turned = matrix.join(state.select(F.col("at").alias("from"), "way"), "from").groupBy("at").agg(dot("value", "way").alias("turned"))
        both = stored(state.join(turned, "at", "left").withColumn("turned", F.col("way") + F.coalesce("turned", F.lit(0.0))), "solver-step")
        sums = stored(both.groupBy("system").agg(dot("rest", "rest").alias("rr"), dot("rest", "turned").alias("rt"), dot("turned", "turned").alias("tt"),
                                                 dot("way", "turned").alias("wt"), F.max(F.abs(F.col("rest") * F.col("scale"))).alias("worst")), "solver-sums")
        if sums.where(F.col("worst") > tolerance).isEmpty():
            matrix.unpersist()
            return both.join(nodes.select("at", "node"), "at").select("system", "node", (F.col("x") / F.col("scale")).alias("x"))
        # systems that are done stay as they are
        length = F.when(F.col("worst") > tolerance, F.try_divide("rr", "wt"))
        left = F.col("rr") - 2 * F.col("length") * F.col("rt") + F.col("length") ** 2 * F.col("tt")
        steps = sums.withColumn("length", F.coalesce(length, F.lit(0.0))) \
            .select("system", "length", F.coalesce(F.try_divide(F.greatest(left, F.lit(0.0)), F.col("rr")), F.lit(0.0)).alias("turn"))
        rest = F.col("rest") - F.col("length") * F.col("turned")
        state = both.join(steps, "system").select(
            "system", "at", "scale", (F.col("x") + F.col("length") * F.col("way")).alias("x"), rest.alias("rest"),
            (rest + F.col("turn") * F.col("way")).alias("way"))
    raise ArithmeticError(f"no solution within {most_steps} steps")


@dataclass(frozen=True)
class Logistic:
    """``probability = 1 / (1 + exp(-(intercept + sum(weights * features))))``"""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        z = sum((F.lit(w) * F.col(f) for f, w in self.weights.items()), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_logistic(rows: DataFrame, features: Seq[str], label: str, penalty: float = 1.0,
                 tolerance: float = 1e-8, most_steps: int = 100) -> Logistic | None:
    """The weights that minimise summed log loss plus ``penalty`` / 2 times their squares.

    ``label`` is a boolean; no feature may be NULL. The intercept bears no penalty. None if the
    rows lack either outcome, as no finite intercept is best then. ``rows`` is read once a
    step, so store it first if it is dear to compute.
    """
    counts = rows.agg(F.count_if(label), F.count_if(~F.col(label))).first()
    if not all(counts):
        return None
    n = len(features) + 1
    x = [F.lit(1.0), *(F.col(f).cast("double") for f in features)]
    ridge = np.diag([0.0] + [penalty] * (n - 1))
    at, best, step = np.zeros(n), math.inf, np.zeros(n)
    for _ in range(most_steps):
        z = sum((F.lit(float(w)) * c for w, c in zip(at, x)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        # log(1 + exp(v)) without overflow
        v = F.when(F.col(label), -z).otherwise(z)
        loss = F.greatest(v, F.lit(0.0)) + F.log1p(F.exp(-F.abs(v)))
        sums = rows.agg(F.sum(loss), *(F.sum((p - F.col(label).cast("int")) * c) for c in x),
                        *(F.sum(p * (1 - p) * x[i] * x[j]) for i in range(n) for j in range(i, n))).first()
        value = sums[0] + at @ ridge @ at / 2
        if value > best + 1e-9 * abs(best):  # the step was too long
            step = step / 2
            at = at - step
            continue
        best = value
        curve = np.zeros((n, n))
        curve[np.triu_indices(n)] = sums[1 + n:]
        curve = curve + np.triu(curve, 1).T + ridge
        step = -np.linalg.lstsq(curve, np.array(sums[1:1 + n]) + ridge @ at, rcond=None)[0]
        if np.abs(step).max() <= tolerance:
            break
        at = at + step
    return Logistic(float(at[0]), dict(zip(features, map(float, at[1:]))))
