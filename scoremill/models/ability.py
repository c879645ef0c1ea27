"""Jointly estimate learner ability and question difficulty (a Rasch model with a standard normal prior).

Raw accuracy overestimates the ability of learners given easy questions and the difficulty of questions attempted only
by weak learners. This model sets the probability of a correct answer to ``1 / (1 + exp(difficulty - ability))`` and
minimizes the log loss plus an L2 penalty of half the sum of squared estimates.

Each pass computes an independent Newton step for every learner and question. The next estimates combine recent steps to
minimize the combined gradient (Anderson acceleration), which requires collecting only a few inner products.

Answers are partitioned once into a square grid of tiles by learner and question, and the estimates and their step
history into blocks. Both stay in their partitions. A pass shuffles only each estimate to the tiles in its row or column
that need it, and two sums back, so a hot learner or question is spread across tasks and causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from scoremill.models import ability_tiles
from scoremill.models.ability_tiles import Block
from scoremill.operators.tallies import count_attempts
from scoremill.scratch import MaterializedSteps, materialize, temporary_steps

TOLERANCE = 0.045
MAX_PASSES = 500
REMEMBERED_PASSES = 16
# A cell aggregates one learner's answers to one question. Tiles shrink, down to a minimum size, to keep all cores busy.
CELLS_PER_TILE = 2_000_000
MIN_CELLS_PER_TILE = 50_000
# Checkpoint interval for blocks. Bounds their lineage and the recomputation after an executor is lost.
PASSES_PER_STORE = 10
BLOCK_SCHEMA = (
    "block int, entity_id array<bigint>, attempts array<bigint>, estimate array<double>"
)


@dataclass(frozen=True)
class _PassResult:
    """Estimates and metrics of a pass. ``blocks`` hold each recent step's target and starting gradient, newest first."""

    blocks: RDD
    objective: float
    steepest_slope: float
    slope_products: np.ndarray
    target_means: np.ndarray

    def mixed_move(self) -> Callable[[Block], Block]:
        """Return the Anderson update: the combination of recent steps with the smallest gradient, centered on zero.

        A uniform shift of all estimates changes no probability and affects only the prior, so the mean would converge
        very slowly without explicit centering.
        """
        scale = np.sqrt(np.diag(self.slope_products))
        correlations = self.slope_products / np.outer(scale, scale) + 1e-8 * np.eye(
            len(scale)
        )
        weights = np.linalg.solve(correlations, 1 / scale) / scale
        weights /= weights.sum()
        shift = -float(weights @ self.target_means)
        return partial(
            ability_tiles.moved,
            own_weight=0.0,
            target_weights=weights.tolist(),
            shift=shift,
        )


def _backtracking_step(share: float) -> Callable[[Block], Block]:
    """Return an update that scales the latest step by ``share``. A small enough step lowers the objective."""
    return partial(ability_tiles.moved, own_weight=1 - share, target_weights=[share])


def _persist_and_track(caches: ExitStack, rdd: RDD) -> RDD:
    caches.callback(rdd.unpersist)
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _build_tiles(steps: MaterializedSteps, cells: DataFrame) -> RDD:
    """Group cells into tiles, one per partition.

    Learners and questions are each hashed into as many blocks as there are tiles. Question block IDs are negative.
    """
    cells, metrics = steps.store_measured(cells, count=count("*"))
    parallelism = min(
        cells.sparkSession.sparkContext.defaultParallelism,
        metrics["count"] // MIN_CELLS_PER_TILE,
    )
    grid_size = math.ceil(
        math.sqrt(max(1, parallelism, metrics["count"] / CELLS_PER_TILE))
    )

    def block_id(key: str) -> Column:
        return pmod(xxhash64(key), lit(grid_size**2)).cast("int")

    bucketed = cells.withColumns(
        {
            "user_block": block_id("user_id"),
            "question_block": -1 - block_id("question_id"),
        }
    )
    bucketed = bucketed.withColumn(
        "tile",
        block_id("user_id") % grid_size * grid_size
        + block_id("question_id") % grid_size,
    )
    tiles = bucketed.groupBy("tile").applyInArrow(
        ability_tiles.packed, ability_tiles.TILE_SCHEMA
    )
    return (
        steps.store(tiles, bulky=True)
        .rdd.map(ability_tiles.unpacked)
        .partitionBy(grid_size**2)
    )


def _run_pass(tiles: RDD, blocks: RDD) -> RDD:
    """Build one pass. Only estimates and sums are shuffled, as tiles and blocks already use the cogroup partitioning."""
    n_partitions = tiles.getNumPartitions()
    estimates = blocks.flatMap(ability_tiles.estimates).partitionBy(n_partitions)
    sums = (
        tiles.cogroup(estimates, n_partitions)
        .flatMap(ability_tiles.sums)
        .partitionBy(n_partitions)
    )
    newton_step = partial(ability_tiles.stepped, kept=REMEMBERED_PASSES - 1)
    return blocks.cogroup(sums, n_partitions).mapPartitions(
        newton_step, preservesPartitioning=True
    )


def _evaluate(blocks: RDD, previous: _PassResult | None) -> _PassResult:
    """Execute a pass and collect the statistics needed to choose the next estimates."""
    block_stats = np.array(
        [row for _, row in sorted(blocks.mapValues(ability_tiles.measures).collect())]
    )
    if not len(block_stats):
        return _PassResult(blocks, 0.0, 0.0, np.empty((0, 0)), np.empty(0))
    n_entities, objective, target_sum, *products = block_stats[:, 1:].sum(axis=0)
    history_size = len(products) - 1
    gram_matrix = np.empty((history_size + 1, history_size + 1))
    gram_matrix[0, :] = gram_matrix[:, 0] = products
    target_means = [target_sum / n_entities]
    if previous:
        gram_matrix[1:, 1:] = previous.slope_products[:history_size, :history_size]
        target_means.extend(previous.target_means[:history_size])
    return _PassResult(
        blocks, objective, block_stats[:, 0].max(), gram_matrix, np.array(target_means)
    )


def fit_ability_and_difficulty(
    attempts: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one ``estimate`` per user and per question, each within ``tolerance`` of the exact solution.

    The bound is guaranteed: the Hessian is the identity plus a graph Laplacian, so no estimate's error exceeds the
    gradient's infinity norm, and the fit stops only when that norm is within the tolerance.
    """
    spark = attempts.sparkSession
    keys = ["user_id", "question_id"]
    cells = count_attempts(attempts.dropna(subset=[*keys, "is_correct"]), keys).drop(
        "graded"
    )
    with temporary_steps(spark) as steps, ExitStack() as caches:
        blocks = _fit(
            steps,
            caches,
            _persist_and_track(caches, _build_tiles(steps, cells)),
            tolerance,
        )
        fitted = spark.createDataFrame(
            blocks.map(ability_tiles.listed), BLOCK_SCHEMA, verifySchema=False
        )
        entity = when(col("block") >= 0, "user").otherwise("question").alias("entity")
        return materialize(
            fitted.select(
                entity, inline(arrays_zip("entity_id", "attempts", "estimate"))
            )
        )


def _fit(
    steps: MaterializedSteps, caches: ExitStack, tiles: RDD, tolerance: float
) -> RDD:
    n_partitions = tiles.getNumPartitions()
    initial_blocks = (
        tiles.flatMap(ability_tiles.members)
        .groupByKey(n_partitions)
        .mapValues(ability_tiles.new_block)
    )
    best = _evaluate(_persist_and_track(caches, _run_pass(tiles, initial_blocks)), None)

    n_backtracks = accepted_since_checkpoint = 0
    for _ in range(MAX_PASSES):
        if best.steepest_slope <= tolerance:
            return best.blocks
        if accepted_since_checkpoint == PASSES_PER_STORE:
            checkpointed = _persist_and_track(
                caches, steps.store_records(best.blocks).partitionBy(n_partitions)
            )
            best.blocks.unpersist()
            best = replace(best, blocks=checkpointed)
            accepted_since_checkpoint = 0
        update = (
            _backtracking_step(0.5**n_backtracks) if n_backtracks else best.mixed_move()
        )
        candidate = _evaluate(
            _persist_and_track(caches, _run_pass(tiles, best.blocks.mapValues(update))),
            best,
        )
        if candidate.objective <= best.objective * (1 + 1e-9):
            best.blocks.unpersist()
            best = candidate
            n_backtracks = 0
            accepted_since_checkpoint = accepted_since_checkpoint + 1
        else:
            candidate.blocks.unpersist()
            n_backtracks += 1
    raise ArithmeticError(
        f"estimates are only known to within {best.steepest_slope:.3f} after {MAX_PASSES} passes"
    )
