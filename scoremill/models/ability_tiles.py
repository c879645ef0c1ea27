"""Executor-side functions for the ability fit, operating on one tile of answers or one block of learners or questions.

A routing table, built once, fixes the entities and their order per tile and block, so later messages need no IDs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Learners and questions are updated simultaneously, so Newton steps are damped and clipped.
STEP_DAMPING = 0.8
MAX_NEWTON_STEP = 2.0
# A tile's entities are sorted by block and ID; each cell stores the indices of its user and question in that list.
TILE_TYPES = {
    "blocks": "<i4",
    "ids": "<i8",
    "users": "<i4",
    "questions": "<i4",
    "attempts": "<i8",
    "correct": "<i8",
}
TILE_SCHEMA = "tile int, " + ", ".join(f"{name} binary" for name in TILE_TYPES)

Tile = dict[str, np.ndarray]
Block = dict[str, Any]
# (receiver ID, (sender ID, payload))
Message = tuple[int, tuple[int, Any]]


def packed(cells: pa.Table) -> pa.Table:
    """Serialize the cells of one tile into a single ``TILE_SCHEMA`` row."""
    blocks = np.concatenate(
        [cells[name].to_numpy() for name in ("user_block", "question_block")]
    )
    ids = np.concatenate(
        [cells[name].to_numpy() for name in ("user_id", "question_id")]
    )
    order = np.lexsort((ids, blocks))
    blocks, ids = blocks[order], ids[order]
    is_first = np.r_[True, (blocks[1:] != blocks[:-1]) | (ids[1:] != ids[:-1])]
    indices = np.empty(len(order), np.int32)
    indices[order] = np.cumsum(is_first) - 1
    arrays = (
        blocks[is_first],
        ids[is_first],
        *np.split(indices, 2),
        cells["attempts"].to_numpy(),
        cells["correct"].to_numpy(),
    )
    row = {
        name: [array.astype(TILE_TYPES[name]).tobytes()]
        for name, array in zip(TILE_TYPES, arrays, strict=True)
    }
    return pa.table({"tile": cells["tile"][:1], **row})


def unpacked(row: Any) -> tuple[int, Tile]:
    """Deserialize a row produced by :func:`packed` into a ``(tile_id, tile)`` pair."""
    return row["tile"], {
        name: np.frombuffer(row[name], dtype) for name, dtype in TILE_TYPES.items()
    }


def _sum_per_entity(tile: Tile, values: np.ndarray) -> np.ndarray:
    return sum(
        np.bincount(tile[side], values, len(tile["ids"]))
        for side in ("users", "questions")
    )


def _split_by_block(
    tile: Tile, *values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    block_ids, offsets = np.unique(tile["blocks"], return_index=True)
    return zip(
        block_ids.tolist(), np.split(np.stack(values), offsets[1:], axis=1), strict=True
    )


def members(numbered: tuple[int, Tile]) -> list[Message]:
    """Build one message per block with the IDs and attempt counts of its entities in this tile."""
    tile_id, tile = numbered
    attempts = _sum_per_entity(tile, tile["attempts"]).astype(np.int64)
    return [
        (block_id, (tile_id, payload))
        for block_id, payload in _split_by_block(tile, tile["ids"], attempts)
    ]


def new_block(received: Iterable[tuple[int, np.ndarray]]) -> Block:
    """Build a block with zero estimates from :func:`members` messages. ``routes`` maps tiles to entity indices."""
    payloads = dict(received)
    all_ids, attempts = np.concatenate(list(payloads.values()), axis=1)
    ids, indices = np.unique(all_ids, return_inverse=True)
    return {
        "ids": ids,
        "attempts": np.bincount(indices, attempts).astype(np.int64),
        "routes": {
            tile_id: np.searchsorted(ids, payloads[tile_id][0]).astype(np.int32)
            for tile_id in sorted(payloads)
        },
        "estimate": np.zeros(len(ids)),
        "targets": [],
        "slopes": [],
    }


def moved(
    block: Block, own_weight: float, target_weights: list[float], shift: float = 0.0
) -> Block:
    """Return the block with a weighted sum of its estimates and recent Newton targets, plus ``shift``, as estimates."""
    weighted_targets = sum(
        weight * target
        for weight, target in zip(target_weights, block["targets"], strict=False)
    )
    return block | {
        "estimate": own_weight * block["estimate"] + weighted_targets + shift
    }


def estimates(numbered: tuple[int, Block]) -> list[Message]:
    """Build one message per tile with the current estimates of its entities in this block."""
    block_id, block = numbered
    return [
        (tile_id, (block_id, block["estimate"][indices]))
        for tile_id, indices in block["routes"].items()
    ]


def sums(grouped: tuple[int, tuple[Iterable[Tile], Iterable]]) -> Iterator[Message]:
    """Yield each entity's residual (expected minus actual correct answers) and loss curvature, grouped by block.

    The tile's loss is sent to only one block, so it is counted once.
    """
    tile_id, ((tile,), received) = grouped
    estimate = np.concatenate([payload for _, payload in sorted(received)])
    logit = estimate[tile["users"]] - estimate[tile["questions"]]
    attempts = tile["attempts"]
    correct = tile["correct"]
    probability = (1 + np.tanh(logit / 2)) / 2
    loss = float(np.sum(attempts * np.logaddexp(0, logit) - correct * logit))
    residual = _sum_per_entity(tile, attempts * probability - correct)
    curvature = _sum_per_entity(tile, attempts * probability * (1 - probability))
    for index, (block_id, partial_sums) in enumerate(
        _split_by_block(tile, residual, curvature)
    ):
        yield block_id, (tile_id, (partial_sums, 0.0 if index else loss))


def stepped(
    grouped: Iterable[tuple[int, tuple[Iterable[Block], Iterable]]], kept: int
) -> Iterator[tuple[int, Block]]:
    """Compute each block's next Newton step from :func:`sums` and prepend it to the ``kept`` most recent steps."""
    for block_id, ((block,), received) in grouped:
        payloads, estimate = dict(received), block["estimate"]
        totals = np.zeros((2, len(estimate)))
        for tile_id, indices in block["routes"].items():
            totals[:, indices] += payloads[tile_id][0]
        residual, curvature = totals[0], totals[1] + 1
        gradient = (residual if block_id >= 0 else -residual) + estimate
        step = STEP_DAMPING * np.clip(
            gradient / curvature, -MAX_NEWTON_STEP, MAX_NEWTON_STEP
        )
        yield block_id, block | {
            "targets": [estimate - step, *block["targets"][:kept]],
            "slopes": [gradient / np.sqrt(curvature), *block["slopes"][:kept]],
            "objective": sum(payloads[tile_id][1] for tile_id in block["routes"])
            + np.sum(estimate**2) / 2,
            "steepest": np.abs(gradient).max(),
        }


def measures(block: Block) -> list[float]:
    """Return the maximum absolute gradient, followed by metrics that can be summed across blocks.

    These are the entity count, the objective, the sum of the latest targets and the scaled gradient dot products.
    """
    dot_products = [
        np.sum(block["slopes"][0] * gradient) for gradient in block["slopes"]
    ]
    return [
        block["steepest"],
        len(block["ids"]),
        block["objective"],
        block["targets"][0].sum(),
        *dot_products,
    ]


def listed(numbered: tuple[int, Block]) -> tuple:
    """Return the block ID followed by its entity IDs, attempt counts and estimates as lists."""
    block_id, block = numbered
    return block_id, *(block[name].tolist() for name in ("ids", "attempts", "estimate"))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
