"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. All lanes advance in lockstep and share one stream of
32-bit words. Their final states act as a checkpoint, so each block can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRECISION = np.uint64(20)
TOTAL_FREQUENCY = 1 << int(PRECISION)
MAX_LANES = 2048
# Each lane adds eight bytes of overhead, so short blocks use fewer lanes.
MIN_LANE_SYMBOLS = 256
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(2**31)
# A state at or above frequency * this factor would overflow 63 bits in the next step.
_RENORM_THRESHOLD_FACTOR = (_STATE_LOWER_BOUND >> PRECISION) << _WORD_BITS


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies normalized to ``TOTAL_FREQUENCY`` slots. Symbols with zero frequency cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot per observed symbol and allocate the rest using the largest remainder method."""
        is_present = counts > 0
        free_slots = TOTAL_FREQUENCY - np.count_nonzero(is_present)
        if free_slots < 0:
            raise ValueError(f"more than {TOTAL_FREQUENCY} distinct symbols")
        if not is_present.any():
            return cls(np.zeros(0, np.uint64))
        remainder, slot_counts = np.modf(counts * (free_slots / counts.sum()))
        slot_counts[
            np.argsort(-remainder, kind="stable")[: free_slots - int(slot_counts.sum())]
        ] += 1
        return cls(slot_counts.astype(np.uint64) + is_present)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states and the encoded stream. Encoding runs backwards so decoding can run forwards."""
        n_lanes = min(MAX_LANES, len(symbols) // MIN_LANE_SYMBOLS + 1)
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("the table lacks a symbol of the block")
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        emitted = [np.zeros(0, np.uint64)]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            active = states[: len(frequency)]
            (renorm_lanes,) = (active >= frequency * _RENORM_THRESHOLD_FACTOR).nonzero()
            emitted.append(active[renorm_lanes])
            active[renorm_lanes] = emitted[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(active, frequency)
            np.add(
                quotient << PRECISION,
                remainder + starts[offset : offset + n_lanes],
                out=active,
            )
        return states, np.concatenate(emitted[::-1]).astype(np.uint32)

    def decode(
        self, states: np.ndarray, stream: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Invert :meth:`encode`. Decoding must consume the entire stream and end in the encoder's initial states."""
        states = states.astype(np.uint64)
        symbols = np.empty(n_symbols, np.uint32)
        cursor = 0
        for offset in range(0, n_symbols, len(states)):
            active = states[: n_symbols - offset]
            slots = active & np.uint64(TOTAL_FREQUENCY - 1)
            decoded = self._symbol_of_slot[slots.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(active)] = decoded
            np.add(
                self.frequencies[decoded] * (active >> PRECISION),
                slots - self._starts[decoded],
                out=active,
            )
            (renorm_lanes,) = (active < _STATE_LOWER_BOUND).nonzero()
            if cursor + len(renorm_lanes) > len(stream):
                raise ValueError("the stream ends too early")
            active[renorm_lanes] = (
                active[renorm_lanes] << _WORD_BITS
                | stream[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        if cursor != len(stream) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "the stream does not belong to these states and this table"
            )
        return symbols
