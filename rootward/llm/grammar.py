"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

The original algorithm replaces only the most frequent pair at each step. Here each pass replaces every occurrence of
a frequent pair that outranks the two pairs it overlaps, so a few vectorized passes build the whole grammar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rootward.llm.arrays import lengths_to_offsets, mark_run_starts
from rootward.llm.tokenizing import ID_TYPE
from rootward.llm.words import MULTIPLIER

# A rule takes three integers to store and saves one per use, so it needs four uses to reduce the size.
MIN_RULE_USES = 4

_TIEBREAK_BITS = 12


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and its rules. Symbols below ``first_rule`` are token ids.

    Symbol ``first_rule + r`` expands to ``left[r]`` followed by ``right[r]``, for a total of ``lengths[r]`` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        start, stop = np.clip(
            [start, offsets[-1] if stop is None else stop], 0, offsets[-1]
        )
        ids = np.empty(max(stop - start, 0), ID_TYPE)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (
                    positions + symbol_lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Rule symbols written here are overwritten by their expansions in later iterations.
            ids[np.maximum(positions, 0)] = symbols
            unexpanded = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols.take(unexpanded) - self.first_rule
            positions = positions.take(unexpanded)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that losslessly encodes ``ids``, stopping at the first pass with nothing to replace.

    A pair containing a new symbol is never more frequent than the previous pair at that position. Positions with a
    rare pair can therefore be pruned for good, and each pass only processes the pairs at the remaining candidates.
    """
    sequence = ids.astype(ID_TYPE)
    keep_mask = np.ones(len(ids), bool)
    first_rule = int(sequence.max(initial=0)) + 1
    left = right = np.empty(0, ID_TYPE)
    symbol_lengths = np.ones(first_rule, ID_TYPE)
    active = sequence
    source_indices = np.arange(len(ids))
    candidates = np.arange(len(ids) - 1)
    while len(candidates):
        pairs, positions = _sort_pairs(active, candidates, len(symbol_lengths))
        ranks = _rank_pairs(pairs, positions, len(active))
        positions, use_counts = _select_replacement_positions(pairs, positions, ranks)
        if not len(positions):
            break
        sample_positions = positions[lengths_to_offsets(use_counts)[:-1]]
        new_left = active[sample_positions]
        new_right = active[sample_positions + 1]
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_left] + symbol_lengths[new_right]
        )
        new_symbols = np.arange(
            len(symbol_lengths) - len(use_counts), len(symbol_lengths), dtype=ID_TYPE
        )
        (
            sequence[source_indices.take(positions + 1)],
            keep_mask[source_indices.take(positions)],
        ) = (np.repeat(new_symbols, use_counts), False)
        is_retained = keep_mask.take(source_indices)
        is_candidate = (ranks >> _TIEBREAK_BITS >= MIN_RULE_USES).compress(is_retained)
        is_active = is_candidate | np.append(False, is_candidate[:-1])
        source_indices = source_indices.compress(is_retained).compress(is_active)
        candidates = np.flatnonzero(is_candidate.compress(is_active))
        active = sequence.take(source_indices)
    return Grammar(
        first_rule,
        left,
        right,
        symbol_lengths[first_rule:],
        sequence.compress(keep_mask),
    )


def _sort_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pairs at ``positions`` as integers and return them sorted, along with their positions.

    When a pair and its position fit in 64 bits, they are packed together so that a plain sort can replace argsort.
    """
    pairs = sequence.take(positions).astype(np.uint64)
    pairs *= num_symbols
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits > 64:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    pairs <<= position_bits
    pairs |= positions.view(np.uint64)
    pairs.sort()
    positions = (pairs & (2**position_bits - 1)).view(np.int64)
    pairs >>= position_bits
    return pairs, positions


def _rank_pairs(pairs: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Rank the pair at each position by frequency, breaking ties with a hash of the pair.

    The lowest bit alternates by position, which selects every other pair in a run of identical symbols.
    """
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    counts = np.diff(run_starts, append=len(pairs))
    frequencies = np.minimum(counts, 2 ** (32 - _TIEBREAK_BITS) - 1).astype(np.uint32)
    tiebreakers = (pairs.take(run_starts) * MULTIPLIER >> 65 - _TIEBREAK_BITS).astype(
        np.uint32
    )
    ranks = np.zeros(length, np.uint32)
    ranks[positions] = np.repeat(
        frequencies << _TIEBREAK_BITS | tiebreakers << 1, counts
    )
    ranks[::2] |= 1
    return ranks


def _select_replacement_positions(
    pairs: np.ndarray, positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that outrank both neighbours, grouped by pair, and the use count of each pair.

    Pairs with fewer than ``MIN_RULE_USES`` such positions are dropped.
    """
    is_local_max = ranks >> _TIEBREAK_BITS >= MIN_RULE_USES
    is_local_max[1:] &= ranks[1:] > ranks[:-1]
    is_local_max[:-1] &= ranks[:-1] > ranks[1:]
    selected = np.flatnonzero(is_local_max.take(positions))
    use_counts = np.diff(
        np.flatnonzero(mark_run_starts(pairs.take(selected))), append=len(selected)
    )
    meets_min_uses = use_counts >= MIN_RULE_USES
    return (
        positions.take(selected[np.repeat(meets_min_uses, use_counts)]),
        use_counts[meets_min_uses],
    )
