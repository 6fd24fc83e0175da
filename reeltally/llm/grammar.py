"""Re-Pair compression of one shard's token ids.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). Instead of one pair per
step, each pass replaces all pairs that are nearly as frequent as the most frequent one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import sizes_to_offsets

# Storing a rule costs as much as four 16-bit symbols, so rarer pairs save no space.
MIN_PAIR_COUNT = 6

_NARROW, _WIDE = np.dtype("<u2"), np.dtype("<u4")
_MIN_RULES = 2**12
_FREQUENCY_STEP = 4
# An extracted pair takes at most three positions, so past this ratio extraction halves a pass.
_SYMBOLS_PER_SPARSE_PAIR = 6
_HASH_SLOT_BITS = 18
_PAIRS_IN_CACHE = 2**14
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``terminals`` are token ids, and ``terminals + i`` is the pair ``rules[i]``.

    ``rule_lengths[i]`` is the number of token ids that rule ``i`` expands to.
    """

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of token ids that each symbol expands to."""
        table = np.concatenate([[1], self.rule_lengths])
        return table.take(symbols.astype(np.int64) - (self.terminals - 1), mode="clip")

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode ``symbols`` to token ids, writing each half of a rule at its final offset."""
        offsets = sizes_to_offsets(self.lengths(symbols))
        token_ids = np.empty(offsets[-1], symbols.dtype)
        offsets = offsets[:-1]
        lefts, rights = np.ascontiguousarray(self.rules.T)
        left_lengths = self.lengths(lefts)
        while len(symbols):
            token_ids[offsets] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rule_idx = symbols[nonterminal_idx].astype(np.int64) - self.terminals
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate([lefts[rule_idx], rights[rule_idx]])
            offsets = np.concatenate([offsets, offsets + left_lengths[rule_idx]])
        return token_ids

    def expand_range(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return ``expand(symbols)[start:stop]``, decoding only symbols that overlap the range."""
        offsets = sizes_to_offsets(self.lengths(symbols))
        first = np.searchsorted(offsets, start, side="right") - 1
        token_ids = self.expand(symbols[first : np.searchsorted(offsets, stop)])
        return token_ids[start - offsets[first] : max(stop - offsets[first], 0)]


def compress(
    token_ids: np.ndarray, doc_offsets: np.ndarray
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress ``token_ids`` into a grammar, its symbols, and document offsets into the symbols.

    No rule spans two documents, so each can be decoded independently. Symbols are 16-bit if that
    leaves room for a few thousand rules, and 32-bit otherwise. If 16-bit symbols run out, the
    grammar is finished with 32-bit ones whenever that gives a smaller result.
    """
    terminals = int(token_ids.max(initial=0)) + 1
    dtype = _NARROW if terminals + _MIN_RULES < 2**16 else _WIDE
    empty_grammar = Grammar(terminals, np.empty((0, 2), dtype), np.empty(0, np.int64))
    compressed, min_symbols = _add_rules(empty_grammar, token_ids, doc_offsets, dtype)
    if _count_free_symbols(
        compressed[0]
    ) or _WIDE.itemsize * min_symbols >= _stored_bytes(compressed):
        return compressed
    return min(compressed, _add_rules(*compressed, _WIDE)[0], key=_stored_bytes)


def _count_free_symbols(grammar: Grammar) -> int:
    return np.iinfo(grammar.rules.dtype).max - grammar.terminals - len(grammar.rules)


def _stored_bytes(compressed: tuple[Grammar, np.ndarray, np.ndarray]) -> int:
    """Return the size in bytes of the symbols, the rules and a 32-bit length per rule."""
    grammar, symbols, _ = compressed
    return symbols.nbytes + grammar.rules.nbytes + 4 * len(grammar.rules)


def _add_rules(
    grammar: Grammar, symbols: np.ndarray, doc_offsets: np.ndarray, dtype: np.dtype
) -> tuple[tuple[Grammar, np.ndarray, np.ndarray], int]:
    """Replace pairs with rules until no pair is frequent or ``dtype`` has no free symbols.

    Adjacent symbols that form a rare pair are never merged, as any later pair across them is at
    least as rare. Once most pairs are rare, passes therefore scan only the runs of frequent pairs.
    Returns the result and a lower bound on the symbol count achievable with further rules.
    """
    terminals = grammar.terminals
    separator = np.iinfo(dtype).max
    symbols = np.insert(symbols.astype(dtype), doc_offsets, separator)
    grammar = Grammar(terminals, grammar.rules.astype(dtype), grammar.rule_lengths)
    min_count, residuals = len(symbols), []
    pairs = _pack_adjacent_pairs(symbols)
    frequent, counts = _find_frequent_pairs(pairs, dtype)
    while len(frequent) and (n_free := _count_free_symbols(grammar)):
        if counts.sum() * _SYMBOLS_PER_SPARSE_PAIR < len(symbols):
            symbols, residual = _extract_frequent_runs(symbols, pairs, frequent)
            residuals.append(residual)
            pairs = _pack_adjacent_pairs(symbols)
        min_count = min(min_count, counts.max()) // _FREQUENCY_STEP
        candidates = _sort_by_frequency_desc(
            frequent[counts >= min_count], counts[counts >= min_count]
        )[:n_free]
        positions, candidate_idx = _disjoint_occurrences(pairs, candidates)

        use_counts = np.bincount(candidate_idx, minlength=len(candidates))
        is_used = use_counts > 0
        symbols[positions] = (terminals + len(grammar.rules) + np.cumsum(is_used) - 1)[
            candidate_idx
        ]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)

        # Update counts incrementally: only pairs at a replacement are removed, and only pairs
        # containing a new symbol are added.
        counts[np.searchsorted(frequent, candidates)] -= use_counts
        counts -= _count_occurrences(
            frequent, pairs[_find_boundary_pairs(positions, 2)]
        )
        pairs = _pack_adjacent_pairs(symbols)
        new_pairs, new_counts = _find_frequent_pairs(
            pairs[_find_boundary_pairs(positions - np.arange(len(positions)), 1)], dtype
        )
        frequent = frequent[counts >= MIN_PAIR_COUNT]
        counts = counts[counts >= MIN_PAIR_COUNT]
        insert_idx = np.searchsorted(frequent, new_pairs)
        frequent = np.insert(frequent, insert_idx, new_pairs)
        counts = np.insert(counts, insert_idx, new_counts)

        rules = candidates[is_used].view(dtype).reshape(-1, 2)
        grammar = Grammar(
            terminals,
            np.concatenate([grammar.rules, rules]),
            np.concatenate([grammar.rule_lengths, grammar.lengths(rules).sum(axis=1)]),
        )
    for residual in reversed(residuals):
        symbols = residual.around(symbols)
    separator_idx = np.flatnonzero(symbols == separator)
    symbols = np.delete(symbols, separator_idx)
    doc_offsets = separator_idx - np.arange(len(separator_idx))
    return (grammar, symbols, doc_offsets), len(symbols) - int(counts.sum())


@dataclass(frozen=True)
class _ResidualSymbols:
    """The sequence that runs of frequent pairs were extracted from.

    ``is_open`` masks the extracted runs, which start at ``firsts``. All other symbols are final.
    """

    symbols: np.ndarray
    is_open: np.ndarray
    firsts: np.ndarray

    def around(self, runs: np.ndarray) -> np.ndarray:
        """Return the full sequence with the compressed ``runs`` merged back in."""
        is_separator = runs == np.iinfo(runs.dtype).max
        separator_idx = np.flatnonzero(is_separator)
        symbol_idx = np.flatnonzero(~is_separator)
        positions = symbol_idx + np.repeat(
            self.firsts - separator_idx[:-1] - 1, np.diff(separator_idx) - 1
        )
        symbols = self.symbols.copy()
        keep_mask = ~self.is_open
        symbols[positions], keep_mask[positions] = runs[symbol_idx], True
        return symbols.compress(keep_mask)


def _extract_frequent_runs(
    symbols: np.ndarray, pairs: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, _ResidualSymbols]:
    """Return the separator-delimited runs of ``frequent`` pairs, and the residual symbols."""
    is_frequent = np.zeros(len(symbols) + 1, bool)
    is_frequent[1:-1] = pc.is_in(pa.array(pairs), pa.array(frequent)).to_numpy(
        zero_copy_only=False
    )
    is_in_run = is_frequent[:-1] | is_frequent[1:]
    positions = np.flatnonzero(is_in_run)
    run_starts = np.flatnonzero(~is_frequent[positions])
    separator = np.iinfo(symbols.dtype).max
    runs = np.insert(
        symbols[positions], np.append(run_starts, len(positions)), separator
    )
    return runs, _ResidualSymbols(symbols, is_in_run, positions[run_starts])


def _pack_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its successor into one integer of twice the width."""
    width = symbols.itemsize
    return np.ndarray(len(symbols) - 1, f"<u{2 * width}", symbols, strides=width).copy()


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    scalar_type = pairs.dtype.type
    bits = 8 * pairs.itemsize
    return (
        pairs * scalar_type(_GOLDEN_RATIO >> 64 - bits) >> bits - _HASH_SLOT_BITS
    ).astype(np.intp)


def _find_frequent_pairs(
    pairs: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted within-document pairs seen at least ``MIN_PAIR_COUNT`` times, with counts."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    is_frequent = sorted_pairs[lag:] == sorted_pairs[:-lag]
    starts, ends = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    frequent = sorted_pairs[starts]
    lefts, rights = frequent.view(dtype).reshape(-1, 2).T
    is_within_doc = np.maximum(lefts, rights) != np.iinfo(dtype).max
    return frequent[is_within_doc], (ends - starts + lag)[is_within_doc]


def _find_boundary_pairs(positions: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct indices of pairs crossing either end of each ``width``-symbol span.

    The spans start at ``positions``, which must be in ascending order.
    """
    has_gap = np.diff(positions, prepend=-width) > width
    return np.concatenate([positions.compress(has_gap) - 1, positions + (width - 1)])


def _count_occurrences(targets: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    return np.searchsorted(sorted_pairs, targets, side="right") - np.searchsorted(
        sorted_pairs, targets
    )


def _sort_by_frequency_desc(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Break ties by hash. By value, only one pair of an ascending sequence is replaced per pass.
    return pairs[np.lexsort((_hash_to_slots(pairs), -counts))]


def _disjoint_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping replacement positions and the index into ``candidates`` for each.

    Earlier candidates take priority on overlap. A pair whose hash collides with an earlier
    candidate's is deferred to the next pass.
    """
    slots, first_idx = np.unique(_hash_to_slots(candidates), return_index=True)
    # Fill empty slots with a pair that hashes to a different slot, so they never match.
    keys = np.full(2**_HASH_SLOT_BITS, candidates[0])
    ranks = np.empty(2**_HASH_SLOT_BITS, np.int32)
    keys[slots], ranks[slots] = candidates[first_idx], first_idx
    is_candidate = np.empty(len(pairs), bool)
    for start in range(0, len(pairs), _PAIRS_IN_CACHE):
        chunk = slice(start, start + _PAIRS_IN_CACHE)
        np.equal(
            keys.take(_hash_to_slots(pairs[chunk]), mode="wrap"),
            pairs[chunk],
            out=is_candidate[chunk],
        )
    positions = np.flatnonzero(is_candidate)
    candidate_idx = ranks.take(_hash_to_slots(pairs.take(positions)))
    # In a run of one repeated symbol, keep every other position.
    priority = 2 * candidate_idx - (positions.astype(np.int32) & 1)
    overlaps = np.diff(positions) == 1
    prefer_left = priority[:-1] < priority[1:]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:] &= ~(overlaps & prefer_left)
    keep_mask[:-1] &= ~overlaps | prefer_left
    return positions.compress(keep_mask), candidate_idx.compress(keep_mask)
