"""Recompression (Jeż, 2015): a parsing in which equal passages get the same interior symbols.

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into
left and right symbols and replaces every left-right pair. A new symbol's ``name`` is a hash of its
parts, and the partition is derived from those hashes, so rounds are consistent across all blocks.

Every symbol tracks its *context*, the range of words that determined it. The same symbol forms
wherever those words recur, so any symbol whose context lies inside a window can be its anchor.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from venuelens.llm.word_blocks import hash_pairs

# Sentinel offset beyond either end of the sequence, outside every window.
_UNBOUNDED_OFFSET = 1 << 30
_SERIAL_BITS = 40


class _SymbolSequence(NamedTuple):
    """Parallel arrays of each symbol's hash (``name``), word count and context bounds."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return, for each window start, the hash of the longest symbol with its context in the window.

    Equal windows have equal anchors, and adjacent windows usually share an anchor.
    """
    # Longer symbols take priority, then earlier ones. Level k of the sparse table holds
    # priorities for ranges of 2**k consecutive windows.
    sparse_table = np.zeros((width.bit_length(), len(word_hashes)), np.int64)
    sparse_table[0] = -np.arange(len(word_hashes)) + (1 << _SERIAL_BITS)
    symbol_hashes = [word_hashes]
    for symbols in _iter_anchor_symbols(word_hashes, width):
        serials = sum(map(len, symbol_hashes)) + np.arange(len(symbols.name))
        priorities = (symbols.size.astype(np.int64) << _SERIAL_BITS) - serials
        first = np.maximum(symbols.high - width, 0)
        last = symbols.low
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for start in (first, last + 1 - (1 << level)):
            np.maximum.at(
                sparse_table.reshape(-1), level * len(word_hashes) + start, priorities
            )
        symbol_hashes.append(symbols.name)
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        lower_level = sparse_table[level - 1]
        np.maximum(lower_level, sparse_table[level], out=lower_level)
        np.maximum(
            lower_level[half:], sparse_table[level, :-half], out=lower_level[half:]
        )
    return np.concatenate(symbol_hashes)[-sparse_table[0] & (1 << _SERIAL_BITS) - 1]


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete window of ``width`` words by repeated doubling."""
    hashes, covered = word_hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _iter_anchor_symbols(
    word_hashes: np.ndarray, width: int
) -> Iterator[_SymbolSequence]:
    """Yield each step's new symbols whose context fits in a window, until no context fits."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _SymbolSequence(
        word_hashes, np.ones_like(positions), positions, positions + 1
    )
    for step in count():
        if not (symbols.high - symbols.low <= width).any():
            return
        symbols, is_new = (
            _compress_pairs(symbols, step) if step % 2 else _compress_runs(symbols)
        )
        selected = np.flatnonzero(is_new & (symbols.high - symbols.low <= width))
        yield _SymbolSequence(*(values[selected] for values in symbols))


def _compress_runs(symbols: _SymbolSequence) -> tuple[_SymbolSequence, np.ndarray]:
    """Collapse each run into one symbol, returning the sequence and a mask of the new symbols.

    A run's context includes both neighbours, since they determine where it starts and ends.
    """
    starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    run_lengths = np.diff(starts, append=len(symbols.name))
    hashes = symbols.name[starts]
    is_run = run_lengths > 1
    hashes[is_run] = hash_pairs(hashes[is_run], run_lengths[is_run].astype(np.uint64))
    context = _context_bounds(symbols, starts - 1, starts + run_lengths)
    return _SymbolSequence(hashes, symbols.size[starts] * run_lengths, *context), is_run


def _compress_pairs(
    symbols: _SymbolSequence, step: int
) -> tuple[_SymbolSequence, np.ndarray]:
    """Merge each left-right pair, returning the sequence and a mask of the new symbols.

    A pair depends only on its two symbols. An unpaired symbol also depends on the neighbour it
    could not pair with.
    """
    is_left = hash_pairs(symbols.name, step).view(np.int64) < 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    hashes = symbols.name[starts]
    sizes = symbols.size[starts]
    is_pair = is_pair_start[starts]
    pairs = np.flatnonzero(is_pair)
    hashes[pairs] = hash_pairs(hashes[pairs], symbols.name[starts[pairs] + 1])
    sizes[pairs] += symbols.size[starts[pairs] + 1]
    last = starts + is_left[starts]
    return (
        _SymbolSequence(hashes, sizes, *_context_bounds(symbols, last - 1, last)),
        is_pair,
    )


def _context_bounds(
    symbols: _SymbolSequence, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the context bounds of symbol ranges, whose indices may be out of bounds by one."""
    low = np.append(symbols.low, np.int32(1 - _UNBOUNDED_OFFSET))
    high = np.append(symbols.high, np.int32(_UNBOUNDED_OFFSET))
    return low[first], high[last]
