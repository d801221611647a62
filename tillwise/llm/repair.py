"""Re-Pair grammar compression of token ids, on numpy arrays.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again,
the most frequent first, until a pass would shorten the shard by less than a
hundredth. A document never shares a symbol with its neighbour, so
each can be decoded from its own symbols. A grammar is a table of rules, each a pair
of earlier symbols, together with the number of ids that every rule stands for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_COUNT = 8
STEP_DOWN = 4     # a pass takes pairs down to this part of the highest count
LEAST_GAIN = 100  # stop when a pass shortens the shard by less than 1 / LEAST_GAIN
SLOT_BITS = 18    # the counts fit into a core's cache
FIRST_RULE = 1 << 30  # ids are below, nonterminals from here on
APART = 1 << SLOT_BITS  # slot of neighbours in different documents


@dataclass
class Grammar:
    rules: np.ndarray    # uint32, shape (n, 2)
    lengths: np.ndarray  # uint32: ids each rule expands to


def slots_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)
    return (mixed >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def frequent_pairs(symbols: np.ndarray, last: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions where a frequent pair starts, the pair's number at each, and the least count taken.

    ``below`` is the least count of the pass before: this pass goes further down. Pairs are
    counted in slots first, and only those in well-filled slots are sorted and counted one by
    one. Two frequent pairs that share a slot wait for each other's pass.
    """
    slots = slots_of(symbols[:-1], symbols[1:])
    slots[last[:-1]] = APART
    filled = np.bincount(slots, minlength=APART + 1)
    filled[APART] = 0
    least = max(LEAST_COUNT, min(int(filled.max()), below) // STEP_DOWN)
    at = np.flatnonzero((filled >= least)[slots])
    slots, pairs = slots[at], (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
    ordered = np.sort(pairs)
    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(at) else at
    common = np.diff(np.append(start, len(ordered))) >= least
    frequent = ordered[start[common]]
    number = np.zeros(APART, np.int32)
    number[slots_of((frequent >> np.uint64(32)).astype(np.uint32), frequent.astype(np.uint32))] = np.arange(1, len(frequent) + 1)
    which = number[slots] - 1
    same = which >= 0
    same[same] = frequent[which[same]] == pairs[same]
    return at[same], which[same], least


def apart(at: np.ndarray) -> np.ndarray:
    """Of ascending positions, those that stay when neighbours may not both be replaced."""
    new = np.concatenate(([True], np.diff(at) != 1))
    run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return (np.arange(len(at)) - run) % 2 == 0


def compress(ids: np.ndarray, lengths: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress documents given as ids end to end and their lengths: (grammar, symbols, symbols per document)."""
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # the last symbol of its document
    filled = np.flatnonzero(lengths)
    last[np.cumsum(lengths)[filled] - 1] = True
    rules, expanded, made, least = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32), 0, len(ids)
    while len(symbols) > 1:
        at, which, least = frequent_pairs(symbols, last, least)
        if len(at) * LEAST_GAIN < len(symbols):
            if least == LEAST_COUNT:
                break
            if not len(at):
                continue
        chosen = apart(at)
        at, which = at[chosen], which[chosen]
        used = np.bincount(which) > 0  # the choice may leave a pair without a place
        which = (np.cumsum(used) - 1)[which]
        pair = np.zeros((np.count_nonzero(used), 2), np.uint32)
        pair[which, 0], pair[which, 1] = symbols[at], symbols[at + 1]
        rules.append(pair)
        expanded = np.concatenate((expanded, symbol_sizes(expanded, pair.reshape(-1)).reshape(-1, 2).sum(1, dtype=np.uint32)))
        symbols[at] = FIRST_RULE + made + which
        last[at] = last[at + 1]
        made += len(pair)
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
    counts = np.zeros(len(lengths), np.int64)
    counts[filled] = np.diff(np.flatnonzero(last), prepend=-1)
    return Grammar(np.concatenate(rules), expanded), symbols, counts


def symbol_sizes(expanded: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for, given that number for every rule."""
    size = np.ones(len(symbols), np.int64)
    nested = symbols >= FIRST_RULE
    size[nested] = expanded[symbols[nested] - FIRST_RULE]
    return size


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids behind any slice of a shard's symbols.

    Each symbol knows its length, so it is written at its place and its two parts
    then split that place, one nesting level at a time.
    """
    size = symbol_sizes(grammar.lengths, symbols)
    out = np.zeros(int(size.sum()), np.uint32)
    at = np.cumsum(size) - size
    while len(symbols):
        nested = symbols >= FIRST_RULE
        out[at[~nested]] = symbols[~nested]
        at = at[nested]
        parts = grammar.rules[symbols[nested] - FIRST_RULE]
        left = symbol_sizes(grammar.lengths, parts[:, 0])
        symbols = parts.reshape(-1)
        at = np.column_stack((at, at + left)).reshape(-1)
    return out
