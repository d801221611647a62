"""Cheapest edits that turn a sequence of chat turns into a well-formed conversation.

A conversation is well formed when its role initials read ``s?(ua)+`` or when it is empty.
A turn may be kept, given the role that fits, or deleted; empty turns may be inserted. The
cost of finishing a conversation depends only on what stands before: nothing, a system
turn, a user turn or an assistant turn. So every position has a vector of four costs, and
since any of the four can reach any other by a few edits, the vectors less their least entry
form a small fixed set.

Tables therefore hold, for each such vector and each possible block of four turns, the vector
before the block. A conversation is read from its end with one look-up a block. Its edits
are then traced from the start: a block is expanded turn by turn from its stored right edge,
and at each step the first edit in alphabetical order that keeps the least cost is taken.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 4
KEEP, NEW_ROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: A turn is one of the four roles, plus 4 if its text is cut short, or one of these two.
FAULTY, ABSENT = 8, 9
SYMBOLS = 10
#: What stands before: 0 nothing, 1 a system turn, 2 a user turn, 3 an assistant turn.
MOVES = {(0, SYSTEM): 1, (0, USER): 2, (1, USER): 2, (2, ASSISTANT): 3, (3, USER): 2}
FITTING = (2, 2, 3, 2)  # state after the user or assistant turn that fits
FINISH = (0, 10, 5, 0)  # cost of the turns that are missing at the end


def edits_of(symbol: int, state: int):
    """(letter, cost, state after it) of each edit that uses up a turn."""
    yield "D", DELETE, state
    if symbol != FAULTY:
        role, extra = symbol % 4, CUT_SHORT * (symbol >= 4)
        if (state, role) in MOVES:
            yield "K", KEEP + extra, MOVES[state, role]
        yield "R", NEW_ROLE + extra, FITTING[state]


def costs_before(symbol: int, after: tuple) -> tuple:
    """Costs of finishing from before a turn, given those after it."""
    if symbol == ABSENT:
        return after
    costs = [min(cost + after[to] for _, cost, to in edits_of(symbol, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[FITTING[s]]) for s in range(4)]
    return tuple(costs)


class RepairTables:
    def __init__(self):
        self.vectors = [FINISH]
        known, rows = {FINISH: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                before = costs_before(symbol, vector)
                least = min(before)
                before = tuple(c - least for c in before)
                if before not in known:
                    known[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append((known[before], least))
            rows.append(row)
        self.step, cost = np.moveaxis(np.array(rows, np.int32), 2, 0)
        # Blocks as numbers of BLOCK digits, the first turn leading; turns are added from the last.
        self.to, self.cost = self.step, cost
        for _ in range(BLOCK - 1):
            self.cost = (self.cost[:, None, :] + cost[self.to].transpose(0, 2, 1)).reshape(len(rows), -1)
            self.to = self.step[self.to].transpose(0, 2, 1).reshape(len(rows), -1)
        self.traced = {}

    def choose(self, symbol: int, state: int, after: tuple) -> tuple[str, int]:
        """Edits up to and including that of a turn, and the state after them."""
        letters = ""
        while symbol != ABSENT:
            options = [(letter, cost + after[to], to, True) for letter, cost, to in edits_of(symbol, state)]
            options.append(("I", INSERT + costs_before(symbol, after)[FITTING[state]], FITTING[state], False))
            least = min(cost for _, cost, _, _ in options)
            letter, _, state, done = min(o for o in options if o[1] == least)
            letters += letter
            if done:
                break
        return letters, state

    def trace_block(self, code: int, state: int, right: int) -> tuple[str, int]:
        """Edits of a block, and the state after it, given the vector at its right edge."""
        key = code, state, right
        if key not in self.traced:
            symbols = [code // SYMBOLS**k % SYMBOLS for k in range(BLOCK)]  # last turn first
            vectors = [right]
            for symbol in symbols[:-1]:
                vectors.append(int(self.step[vectors[-1], symbol]))
            letters = ""
            for symbol, vector in zip(reversed(symbols), reversed(vectors)):
                more, state = self.choose(symbol, state, self.vectors[vector])
                letters += more
            self.traced[key] = letters, state
        return self.traced[key]

    def repair(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Least cost and edits of each conversation; ``first`` has the start of each and the end of the last."""
        size = np.diff(first)
        blocks = -(-size // BLOCK)
        edges = np.concatenate(([0], np.cumsum(blocks)))
        padded = np.full(edges[-1] * BLOCK, ABSENT)
        padded[np.arange(len(symbols)) + np.repeat(edges[:-1] * BLOCK - first[:-1], size)] = symbols
        codes = padded.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        vector, cost = np.zeros(len(size), np.int32), np.zeros(len(size), np.int64)
        right = np.zeros(len(codes), np.int32)
        longest = np.argsort(-blocks, kind="stable")
        for k in range(blocks.max(initial=0)):
            longest = longest[:np.searchsorted(-blocks[longest], -k)]
            block = edges[longest + 1] - 1 - k
            right[block] = vector[longest]
            cost[longest] += self.cost[right[block], codes[block]]
            vector[longest] = self.to[right[block], codes[block]]
        cost += np.array(self.vectors)[vector, 0]
        codes, right, edges = codes.tolist(), right.tolist(), edges.tolist()
        audits = []
        for a, b in zip(edges, edges[1:]):
            state, letters = 0, []
            for block in range(a, b):
                more, state = self.trace_block(codes[block], state, right[block])
                letters.append(more)
            letters.append("I" * (FINISH[state] // INSERT))
            audits.append("".join(letters))
        return cost, audits


@lru_cache(maxsize=1)
def repair_tables() -> RepairTables:
    return RepairTables()
