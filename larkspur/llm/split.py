"""Splitting texts into the pieces of byte-level BPE without a regular expression.

Every character gets a symbol that says what it can do to a piece: extend a run of letters,
digits or other signs, open a contraction, or belong to white space. A symbol is a function from
the state before a character to the state after it. Such functions compose associatively, so a
scan over blocks of characters finds all states, and with them all piece starts, by table lookups.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# States after a character: inside a run, inside white space, after a blank that joins the next
# run, between pieces, and with one or two letters of a contraction still to come.
LETTERS, DIGITS, OTHERS, SPACES, JOINING, BETWEEN, ONE_MORE, TWO_MORE = range(8)

# Symbols: letter, digit, other sign, white space inside a run of it, a blank before a word, other
# last white space of a run, and an apostrophe before one or two letters of a contraction.
LETTER, DIGIT, OTHER, SPACE, BLANK, LAST_SPACE, SHORT, LONG = range(8)
FIRST = 8  # added to the symbol of a text's first character, which always starts a piece

#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

STRIDE = 64


@cache
def character_kinds() -> np.ndarray:
    """LETTER, DIGIT, SPACE or OTHER for every code point."""
    general = {"L": LETTER, "N": DIGIT}
    kinds = np.array([general.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after a character, and whether the character starts a piece."""
    if symbol >= FIRST:
        return _step(BETWEEN, symbol - FIRST)[0], True
    if symbol == LETTER and state in (ONE_MORE, TWO_MORE):
        return (BETWEEN if state == ONE_MORE else ONE_MORE), False
    run = {LETTER: LETTERS, DIGIT: DIGITS, SPACE: SPACES, BLANK: JOINING, LAST_SPACE: BETWEEN}.get(symbol, OTHERS)
    if run < SPACES and state in (run, JOINING) or run == SPACES == state:
        return run, False
    return {SHORT: ONE_MORE, LONG: TWO_MORE}.get(symbol, run), True


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition of the functions, their values, the function of each symbol, and piece starts."""
    steps = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(2 * FIRST)]
    functions = dict.fromkeys([tuple(range(8)), *steps])
    todo = list(functions)
    while todo:
        f = todo.pop()
        for g in steps:
            both = tuple(g[x] for x in f)
            if both not in functions:
                functions[both] = None
                todo.append(both)
    number = {f: k for k, f in enumerate(functions)}  # fifteen functions, so a pair fits one byte
    values = np.array(list(functions), np.uint8).ravel()
    compose = np.zeros((16, 16), np.uint8)
    for f in functions:
        for g in functions:
            compose[number[f], number[g]] = number[tuple(g[x] for x in f)]
    starts = np.array([[_step(state, symbol)[1] for symbol in range(2 * FIRST)] for state in range(8)])
    return compose.ravel(), values, np.array([number[s] for s in steps], np.uint8), starts.ravel()


def _scan(functions: np.ndarray) -> np.ndarray:
    """State after each character, when the first function starts from between two pieces."""
    compose, values, _, _ = _tables()
    table = np.concatenate([functions, np.zeros(-len(functions) % STRIDE, np.uint8)]).reshape(-1, STRIDE).T.copy()
    for k in range(1, STRIDE):
        table[k] = compose[(table[k - 1] << 4) | table[k]]
    before = np.full(table.shape[1], BETWEEN, np.uint8)
    if table.shape[1] > 1:
        before[1:] = _scan(table[-1])[:-1]
    return values[(table << 3) | before].T.ravel()[: len(functions)]


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of every character; ``first`` marks those that begin a text."""
    out = character_kinds()[points]
    space = out == SPACE
    last = np.flatnonzero(space[:-1] & (~space[1:] & ~first[1:]))
    out[last] = np.where(points[last] == 32, BLANK, LAST_SPACE)
    mark = np.flatnonzero(points == 39)
    ahead = []  # the next two characters of the same text, else 0
    same = np.ones(len(mark), bool)
    for k in (1, 2):
        at = np.minimum(mark + k, len(points) - 1)
        same &= (mark + k < len(points)) & ~first[at]
        ahead.append(np.where(same, points[at], 0))
    a, b = ahead
    out[mark[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    out[mark[((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = LONG
    out[first] += FIRST
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start, over texts laid end to end in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    plain = len(points) == len(data)
    heads = None if plain else np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    signs = symbols(points, first[:-1] if plain else first[heads])
    _, _, numbers, starts = _tables()
    before = np.empty(len(points), np.uint8)
    before[0] = BETWEEN
    before[1:] = _scan(numbers[signs])[:-1]
    found = np.flatnonzero(starts[(before << 4) | signs])
    return found if plain else heads[found]
