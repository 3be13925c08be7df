"""Cutting texts into pieces for byte-level BPE, by array operations alone.

Pieces are contractions, runs of letters, digits or other marks, and white
space.  Every code point becomes a symbol class; a class is a function from the
state before a character to the state after it.  Functions compose
associatively, so a doubling scan over the array of functions gives the state
at every character at once, and state and class tell where pieces start.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: White space of the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Symbol classes.  ALONE is a character that is a piece by itself, GLUE a blank that opens the next piece.
#: After an apostrophe, ONLY is the letter of a contraction, FIRST and SECOND are its two letters.
ALONE, SPACE, GLUE, LETTER, ONLY, FIRST, SECOND, DIGIT, MARK, QUOTE = CLASSES = range(10)
#: What the piece so far is.  CLOSED: the next character opens a piece.
CLOSED, IN_SPACE, GLUED, IN_LETTERS, IN_DIGITS, IN_MARKS, IN_QUOTE, IN_PAIR = STATES = range(8)


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character opens a piece."""
    if symbol == ALONE:
        return CLOSED, True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol == GLUE:
        return GLUED, True
    if symbol == DIGIT:
        return IN_DIGITS, state not in (IN_DIGITS, GLUED)
    if symbol in (MARK, QUOTE):
        inside = state in (IN_MARKS, IN_QUOTE, GLUED)
        return (IN_MARKS if symbol == MARK or inside else IN_QUOTE), not inside
    if state == IN_QUOTE and symbol in (ONLY, FIRST):
        return (CLOSED if symbol == ONLY else IN_PAIR), False
    if state == IN_PAIR and symbol == SECOND:
        return CLOSED, False
    return IN_LETTERS, state not in (IN_LETTERS, GLUED)


class TransitionFunctions(NamedTuple):
    """All compositions of the classes' functions, numbered."""

    of_class: np.ndarray  # the function of each symbol class
    composed: np.ndarray  # by later and earlier function
    from_closed: np.ndarray  # the state that each function gives from CLOSED
    constant: np.ndarray  # whether a function gives the same state from every state
    opens: np.ndarray  # by state and symbol class, flat: whether the character opens a piece


@lru_cache(maxsize=1)
def transition_functions() -> TransitionFunctions:
    classes = [tuple(step(state, symbol)[0] for state in STATES) for symbol in CLASSES]
    elements = list(dict.fromkeys(classes))
    known = set(elements)
    for f in elements:  # grows until composing gives nothing new
        for g in classes:
            both = tuple(g[state] for state in f)
            if both not in known:
                known.add(both)
                elements.append(both)
    number = {f: i for i, f in enumerate(elements)}
    return TransitionFunctions(
        of_class=np.array([number[f] for f in classes], np.uint8),
        composed=np.array([[number[tuple(g[state] for state in f)] for f in elements] for g in elements], np.uint8),
        from_closed=np.array([f[CLOSED] for f in elements], np.uint8),
        constant=np.array([len(set(f)) == 1 for f in elements]),
        opens=np.array([step(state, symbol)[1] for state in STATES for symbol in CLASSES]),
    )


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """LETTER, DIGIT, MARK or SPACE for every code point; QUOTE for the apostrophe."""
    kinds = {"L": LETTER, "N": DIGIT}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
    classes[WHITE_SPACE] = SPACE
    classes[ord("'")] = QUOTE
    return classes


def mark_contractions(points: np.ndarray, symbols: np.ndarray) -> None:
    """Class the letters of 's 't 'm 'd 're 've 'll where they follow an apostrophe."""
    quotes = np.flatnonzero(points[:-2] == ord("'"))
    one, two = points[quotes + 1], points[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])] + 1] = ONLY
    for a, b in ("re", "ve", "ll"):
        pairs = quotes[(one == ord(a)) & (two == ord(b))]
        symbols[pairs + 1], symbols[pairs + 2] = FIRST, SECOND


def cut_pieces(texts: list[str], keep_space: bool) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts in one list, and the index at which each text's pieces end.

    With ``keep_space``, white space forms pieces and a blank joins the piece
    after it, digits form runs, and a separator piece stands after every text.
    Without, white space is dropped and each digit is a piece.
    """
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = code_point_classes()[points]
    space = symbols == SPACE
    if keep_space:
        space[ends] = True
        visible = ~space
        last = np.flatnonzero(space[:-1] & visible[1:])
        symbols[last] = np.where(points[last] == 0x20, GLUE, ALONE)
    else:
        symbols[space | (symbols == DIGIT)] = ALONE
    symbols[ends] = ALONE
    mark_contractions(points, symbols)
    functions = transition_functions()
    scan = functions.of_class[symbols]
    reach, unsure = 1, np.flatnonzero(~functions.constant[scan])
    while len(unsure := unsure[unsure >= reach]):
        scan[unsure] = functions.composed[scan[unsure], scan[unsure - reach]]
        unsure = unsure[~functions.constant[scan[unsure]]]
        reach *= 2
    rows = functions.from_closed[scan] * np.uint8(len(CLASSES))
    opens = functions.opens[symbols + np.concatenate([np.zeros(1, np.uint8), rows[:-1]])]
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], len(joined))
    if not keep_space:
        words = ~space[starts]
        starts, stops = starts[words], stops[words]
    return [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())], np.searchsorted(starts, ends)
