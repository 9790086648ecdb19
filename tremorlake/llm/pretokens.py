"""Vectorized pre-tokenization for byte-level BPE, implemented without regex matching.

The result is identical to the matches of
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character is assigned a class, and each class defines a transition function of a small state
machine. Function composition is associative, so a prefix scan computes the states of a whole batch.
"""

from functools import cache

import numpy as np
import tiktoken

from tremorlake.llm.texts import Spans, Texts

# The last four classes require lookahead: an apostrophe that starts a one- or two-letter
# contraction, and the last space or other whitespace before a non-whitespace character.
LETTER, NUMBER, OTHER, WHITE, SHORT_QUOTE, LONG_QUOTE, LAST_SPACE, LAST_WHITE = range(8)
# States 0-3 mean "inside a run of the character class with the same id".
FRESH, AFTER_SPACE, OWES_ONE, OWES_TWO = range(4, 8)
_N_STATES = 8


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if char_class == LETTER and state in (OWES_ONE, OWES_TWO):
        return (FRESH if state == OWES_ONE else OWES_ONE), False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else FRESH), True
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (OWES_ONE if char_class == SHORT_QUOTE else OWES_TWO), True
    return char_class, state not in (char_class, AFTER_SPACE)


@cache
def _build_transition_tables() -> tuple[np.ndarray, ...]:
    """Enumerate all compositions of the transitions, giving the constant function `s` the id `s`.

    Returns the transition id of each character class, the composition table, and a flag for each
    (state, class) pair indicating whether it starts a pre-token.
    """
    functions = [(state,) * _N_STATES for state in range(_N_STATES)]
    transitions = [
        tuple(_step(state, char_class)[0] for state in range(_N_STATES))
        for char_class in range(_N_STATES)
    ]
    for function in functions + transitions:
        pending = [function]
        while pending:
            if (first := pending.pop()) not in functions:
                functions.append(first)
                pending += [
                    tuple(second[state] for state in first) for second in transitions
                ]
    function_ids = {function: i for i, function in enumerate(functions)}
    compose = np.zeros((len(functions), 256), np.uint8)
    for first in functions:
        for second in functions:
            compose[function_ids[first], function_ids[second]] = function_ids[
                tuple(second[state] for state in first)
            ]
    starts_token = np.array(
        [
            _step(state, char_class)[1]
            for state in range(_N_STATES)
            for char_class in range(_N_STATES)
        ]
    )
    return (
        np.array([function_ids[function] for function in transitions], np.uint8),
        compose,
        starts_token,
    )


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    The classes are derived from tiktoken, whose Unicode version can differ from Python's.
    """
    code_points = np.setdiff1d(
        np.arange(0x110000), np.arange(0xD800, 0xE000), assume_unique=True
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranks = {bytes([value]): value for value in range(256)}
    class_table = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched = (
            bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le")
        )
        class_table[np.frombuffer(matched, "<u4")] = char_class
    return class_table


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    char_classes = class_table.take(code_points)
    is_whitespace = char_classes == WHITE
    last_whitespace = np.flatnonzero(
        (is_whitespace[:-1] > is_whitespace[1:]) > is_text_start[1 : len(code_points)]
    )
    char_classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )

    quotes = np.flatnonzero(code_points == ord("'"))
    lookahead1 = code_points.take(quotes + 1, mode="clip") * ~is_text_start[quotes + 1]
    lookahead2 = code_points.take(quotes + 2, mode="clip") * ~is_text_start.take(
        quotes + 2, mode="clip"
    )
    char_classes[quotes[np.isin(lookahead1, list(b"stmd"))]] = SHORT_QUOTE
    for first, second in (b"re", b"ve", b"ll"):
        char_classes[quotes[(lookahead1 == first) & (lookahead2 == second)]] = (
            LONG_QUOTE
        )
    return char_classes


def split_pretokens(texts: Texts, class_table: np.ndarray) -> Spans:
    """Split the texts into pre-token spans that together cover every byte."""
    transition_ids, compose, starts_token = _build_transition_tables()
    code_points, byte_offsets = texts.code_points()
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True
    char_classes = _classify_code_points(code_points, is_text_start, class_table)

    text_starts = np.flatnonzero(is_text_start[:-1])
    prefixes = transition_ids.take(char_classes)
    prefixes[text_starts] = compose[FRESH, prefixes[text_starts]]
    # The scan can stop early: once a composition is constant, earlier characters cannot change it.
    stride = 1
    while prefixes.max(initial=0) >= _N_STATES:
        pairs = prefixes[:-stride].astype(np.uint16) << 8 | prefixes[stride:]
        prefixes[stride:] = compose.ravel().take(pairs)
        stride *= 2

    prev_states = np.roll(prefixes, 1)
    prev_states[text_starts] = FRESH
    return texts.cut(
        byte_offsets[
            np.flatnonzero(starts_token.take(prev_states * _N_STATES + char_classes))
        ]
    )
