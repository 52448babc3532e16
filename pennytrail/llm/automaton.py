"""Deterministic finite automaton for a BPE vocabulary (Berglund, Martens and van der Merwe, 2024).

Its arcs are labelled with tokens, and its paths are exactly the token sequences that BPE produces.
Each word therefore matches a single path, and no merges need to be applied during encoding.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence

Merge = tuple[int, int, int]


class TokenAutomaton:
    """A transition table with one row per state and one column per token.

    All arcs with the same label lead to the same state, so a column stores only its target state,
    and a row only its disallowed columns. Columns are numbered so that the disallowed ones form few
    intervals, and each state is stored as a sorted array of interval bounds.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ) -> None:
        """Compile the automaton from `merges`, a sequence of token pairs in priority order.

        Tokens with the end-of-word `suffix` match only at the end of a word, others only before it.
        """
        rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        symbols = [
            n for token, n in vocabulary.items() if len(token.removesuffix(suffix)) == 1
        ]
        columns, widths = _assign_token_columns(symbols, rules)
        self._start = array("I")
        targets = dict.fromkeys(symbols, self._start)
        for (left, right, merged), width in zip(rules, widths, strict=True):
            if left in targets and right in targets:
                _apply_merge(targets, left, right, merged, columns[right], width)
        arcs = {
            token: (token_id, columns[token_id], targets[token_id])
            for token, token_id in vocabulary.items()
            if token_id in targets
        }
        self._final = {
            t.removesuffix(suffix): a for t, a in arcs.items() if t.endswith(suffix)
        }
        self._inner = {
            t: a for t, a in arcs.items() if not (suffix and t.endswith(suffix))
        }
        self._longest = max(map(len, arcs))

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches `word`.

        The longest match is tried first. Every prefix also has a unique path, so backtracking never
        reaches a position twice and the running time is linear in the word length.
        """
        get_inner = self._inner.get
        length = len(word)
        max_token_len = self._longest
        ids, stack = [], []
        start = 0
        stop = min(length, max_token_len)
        state = self._start
        while start < length:
            arc = (
                self._final.get(word[start:])
                if stop == length
                else get_inner(word[start:stop])
            )
            if arc and not bisect_right(state, arc[1]) & 1:
                ids.append(arc[0])
                stack.append((start, state))
                start = stop
                stop = min(length, stop + max_token_len)
                state = arc[2]
                continue
            stop -= 1
            while stop == start:
                if not ids:
                    raise ValueError(f"The vocabulary cannot spell {word!r}")
                ids.pop()
                stop, (start, state) = start - 1, stack.pop()
        return ids


def _apply_merge(
    targets: dict[int, array],
    left: int,
    right: int,
    merged: int,
    column: int,
    width: int,
) -> None:
    """Replace every path `left`, `right` with a single `merged` arc.

    Arcs labelled `left` are redirected to a copy of their target state that disallows `width`
    columns: `right` and the tokens that this and later merges build by extending it. If the target
    already disallows `right`, the merge can never apply.
    """
    state = targets[left]
    index = bisect_right(state, column)
    if not index & 1:
        targets[merged] = targets[right]
        targets[left] = (
            state[:index] + array("I", (column, column + width)) + state[index:]
        )


def _assign_token_columns(
    symbols: Sequence[int], rules: Sequence[Merge]
) -> tuple[dict[int, int], list[int]]:
    """Return each token's column and the width of the right token's interval at each merge.

    A merged token has the same source states as its left token had at the time of the merge.
    Ordering each token before its extensions, latest first, keeps all tokens that inherit a missing
    arc in one contiguous interval.
    """
    spans, offsets, widths = {}, {}, []
    for left, right, merged in reversed(rules):
        offsets[merged] = spans.get(left, 1)
        spans[left] = offsets[merged] + spans.get(merged, 1)
        widths.append(spans.get(right, 1))
    columns, next_column = {}, 0
    for symbol in symbols:
        columns[symbol], next_column = next_column, next_column + spans.get(symbol, 1)
    for left, right, merged in rules:
        if merged in columns or left not in columns or right not in columns:
            raise ValueError("Each merge must make a new token from two earlier ones")
        columns[merged] = columns[left] + offsets[merged]
    return columns, widths[::-1]
