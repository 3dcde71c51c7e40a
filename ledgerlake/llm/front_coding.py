"""Sorted runs of strings without the prefix each shares with the one before, and merging them.

A tournament tree of losers merges the runs. Every string in the tree carries
the length of the prefix it shares with the last one put out, which settles most
comparisons at once; the others start behind the known prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_STEP = 16


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which the first ``known`` bytes are not compared again."""
    most = min(len(a), len(b))
    while known < most and a[known:known + _STEP] == b[known:known + _STEP]:
        known += _STEP
    known = min(known, most)
    while known < most and a[known] == b[known]:
        known += 1
    return known


def encode(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Prefix lengths and remainders of sorted strings."""
    shared, rest, last = [], [], b""
    for text in strings:
        n = common_prefix(last, text)
        shared.append(n)
        rest.append(text[n:])
        last = text
    return shared, rest


def _decode(run: tuple[Sequence[int], Sequence[bytes]]) -> Iterator[tuple[int, bytes]]:
    last = b""
    for n, rest in zip(*run):
        last = last[:n] + rest
        yield n, last


def merge(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All strings in order: prefix shared with the last one, string, number of its run and place in the run."""
    size = 1
    while size < len(runs):
        size *= 2
    sources = [_decode(run) for run in runs]
    places = [-1] * size

    def pull(run: int) -> list | None:
        item = next(sources[run], None) if run < len(sources) else None
        places[run] += 1
        return None if item is None else [item[0], item[1], run]

    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        """Winner and loser; the loser's prefix becomes the one it shares with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n:n + 1] <= b[1][n:n + 1]:
            b[0] = n
            return a, b
        a[0] = n
        return b, a

    losers: list[list | None] = [None] * size

    def build(node: int) -> list | None:
        if node >= size:
            return pull(node - size)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner is not None:
        shared, text, run = winner
        yield shared, text, run, places[run]
        winner, node = pull(run), (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
