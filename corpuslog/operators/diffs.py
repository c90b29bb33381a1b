"""Differences between two lists of pieces that keep as many pieces as possible."""

from __future__ import annotations

KEPT, REMOVED, ADDED = "=", "-", "+"


def _rows(old: list[str], new: list[str], start: int, places: dict[str, int], from_piece: int, to_piece: int) -> list[int]:
    """Rows of the table of longest common subsequences after each new piece from ``from_piece`` to ``to_piece``.

    A row is one whole number.  Bit i is 0 where old piece i makes the longest common subsequence longer, so a
    few operations on whole numbers fill in a row (Hyyrö, "Bit-parallel LCS-length computation revisited").
    """
    full, row, rows = (1 << len(old)) - 1, start, []
    for piece in new[from_piece:to_piece]:
        shared = row & places.get(piece, 0)
        row = ((row + shared) | (row - shared)) & full
        rows.append(row)
    return rows


def piece_diff(old: list[str], new: list[str]) -> tuple[list[str], list[str]]:
    """Operations and pieces that turn ``old`` into ``new``; '=' keeps, '-' removes and '+' adds a piece.

    The number of kept pieces is the greatest possible.  Rows are kept for every so many pieces only, and
    those between are worked out again on the way back, so memory grows with the size of a row times
    the root of the number of rows.
    """
    first = 0
    while first < min(len(old), len(new)) and old[first] == new[first]:
        first += 1
    last = 0
    while last < min(len(old), len(new)) - first and old[-1 - last] == new[-1 - last]:
        last += 1
    a, b = old[first : len(old) - last], new[first : len(new) - last]
    places: dict[str, int] = {}
    for i, piece in enumerate(a):
        places[piece] = places.get(piece, 0) | 1 << i
    step = int(len(b) ** 0.5) + 1
    starts = [(1 << len(a)) - 1]
    for at in range(0, len(b), step):
        starts.append(_rows(a, b, starts[-1], places, at, at + step)[-1])

    steps, i, j = [], len(a), len(b)
    block, rows, size = -1, [], (len(a) + 7) // 8
    while i and j:
        if (j - 1) // step != block:
            block = (j - 1) // step
            rows = [row.to_bytes(size, "little") for row in _rows(a, b, starts[block], places, block * step, j)]
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            steps.append((KEPT, a[i]))
        elif rows[j - 1 - block * step][(i - 1) // 8] >> (i - 1) % 8 & 1:
            i -= 1
            steps.append((REMOVED, a[i]))
        else:
            j -= 1
            steps.append((ADDED, b[j]))
    steps += [(REMOVED, piece) for piece in reversed(a[:i])] + [(ADDED, piece) for piece in reversed(b[:j])]
    whole = [(KEPT, piece) for piece in old[:first]] + steps[::-1] + [(KEPT, piece) for piece in old[len(old) - last :]]
    return [op for op, _ in whole], [piece for _, piece in whole]
