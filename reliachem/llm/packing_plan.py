"""Plan how pieces of known lengths fill sequences, from their length histogram alone.

Patterns of a few pieces that together fill a sequence are enumerated on a coarse
scale, and non-negative least squares says how often each is needed to use up the
histogram.  A pattern then opens its sequences without its shortest piece; those and
what the fit leaves over go, longest first, where the least room remains.  Patterns of
short pieces alone aren't followed, since short pieces fill whatever room there is; how
short, and how much of a pattern waits, is tried in a few ways.

The plan names no piece.  It says which ranks among the pieces of one length go where,
so its size follows the number of different lengths and not that of the pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

#: Steps of the coarse scale on which patterns are enumerated.
STEPS = 96


def fit_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` for which ``a @ x`` is nearest to ``b``, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    least = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0.0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if not len(gain) or gain.max() <= least:
            break
        free[gain.argmax()] = True
        while True:
            solved = np.zeros(len(x))
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (solved <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - solved[below], 1e-300)).min()
            x = np.where(free, x + step * (solved - x), 0.0)
            free &= x > 1e-12 * max(1.0, x.max())
        x = solved
    return x


def patterns(steps: int) -> list[dict[int, int]]:
    """Ways to fill ``steps`` with up to three pieces, or with repeats of two lengths: length and times."""
    found = set()
    for a in range(1, steps + 1):
        for b in range(min(a, steps - a) + 1):
            if (c := steps - a - b) <= b:
                found.add(tuple(sorted((x for x in (a, b, c) if x), reverse=True)))
        for times in range(1, steps // a + 1):
            rest = steps - times * a
            found.update((a,) * times + (b,) * (rest // b) for b in range(1, a) if rest % b == 0)
            if not rest:
                found.add((a,) * times)
    return [{length: p.count(length) for length in dict.fromkeys(p)} for p in sorted(found, reverse=True)]


class SequencePlan:
    """Sequences that are filled step by step; equal ones are kept as one range of numbers."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.used, self.capacity = counts.astype(np.int64), np.zeros(len(counts), np.int64), capacity
        self.n_sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens: first number and count of such sequences
        self.rooms: list[int] = []
        self.slots: list[tuple[int, int, int, int, int]] = []

    def keep(self, room: int, first: int, n: int) -> None:
        """Remember that ``n`` sequences have so much room."""
        if n and room:
            if room not in self.room:
                insort(self.rooms, room)
            self.room.setdefault(room, []).append((first, n))

    def place(self, length: int, times: int, first: int, n: int, room: int) -> int:
        """Put ``times`` pieces of a length into each of ``n`` sequences with so much room; returns what remains."""
        for _ in range(times if n else 0):
            self.slots.append((length, int(self.used[length]), n, first, self.capacity - room))
            self.used[length] += n
            self.left[length] -= n
            room -= length
        return room

    def open(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n

    def follow(self, parts: list[tuple[np.ndarray, int]], n: int) -> None:
        """Open up to ``n`` sequences with pieces of the given groups of lengths, each so many times."""
        while n > 0 and parts:
            chosen: dict[int, int] = {}
            for lengths, times in parts:
                fit = lengths[self.left[lengths] - np.array([chosen.get(int(x), 0) for x in lengths]) >= times]
                if not len(fit):
                    return
                chosen[int(fit[-1])] = chosen.get(int(fit[-1]), 0) + times
            if sum(x * t for x, t in chosen.items()) > self.capacity:
                return
            now = min(n, *(int(self.left[x]) // t for x, t in chosen.items()))
            first, room = self.open(now), self.capacity
            for length, times in chosen.items():
                room = self.place(length, times, first, now, room)
            self.keep(room, first, now)
            n -= now

    def fill(self, length: int) -> None:
        """Place all remaining pieces of a length where the least room remains, or in new sequences."""
        while (left := int(self.left[length])) > 0:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                first, n = self.room[room].pop()
                if not self.room[room]:
                    del self.room[room], self.rooms[at]
            else:
                room, n = self.capacity, -(-left // (self.capacity // length))
                first = self.open(n)
            times = min(room // length, left)
            now = min(n, left // times)
            self.keep(self.place(length, times, first, now, room), first, now)
            self.keep(room, first + now, n - now)


def plan_sequences(counts: np.ndarray, capacity: int, steps: int = STEPS) -> tuple[np.ndarray, int]:
    """Say where the pieces of each length go, given how many there are (``counts[length]`` for
    lengths from 1 to ``capacity``).

    Returns slots and the number of sequences.  A slot has a length, the first rank among
    its pieces and how many follow from there, the sequence of the first (each next one
    goes to the next sequence), and the place inside the sequence.
    """
    coarse = np.rint(np.arange(capacity + 1) * steps / capacity).astype(int)
    wanted = np.bincount(coarse, counts, steps + 1)[1:]
    ways = patterns(steps)
    table = np.zeros((steps, len(ways)))
    for i, way in enumerate(ways):
        for length, times in way.items():
            table[length - 1, i] = times
    # Weighed by length: short pieces find room later, long ones don't.
    weight = np.arange(1, steps + 1) / steps
    repeats = fit_nonnegative(table * weight[:, None], wanted * weight / max(1.0, wanted.max()))
    repeats = np.floor(repeats * max(1.0, wanted.max()) + 1e-6).astype(int)
    groups = [np.flatnonzero(coarse == k) for k in range(steps + 1)]
    tried = []
    for least, all_shortest in ((steps // 4, False), (steps // 4, True), (steps // 2, True)):
        plan = SequencePlan(counts, capacity)
        for i in np.flatnonzero(repeats):
            way, shortest = dict(ways[i]), min(ways[i])
            if max(way) >= least:
                way[shortest] -= way[shortest] if all_shortest and len(way) > 1 else 1
                plan.follow([(groups[length], times) for length, times in way.items() if times], int(repeats[i]))
        for length in np.flatnonzero(plan.left)[::-1]:
            plan.fill(int(length))
        tried.append(plan)
    best = min(tried, key=lambda plan: plan.n_sequences)
    return np.array(best.slots, np.int64).reshape(-1, 5), best.n_sequences
