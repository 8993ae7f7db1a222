"""All segmentations of words into vocabulary pieces, found for many words at once.

A word's lattice has a node before each character and an edge for each piece that matches
there. :class:`PieceLattice` finds the edges with a double-array trie and runs one
recursion over the nodes: the best path (Viterbi) or the log-sum over all paths. NumPy
takes one step for all words of a batch together.
"""

from __future__ import annotations

import numpy as np


class PieceTrie:
    """Double-array trie over byte strings.

    The child of ``node`` along byte ``b`` is ``base[node] + b + 1`` if ``check`` of that
    slot is ``node``. ``value`` is the piece that ends at a node, or -1.
    """

    def __init__(self, pieces: dict[bytes, int]):
        keys = sorted(pieces)
        size = 1024 + 4 * sum(map(len, keys))
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0] = 0
        free = crowded = 258  # past every code, so that no base is negative
        todo = [(0, 0, len(keys), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            if low < high and len(keys[low]) == depth:
                value[node] = pieces[keys[low]]
                low += 1
            children: list[tuple[int, int, int]] = []
            while low < high:
                byte, end = keys[low][depth], low + 1
                while end < high and keys[end][depth] == byte:
                    end += 1
                children.append((byte + 1, low, end))
                low = end
            if not children:
                continue
            while check[free] != -1:
                free += 1
            first = children[0][0]
            slot = tried = free if len(children) == 1 else max(free, crowded)
            while any(check[slot - first + code] != -1 for code, _, _ in children):
                slot += 1
            if slot > tried + 64:
                crowded = slot - 64
            base[node] = slot - first
            for code, start, end in children:
                check[base[node] + code] = node
                todo.append((base[node] + code, start, end, depth + 1))
        used = max(i for i, parent in enumerate(check) if parent != -1) + 258
        self.base = np.array(base[:used], np.int32)
        self.check = np.array(check[:used], np.int32)
        self.value = np.array(value[:used], np.int32)

    def matches(self, codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(start, piece) of the pieces found at ``starts``, for each length from one byte on.

        ``codes`` holds byte + 1, and 0 after each word, where no piece goes on.
        """
        at, node, found = starts, np.zeros(len(starts), np.int32), []
        while len(at):
            child = self.base[node] + codes[at + len(found)]
            ok = np.flatnonzero((self.check[child] == node) & (child != 0))
            at, node = at[ok], child[ok]
            piece = self.value[node]
            hit = np.flatnonzero(piece >= 0)
            found.append((at[hit], piece[hit]))
        return found


class PieceLattice:
    """The lattices of a batch of words.

    ``log_scores`` are by piece. A character that is no piece of its own gets an edge with
    ``unknown_score`` and piece -1, so that every word has a path.
    """

    def __init__(self, trie: PieceTrie, log_scores: np.ndarray, unknown_score: float, words: list[bytes]):
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        self.codes = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int32) + 1
        self.ends = np.cumsum(lengths + 1, dtype=np.int32) - 1
        self.begins = self.ends - lengths
        self.codes[self.ends] = 0
        chars = self._character_starts()
        width = np.zeros(len(self.codes) + 1, np.int32)
        width[chars] = np.diff(chars, append=len(self.codes))
        last = self.ends[lengths > 0] - 1
        while len(last):  # a word's last character ends before the separator
            open_ = width[last] == 0
            width[last[~open_]] = self.ends[np.searchsorted(self.ends, last[~open_])] - last[~open_]
            last = last[open_] - 1
        starts, ends, pieces, alone = [], [], [], np.zeros(len(self.codes), bool)
        for length, (start, piece) in enumerate(trie.matches(self.codes, chars), 1):
            if length <= 4:
                alone[start[width[start] == length]] = True
            starts.append(start)
            ends.append(start + np.int32(length))
            pieces.append(piece)
        lost = chars[~alone[chars]]
        start = np.concatenate([*starts, lost])
        end = np.concatenate([*ends, lost + width[lost]])
        piece = np.concatenate([*pieces, np.full(len(lost), -1, np.int32)])
        step = end - np.repeat(self.begins, lengths + 1)[start]
        order = np.argsort((step.astype(np.int64) << 32) + end, kind="stable")
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        self.score = np.where(self.piece >= 0, log_scores[self.piece], unknown_score)
        self.heads = np.flatnonzero(np.diff(self.end, prepend=-1))
        self.steps = np.append(np.flatnonzero(np.diff(step[order[self.heads]], prepend=-1)), len(self.heads))

    def _character_starts(self) -> np.ndarray:
        """Where characters start. A continuation byte without a lead byte counts as one."""
        byte = self.codes - 1
        if byte.max(initial=0) < 0x80:
            return np.flatnonzero(self.codes).astype(np.int32)
        follows = (byte >= 0x80) & (byte < 0xC0)
        inner = np.zeros(len(byte), bool)
        for back, lead in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            led = follows[back:] & (byte[:-back] >= lead)
            for between in range(1, back):
                led &= follows[between:len(byte) - back + between]
            inner[back:] |= led
        return np.flatnonzero((self.codes > 0) & ~inner).astype(np.int32)

    def _recurse(self, combine: np.ufunc, back: np.ndarray | None = None) -> np.ndarray:
        """Each node's value from its edges: ``combine`` over start value plus edge score."""
        total = np.zeros(len(self.codes))
        bounds = np.append(self.heads, len(self.end))
        for first, last in zip(self.steps[:-1], self.steps[1:], strict=True):
            low, high = bounds[first], bounds[last]
            heads = bounds[first:last] - low
            reached = total[self.start[low:high]] + self.score[low:high]
            best = combine.reduceat(reached, heads)
            total[self.end[bounds[first:last]]] = best
            if back is not None:
                edge = np.flatnonzero(reached == np.repeat(best, np.diff(np.append(heads, high - low))))
                back[self.end[low + edge]] = low + edge
        return total

    def log_likelihoods(self) -> np.ndarray:
        """Per word, the log of the summed probability of all its segmentations."""
        return np.where(self.ends > self.begins, self._recurse(np.logaddexp)[self.ends], 0.0)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The edges of each word's best segmentation in order, and the word of each.

        Of equal paths, the one whose last piece is longer wins."""
        back = np.zeros(len(self.codes), np.int64)
        self._recurse(np.maximum, back)
        word = np.flatnonzero(self.ends > self.begins)
        at = self.ends[word]
        words, edges = [], []
        while len(word):
            edge = back[at]
            words.append(word)
            edges.append(edge)
            at = self.start[edge]
            left = at > self.begins[word]
            word, at = word[left], at[left]
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, edge = np.concatenate(words), np.concatenate(edges)
        order = np.lexsort((self.start[edge], word))
        return edge[order], word[order]
