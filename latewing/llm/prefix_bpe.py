"""Byte pair encoding by dynamic programming over prefixes.

The encoding of a prefix ends with exactly one token. Which one it is follows from
the shorter prefixes: token t may follow prefix p if p + t is in the text there and
encoding p's last token together with t gives just these two. Storing the last token
of every prefix therefore stores the encoding of every prefix, and a text that
changes is encoded anew from the change on only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import ahocorasick


#: Above every rank.
NEVER = 1 << 60


class Memo(dict):
    """Results of a function by argument, at most ``limit`` of them.

    When half of that number is new, results not asked for since the last such time go.
    """

    def __init__(self, make: Callable, limit: int = 200_000):
        super().__init__()
        self.make, self.half, self.older = make, limit // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PrefixBPE:
    """Encodings under merge ranks: of neighbours that join into a token, the lowest rank joins first.

    ``ranks`` maps each token, a str, to its rank. Single symbols need no rank. Bytes are
    taken as the symbols of the same number.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        #: Finds every token that ends at a place of a text, the longest first.
        self.endings = ahocorasick.Automaton()
        for token in ranks:
            if len(token) > 1:
                self.endings.add_word(token, (token, len(token)))
        self.endings.make_automaton()
        self.edges = Memo(self._edges, 2 * len(ranks) + 1000)
        self.fits = Memo(lambda pair: self._fits(*pair), 500_000)

    def merge(self, symbols: str, down_to: int = 1) -> list[str]:
        """The tokens of a short sequence, by joining neighbours until ``down_to`` are left."""
        parts = list(symbols)
        while len(parts) > down_to:
            joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            low = min(joined)
            if low == NEVER:
                break
            i = joined.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list, list] | None:
        """What stands at the token's left and right end while it is joined, smallest first.

        Each entry has the rank at which it appears. None: joining never gives the token.
        """
        if len(token) == 1:
            return [(token, -1)], [(token, -1)]
        parts = self.merge(token, 2)
        if len(parts) != 2 or token not in self.ranks:
            return None
        here = [(token, self.ranks[token])]
        return self.edges[parts[0]][0] + here, self.edges[parts[1]][1] + here

    def _fits(self, before: str, token: str) -> bool:
        """Whether encoding ``before + token`` gives these two tokens.

        Follows what meets at the border as ranks rise. The two stay apart if at no time
        joining over the border comes before the next join on either side; of equal
        ranks, the one further left comes first.
        """
        right = self.edges[token]
        if right is None:
            return False
        if not before:
            return True
        left, right = self.edges[before][1], right[0]
        i = j = 0
        while True:
            next_left = left[i + 1][1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1][1] if j + 1 < len(right) else NEVER
            over = self.ranks.get(left[i][0] + right[j][0], NEVER)
            if over < next_left and over <= next_right and over != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def last_tokens(self, text: str, known: list[str] | None = None) -> list[str]:
        """The last token of the encoding of text[:1], text[:2] and so on.

        ``known`` are the last tokens of a beginning of ``text``, which are kept.
        """
        last, fits = list(text), self.fits
        done = -1
        if known:
            last[: len(known)] = known
            done = len(known) - 1
        for end, (token, size) in self.endings.iter(text, max(0, done + 1 - self.longest)):
            if end > done and fits[last[end - size] if end >= size else "", token]:
                last[end] = token
                done = end
        return last

    @staticmethod
    def tokens(last: list[str], end: int | None = None) -> list[str]:
        """The tokens of the prefix of length ``end``, read back from the last tokens."""
        end, found = len(last) if end is None else end, []
        while end:
            found.append(last[end - 1])
            end -= len(found[-1])
        return found[::-1]

    @staticmethod
    def counts(last: list[str], sizes: Mapping[str, int]) -> list[int]:
        """The number of tokens of every prefix, from the empty one on.

        ``sizes`` says for how many tokens each of ``last`` counts.
        """
        found = [0]
        for token in last:
            found.append(found[-len(token)] + sizes[token])
        return found
