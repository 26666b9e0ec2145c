"""Encoding each distinct chunk of text once.

Tokenizers cut a text into words and punctuation before they look for tokens,
so a text can be cut at the same places and equal chunks be encoded once. Texts
with white space beyond blank, tab and line feed, where vocabularies differ,
stay whole."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

#: Cuts lie before white space that follows another character, and between a
#: Latin letter and ASCII punctuation other than the apostrophe.
CHUNK = re.compile(r"[ \t\n]*[A-Za-z]++(?=[!-&(-/:-@\[-`{-~])|[ \t\n]*[^ \t\n]+|[ \t\n]+")
OTHER_SPACE = re.compile(r"[^\S \t\n]")
#: A vocabulary entry that spans a cut. With one, texts must stay whole.
SPANS_A_CUT = re.compile(r"[^ \t\n][ \t\n]|[A-Za-z][!-&(-/:-@\[-`{-~]")
MOST_KEPT = 350_000


class ChunkCache:
    """What ``make`` gives for each distinct chunk. Results used since the last
    ``most`` new ones stay, so rare chunks go and frequent ones are made once."""

    def __init__(self, make: Callable[[list[str]], Iterable], cut: bool = True, most: int = MOST_KEPT):
        self.make, self.cut, self.most = make, cut, most
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def split(self, text: str) -> list[str]:
        return CHUNK.findall(text) if self.cut and not OTHER_SPACE.search(text) else [text] if text else []

    def of(self, texts: list[str]) -> list[list]:
        """For each text, the results of its chunks in order."""
        chunks = [self.split(t) for t in texts]
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        missing = set(chain.from_iterable(chunks)) - self.recent.keys()
        known = missing & self.older.keys()
        self.recent.update((c, self.older[c]) for c in known)
        new = list(missing - known)
        self.recent.update(zip(new, self.make(new), strict=True))
        return [list(map(self.recent.__getitem__, c)) for c in chunks]
