"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space and never join what it separates, a
text's ids are those of its words in a row.  Words repeat far more often
than texts, so a worker keeps the ids of the words that it has met.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from aeriform.llm.common import runs_of

#: Words that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED = 400_000
#: Characters split into words at once.
SPLIT_CHARS = 1_000_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the workers."""
    return Path(path).read_text(encoding="utf-8")


#: Latin letters up to here keep their form under Unicode's composing normaliser.
LAST_PLAIN = "\u024f"
#: Byte-level vocabularies show bytes without a printable Latin-1 character as those from 256 on.
SHOWN = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder:
    """Encodes texts by a tokenizer whose words end at white space."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids, self.starts = array("I"), array("q", [0, 0])

    def _learn(self, word: str) -> int:
        """Remember a word's ids and return its number.

        Letters that have no other normal form skip the text normaliser,
        which would only lower them; a full stop or comma after them is a
        word of its own.
        """
        core, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        if not core.isalpha() or max(core) > LAST_PLAIN or "\u0130" in core:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif mark:
            ids = []
            for part in (core, mark):
                k = self.known[part] if part in self.known else self._learn(part)
                ids += self.ids[self.starts[k] : self.starts[k + 1]]
        else:
            shown = core.lower()
            if not shown.isascii():
                shown = shown.encode().decode("latin-1").translate(SHOWN)
            ids = [t.id for t in self.model.tokenize(shown)]
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        number = self.known[word] = len(self.starts) - 2
        return number

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if len(self.known) > REMEMBERED:
            self._forget()
        for word in set(words) - self.known.keys():
            if word not in self.known:
                self._learn(word)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts = np.frombuffer(self.starts, np.int64)
        counts = starts[at + 1] - starts[at]
        before = np.cumsum(counts) - counts
        ids = np.frombuffer(self.ids, np.uint32)
        return ids[np.repeat(starts[at] - before, counts) + np.arange(counts.sum())], counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers."""
        pieces, owner = [], []
        for i, text in enumerate(texts):
            start = 0
            while len(text) - start > SPLIT_CHARS and (cut := text.find(" ", start + SPLIT_CHARS)) > 0:
                pieces.append(text[start:cut])
                owner.append(i)
                start = cut
            pieces.append(text[start:])
            owner.append(i)
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for a, b in runs_of(pieces, SPLIT_CHARS):
            split = [p.replace("\n", " ").split(" ") for p in pieces[a:b]]
            ids, counts = self._encode_words([w for words in split for w in words])
            word_ends = np.cumsum([len(words) for words in split])
            ends = np.concatenate([[0], np.cumsum(counts)])[word_ends]
            for i, part in zip(owner[a:b], np.split(ids, ends[:-1]), strict=True):
                found[i].append(part)
        return [parts[0] if len(parts) == 1 else np.concatenate(parts) for parts in found]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder; tasks that follow one another share it."""
    return WordEncoder(tokenizer_json)
