"""The ids of a word vocabulary for many texts at once.

The words of all texts are cut by a table of character kinds and compared by
their hashes, so Python looks at each different word once. Those that a task
meets for the first time are merged by the tokenizers library.
"""

import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from roadflow.llm.word_bpe import REMEMBERED_WORDS, WordBpe
from roadflow.llm.word_hashes import FACTOR, mix, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
CHARACTERS = 0x110000
APOSTROPHE = ord("'")
#: What an apostrophe that begins a word takes with it.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of each character."""
    every = "".join(map(chr, range(CHARACTERS)))
    kinds = np.full(CHARACTERS, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


@lru_cache(maxsize=1)
def character_numbers() -> np.ndarray:
    """A random number for each character."""
    return mix(np.arange(1, CHARACTERS + 1, dtype=np.uint64) * FACTOR)


def word_edges(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of letters, a single digit, a run of other characters, or an apostrophe with its ending."""
    kinds = character_kinds()[codes]
    edge = np.ones(len(codes) + 1, bool)
    edge[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    marks = np.flatnonzero((codes == APOSTROPHE) & edge[:-1])
    for ending in ENDINGS:
        at = marks[marks + len(ending) < len(codes)]
        for place, letter in enumerate(ending, 1):
            at = at[codes[at + place] == ord(letter)]
        edge[at + 1] = False
        edge[at + 1 + len(ending)] = True
    edges = np.flatnonzero(edge)
    words = kinds[edges[:-1]] != SPACE
    return edges[:-1][words], edges[1:][words]


class QuickBpe(WordBpe):
    def __init__(self, path: str):
        super().__init__(path)
        self.model = Tokenizer.from_file(path).model

    def word_ids(self, word: str) -> bytes:
        symbols = "".join(map(self.characters.__getitem__, word.encode("utf-8", "surrogatepass")))
        return array("i", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        marked = {i: self.encode(text) for i, text in enumerate(texts) if text and self.any_mark.search(text)}
        plain = ["" if not text or i in marked else text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ") for i, text in enumerate(texts)]
        plain = [text.lower() for text in plain]
        together = "\n".join(plain)
        codes = np.frombuffer(together.encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum([0, *(len(text) + 1 for text in plain)])
        out = [np.zeros(0, np.int32)] * len(texts)
        if len(codes):
            starts, ends = word_edges(codes)
            _, first, word = np.unique(span_hashes(codes, starts, ends, character_numbers()), return_index=True, return_inverse=True)
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            found = [self.known[together[a:b]] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            sizes = np.array([len(x) // 4 for x in found], np.int64)
            ids, own = np.frombuffer(b"".join(found), np.int32), sizes[word]
            before = np.concatenate([[0], np.cumsum(own)])
            ids = ids[np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], own) + np.arange(before[-1])]
            bounds = before[np.searchsorted(starts, begin)].tolist()
            out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        return [marked.get(i, x) for i, x in enumerate(out)]


@lru_cache(maxsize=2)
def load_quick_bpe(path: str) -> QuickBpe:
    return QuickBpe(path)
