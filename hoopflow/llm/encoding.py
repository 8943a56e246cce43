"""Token ids of whole texts, each distinct word encoded once per task.

Public BPE vocabularies never merge across the border between a word and the
single space after it, nor between letters and the marks beside them. Texts are
therefore cut at such spaces and their ids joined from those of their words,
which a bounded cache remembers. Texts where a space touches other white space
are encoded in one piece.
"""

from __future__ import annotations

import codecs
import ctypes
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 1
END = array("I", [END_ID]).tobytes()
# Letters that have one form only and whose lower case is one letter too.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f" ?[{LETTERS}]+")
_MARKS = "[!#$%&()*+,./:;=?@^~-]+"
_PARTS = re.compile(rf" ?[{LETTERS}]+|{_MARKS}|\n")
# In a list of words between zero characters: those of letters alone, and those with marks behind the letters.
_RUNS = re.compile(rf"(?<=\0) ?[{LETTERS}]+(?=\0)")
_ENDED = re.compile(rf"(?<=\0)( ?[{LETTERS}]+)({_MARKS})(?=\0)")
# White space other than spaces and line feeds; the zero character marks cuts.
_RARE_SPACE = re.compile("[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BESIDE_SPACE = re.compile(r"\s | \s|\0")


def odd_spaces(text: str) -> bool:
    """Whether white space stands beside a space or at an end of ``text``, so
    that its words can't be encoded apart."""
    beside = "  " in text or " \n" in text or "\n " in text or text[:1].isspace() or text[-1:].isspace()
    return beside or (_RARE_SPACE.search(text) is not None and _BESIDE_SPACE.search(text) is not None)


def words_of(text: str) -> list[str]:
    """The words of a text without odd spaces, each with the space before it."""
    return text.replace(" ", "\0 ").split("\0")


class WordEncoder:
    """Encodes texts to ids held as little-endian unsigned 32-bit integers, as
    the vocabulary's tokenizer does when it adds no special tokens. The cache
    starts afresh when it holds ``capacity`` words."""

    def __init__(self, path: str, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.space = self._spelled(" a")[:-1]
        self.folds = self._spelled("A") == "a"
        letters = [chr(code) for code in range(256) if _WORD.fullmatch(chr(code))]
        signs = {byte: sign for letter in letters for byte, sign in zip(letter.encode(), self._spelled(letter)) if not self.folds or letter.islower()}
        self.signs = "".join({**signs, ord(" "): self.space}.get(byte) or "\n" for byte in range(256))

    def _spelled(self, text: str) -> str:
        """How the vocabulary writes ``text``, one sign for each byte."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _merged(self, runs: list[str]) -> Iterator[bytes]:
        """The ids of runs of letters, straight from the vocabulary's merges."""
        text = "\n".join(runs)
        text = text.lower() if self.folds else text
        text = text if self.space else text.replace(" ", "")
        for run in codecs.charmap_decode(text.encode(), "strict", self.signs)[0].split("\n"):
            yield array("I", [token.id for token in self.model.tokenize(run)]).tobytes()

    def direct(self, texts: list[str]) -> list[bytes]:
        """The ids of each text encoded in one piece."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``. What isn't sure to split is encoded
        in one piece."""
        known, cut, whole = self.known, {}, []
        listed = "\0".join(["", *words, ""])
        runs, ended = _RUNS.findall(listed), _ENDED.findall(listed)
        for word in words.difference(runs, map("".join, ended)):
            parts = _PARTS.findall(word)
            if parts and "".join(parts) == word and "\n\n" not in word:
                cut[word] = parts
            else:
                whole.append(word)
        parts = set(chain.from_iterable(chain(ended, cut.values()))).difference(runs, known)
        more = [part for part in parts if part[-1].isalpha()]
        runs += more
        whole += parts.difference(more)
        known.update(zip(whole, self.direct(whole)))
        known.update(zip(runs, self._merged(runs)))
        known.update([(letters + marks, known[letters] + known[marks]) for letters, marks in ended])
        known.update([(word, b"".join([known[part] for part in parts])) for word, parts in cut.items() if len(parts) > 1])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        odd = [at for at, text in enumerate(texts) if odd_spaces(text)]
        found = dict(zip(odd, self.direct([texts[at] for at in odd])))
        # Each word keeps the space before it.
        marked = [text.replace(" ", "\0 ") for at, text in enumerate(texts) if at not in found]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(distinct).difference(self.known)
        if len(self.known) + len(new) > self.capacity:
            self.known.clear()
            new = set(distinct)
        self._learn(new)
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(words.indices)
        _, places, body = ids.buffers()
        ends = np.frombuffer(places, np.int64)[cut.offsets.to_numpy()].tolist()
        own = (body[start:end].to_pybytes() for start, end in pairwise(ends))
        return [found[at] if at in found else next(own) for at in range(len(texts))]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path)


def _return_memory() -> None:
    """Give memory that is free inside this process back to the system."""
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return the memory that earlier tasks left in this worker before ``task``
    begins, and its own when it is over: Spark keeps workers for later stages,
    and idle ones would hold it."""

    @wraps(task)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _return_memory()
        try:
            yield from task(batches)
        finally:
            _return_memory()

    return run


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
