"""Public tokenizer files: read once where the job starts, used word by word inside tasks.

The content of a file travels with the task, so executors need no access to
the folder it came from.  Texts repeat their words, so each task encodes a
word once and then looks it up; a cache that reaches its limit starts afresh.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np

CACHED_WORDS = 1_000_000  # whose number of tokens a process keeps, about 200 MB
CACHED_IDS = 300_000      # words whose token ids a process keeps; idle processes hold on to them
CACHED_PARTS = 500_000    # the same for parts of words, which are shorter

_LOADED: dict[str, object] = {}


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of tokenizer file ``name`` in ``folder``, or else in $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def once(content: bytes, kind: str, build: Callable):
    """What ``build`` makes of a tokenizer file, kept by a Python process from task to task."""
    key = kind + hashlib.md5(content).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = build()
    return _LOADED[key]


def bpe(content: bytes):
    """The tokenizer of a ``tokenizers`` JSON file, loaded once in each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core already
    from tokenizers import Tokenizer
    return once(content, "bpe", lambda: Tokenizer.from_str(content.decode("utf-8")))


def pieces(content: bytes):
    """The processor of a ``sentencepiece`` model file, loaded once in each Python process."""
    import sentencepiece
    return once(content, "pieces", lambda: sentencepiece.SentencePieceProcessor(model_proto=content))


class WordTable(dict):
    """Maps a word (bytes) to its token ids as little-endian 32-bit numbers.

    ``encode`` turns a list of strings into lists of ids.  Fits tokenizers
    that never join characters across white space.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encode = encode

    def learn(self, documents: list[list[bytes]]) -> None:
        """Encode the words of some documents that are not in the table yet."""
        if len(self) > CACHED_IDS:
            self.clear()
        new = [word for word in set().union(*documents) if word not in self]
        if new:
            self.update(zip(new, (np.array(x, "<u4").tobytes() for x in self.encode([w.decode("utf-8") for w in new]))))

    def ids(self, words: list[bytes]) -> bytes:
        """The ids of all ``words`` of a learnt document, one after another."""
        return b"".join(map(self.__getitem__, words))


def word_table(content: bytes, encode: Callable[[list[str]], list[list[int]]]) -> WordTable:
    """The word table of a vocabulary, kept by a Python process from task to task."""
    return once(content, "words", lambda: WordTable(encode))


def blocks(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in blocks of about ``chars`` characters, which bounds what a task splits at once; null becomes empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


#: Texts of these characters alone are parted finely, others at blanks only.
LATIN = re.compile(r"[\t\n\r -~\u00a0-\u024f\u2010-\u2027]*")
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"  # all letters and numbers among them
#: How the common byte-level vocabularies part such a text before they merge bytes.
PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")
#: A byte-level vocabulary always starts a new part at a single blank between two other characters.
BLANK = re.compile(r"(?<=\S)(?= \S)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {byte: chr(byte) for byte in seen} | {byte: chr(256 + i) for i, byte in enumerate(sorted({*range(256)} - {*seen}))}


class PartTable(dict):
    """Maps the parts of texts to their token ids, as little-endian 32-bit numbers, and learns new ones as they come."""

    def __init__(self, content: bytes):
        super().__init__()
        self.tokenizer, rules = bpe(content), json.loads(content)
        before = rules["pre_tokenizer"] or {}
        # Parts may be encoded one by one only if the vocabulary parts texts in just this way.
        self.parted = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not (
            before.get("add_prefix_space") or rules["normalizer"] or (rules["truncation"] or rules["padding"]))
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()

    def ids(self, text: str) -> bytes:
        """The token ids of a whole text, equal to the tokenizer's own encoding of it without added special tokens."""
        if not self.parted:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > CACHED_PARTS:
            self.clear()
        if "<|" in text or not LATIN.fullmatch(text):
            return b"".join([self.get(part) or self.learn(part) for part in BLANK.split(text)])
        known = self.get
        return b"".join([known(part) or self.learn_plain(part) for part in PARTS.findall(text)])

    def learn(self, part: str) -> bytes:
        """Encode a part that may hold special tokens or several parts of the vocabulary."""
        found = self[part] = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        return found

    def learn_plain(self, part: str) -> bytes:
        """Encode a part by merges alone."""
        letters = part.encode("utf-8").decode("latin-1").translate(self.letters)
        found = self[part] = array("I", [token.id for token in self.merge(letters)]).tobytes()
        return found


def part_table(content: bytes) -> PartTable:
    """The part table of a ``tokenizers`` JSON file, kept by a Python process from task to task."""
    return once(content, "parts", lambda: PartTable(content))
