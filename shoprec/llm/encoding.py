"""Whole-text token ids from public tokenizer files, with repeated words encoded once per worker.

The libraries split a text into words before they merge bytes, so the ids of a text are
the ids of its words in order. A worker keeps the ids of words it has met. Texts with
characters on which Python's and the library's word splitting could differ, and
tokenizers of another build, go to the library whole.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

#: Words a worker keeps; later new words are encoded each time they occur.
KEPT_WORDS = 800_000

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Anything but plain white space, ASCII and Latin-1 letters; also the opening of a special token.
_UNUSUAL = re.compile(rf"[^\t\n\r -~{_LETTER}]|<\|")
#: The published split of the byte-level tokenizer, for the characters above.
_BYTE_LEVEL = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")


def _splitter(config: dict):
    """How a text falls apart into units that are encoded independently, or None if unknown."""
    before, split = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if config["model"].get("type") != "BPE":
        return None
    if before is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        return _BYTE_LEVEL.findall
    steps = [step["type"] for step in (before or {}).get("normalizers", [])]
    first = (split.get("pretokenizers") or [{}])[0]
    if steps == ["NFC", "Replace", "Lowercase"] and first.get("behavior") == "Removed" and first.get("invert"):
        return lambda text: text.lower().split()  # white space always ends a word and is dropped
    return None


class JsonTokenizer:
    """Ids of whole texts, as ``tokenizers`` gives them without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._split = _splitter(json.loads(self._library.to_str()))
        self._words: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        found = self._library.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        owner = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
        ends = (np.searchsorted(owner, np.arange(len(words) + 1)) * 4).tolist()
        return {word: ids[ends[i]:ends[i + 1]] for i, word in enumerate(words)}

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._split is None or _UNUSUAL.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = self._split(text)
        found = list(map(self._words.get, words))
        if None in found:
            new = self._encode_words(list({w for w, ids in zip(words, found) if ids is None}))
            if len(self._words) < KEPT_WORDS:
                self._words.update(new)
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4


class ModelTokenizer:
    """Ids of whole texts, as ``sentencepiece`` gives them."""

    def __init__(self, path: str):
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_file=path)

    def ids(self, text: str) -> bytes:
        return np.array(self._library.encode(text), dtype="<u4").tobytes()

    def count(self, text: str) -> int:
        return len(self._library.encode(text))


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` or ``.model`` file, loaded once per worker process."""
    return ModelTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
