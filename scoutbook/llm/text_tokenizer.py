"""Tokenizer files applied to many texts with a memo of words.

A space between two non-space characters always begins a new pre-token of the supported
vocabularies, so a text's tokens are those of its space-separated words, each with its leading
space.  Words repeat a lot; each worker keeps the ids of those it met and hands only new ones to
the tokenizers library.  Texts where the cut is not safe go to the library whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

#: Words a worker keeps before it starts afresh.
MEMO_WORDS = 1_000_000
#: Texts handed to the library at once.
BATCH = 64

#: Words of ASCII and Latin letters are cut into pre-tokens here; all others by the library.
SIMPLE = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
LETTERS, SIGNS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-/:-@\[-`{-~]+"
#: Pre-tokens of vocabularies that keep white space, and of those that drop it.
KEEPING = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?{LETTERS}| ?[0-9]+| ?{SIGNS}|\s+(?!\S)|\s+")
DROPPING = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|{LETTERS}|[0-9]|{SIGNS}")


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
SPACE = chr(BYTE_LETTERS[0x20])

_loaded: dict[str, TextTokenizer] = {}


def tokenizer_version(spec: str) -> str:
    """Digest that names a tokenizer definition, for keys of stored results."""
    return hashlib.sha256(spec.encode()).hexdigest()


def worker_tokenizer(spec: str, version: str) -> TextTokenizer:
    """The tokenizer of a definition, loaded once per Python worker."""
    if version not in _loaded:
        _loaded.clear()
        _loaded[version] = TextTokenizer(spec)
    return _loaded[version]


class WordIds(dict):
    """Token ids of words as bytes, found when first asked for.

    None stands for a word that does not encode alone as it does in its text.
    """

    def __init__(self, library, keeps_space: bool):
        super().__init__()
        self.library, self.keeps_space = library, keeps_space
        self.pre_tokens = (KEEPING if keeps_space else DROPPING).findall

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self._find(word)
        return ids

    def _find(self, word: str) -> bytes | None:
        if self.keeps_space and word[:1] == " " and word[1:2].isspace():
            return None
        if not SIMPLE.fullmatch(word):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if not self.keeps_space:
            word = word.lower()
        parts = self.pre_tokens(word)
        if parts != [word]:
            return b"".join([self[p] for p in parts])
        if not word.isascii() or word.isspace():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        elif word[0] == " ":
            word = SPACE + word[1:]
        return array("I", [t.id for t in self.library.model.tokenize(word)]).tobytes()


class TextTokenizer:
    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        definition = json.loads(spec)
        text = json.dumps([definition.get("pre_tokenizer"), definition.get("normalizer")])
        # Byte-level cutting keeps a word's leading space; the other kind drops white space.
        self.keeps_space = '"use_regex": true' in text and '"add_prefix_space": false' in text
        drops_space = '"behavior": "Removed"' in text and '"invert": true' in text and "[^\\\\s" in text
        self.added = [t["content"] for t in definition.get("added_tokens", [])]
        self.by_word = bool(self.added) and (self.keeps_space or drops_space)
        self.memo = WordIds(self.library, self.keeps_space)

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), BATCH):
            out += [array("I", e.ids).tobytes()
                    for e in self.library.encode_batch_fast(texts[i:i + BATCH], add_special_tokens=False)]
        return out

    def _whole(self, text: str) -> bool:
        """Whether the text must reach the library uncut."""
        return (not self.by_word or "  " in text or text.endswith(" ") or "\0" in text
                or any(a in text for a in self.added))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        ids_of = self.memo.__getitem__
        out: list[bytes] = [b""] * len(texts)
        whole = []
        for i, t in enumerate(texts):
            if not t:
                continue
            if self._whole(t):
                whole.append(i)
                continue
            ids = list(map(ids_of, t.replace(" ", "\0 ").split("\0") if self.keeps_space else t.split(" ")))
            if None in ids:
                whole.append(i)
            else:
                out[i] = b"".join(ids)
        for i, ids in zip(whole, self._library_ids([texts[i] for i in whole])):
            out[i] = ids
        return out
