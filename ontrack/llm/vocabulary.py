"""Splitting texts into the pieces on which a word-level BPE vocabulary works.

A ``tokenizers`` file whose pre-tokenizer drops white space encodes each
space-separated chunk by itself, so chunks can be encoded once and remembered.
Chunks of plain Latin text are split here with the file's own pattern; all
others go through the library's normalizer and pre-tokenizer.
"""

from __future__ import annotations

import json
import os
import re

import regex
from tokenizers import Tokenizer

# Characters below this one are unchanged by NFC and have settled Unicode classes.
_PLAIN_END = "ɐ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class Pieces:
    """Cuts a chunk without spaces or line feeds into vocabulary pieces.

    ``spec`` is the content of a ``tokenizers`` file.  Its normalizer must be
    NFC, white-space folding and lower-casing, and its pre-tokenizer a pattern
    that leaves white space out, followed by byte characters.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        steps = [s["type"] for s in (parsed["normalizer"] or {}).get("normalizers", [])]
        cut = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cut] != ["Split", "ByteLevel"]:
            raise ValueError("the vocabulary must lower-case texts and drop white space")
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = parsed["model"]
        pattern = cut[0]["pattern"]["Regex"]
        self._pattern = regex.compile(pattern)
        # The same pattern over lower-case ASCII, where letters and digits are plain ranges.
        self._ascii_pattern = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self._bytes = _byte_characters()
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        self._special_pattern = re.compile(f"({names})") if names else None

    def split(self, chunk: str) -> list[str | int]:
        """Pieces in order; a special token's own string comes out as its id."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if self._special_pattern and self._special_pattern.search(chunk):
            parts = self._special_pattern.split(chunk)
            return [x for i, p in enumerate(parts) for x in ([self._special[p]] if i % 2 else self._plain(p))]
        return self._plain(chunk)

    def _plain(self, chunk: str) -> list[str]:
        if not chunk:
            return []
        if chunk.isascii() and chunk.isprintable():
            return self._ascii_pattern.findall(chunk.lower())
        if max(chunk) < _PLAIN_END and chunk.isprintable():
            found = self._pattern.findall(chunk.lower())
            return [p if p.isascii() else p.encode().decode("latin-1").translate(self._bytes) for p in found]
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def chunks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")
