"""Token ids of whole texts, with each distinct word encoded once per process.

The tokenizer files of the ``tokenizers`` library treat words apart, so a text
can be cut at spaces and the ids of its words joined.  How a file may be cut
follows from its settings; a file of any other kind encodes texts whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

#: The longest word worth remembering.
LONGEST = 200

_UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_MARKED = re.compile(r"([A-Za-z]+)([.,;:!?]+)")


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, encoded when first asked for."""

    #: Words remembered by a process, of some 200 bytes each.
    most = 400_000

    def __init__(self, model, before: str):
        super().__init__()
        self.model, self.before = model, before

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.model.encode(self.before + word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class _PlainWords(_Words):
    """Words of a tokenizer that ignores case and takes letters apart from marks.

    A word of ASCII letters is then one piece, which the tokenizer's model
    encodes without the steps before it.
    """

    most = 1_000_000

    def __init__(self, model):
        super().__init__(model, "")
        self.tokenize = model.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST or not word.isascii():
            return super().__missing__(word)
        if word.isalpha():
            ids = [token.id for token in self.tokenize(word.lower())]
            found = pack(f"<{len(ids)}I", *ids)
        elif marked := _MARKED.fullmatch(word):
            found = self[marked[1]] + self[marked[2]]
        else:
            return super().__missing__(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = found
        return found


class TextEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without added special tokens."""

    def __init__(self, path: str):
        self.pieces = path.endswith(".model")
        if self.pieces:
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.cut = _cut(settings)
        self.first = _PlainWords(self.model) if self.cut == "at spaces" and _plain(settings) else _Words(self.model, "")
        self.later = _Words(self.model, " ")

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers; null counts as empty."""
        if not text:
            return b""
        if self.pieces:
            return np.array(self.model.encode(text), "<u4").tobytes()
        if self.cut == "at spaces":
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        if self.cut == "before spaces":
            if _UNEVEN.search(text):
                head, *rest = _BEFORE_SPACE.split(text)
                rest = [word[1:] for word in rest]
            else:
                head, *rest = text.split(" ")
            return self.first[head] + b"".join(map(self.later.__getitem__, rest))
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _cut(settings: dict) -> str:
    """Where texts can be cut without changing their ids."""
    before = settings.get("pre_tokenizer") or {}
    added = settings.get("added_tokens") or []
    if any(a["lstrip"] or a["rstrip"] or a["single_word"] or " " in a["content"] for a in added):
        return "nowhere"
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
        return "nowhere" if settings.get("normalizer") else "before spaces"
    steps = before.get("pretokenizers") or []
    drops_space = steps and steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
    return "at spaces" if drops_space and "\\s" in steps[0]["pattern"].get("Regex", "") else "nowhere"


def _plain(settings: dict) -> bool:
    """Whether words of ASCII letters are lower-cased, and cut from others only where letters end."""
    normalizer = settings.get("normalizer") or {}
    kinds = {n["type"]: n for n in normalizer.get("normalizers", [normalizer]) if n}
    spaces = kinds.pop("Replace", {}).get("pattern", {}).get("Regex", r"\s+") == r"\s+"
    first, *rest = settings["pre_tokenizer"]["pretokenizers"]
    runs = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    bytewise = [(step["type"], step.get("add_prefix_space"), step.get("use_regex")) for step in rest]
    return (
        spaces
        and "Lowercase" in kinds
        and kinds.keys() <= {"NFC", "Lowercase"}
        and re.fullmatch(r"('[a-z]+\|?)*", first["pattern"]["Regex"].removesuffix(runs)) is not None
        and bytewise == [("ByteLevel", False, False)]
        and all(re.search(r"[^\w.,;:!?]", a["content"]) for a in settings.get("added_tokens") or [])
    )


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for ``path``."""
    return TextEncoder(path)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file, so that counts of different versions never mix."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()
