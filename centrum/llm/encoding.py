"""Token ids of whole texts with a public vocabulary file.

A tokenizer that drops white space gives a text the ids of its space-separated
chunks, one after another. Each worker therefore encodes a chunk once and looks
it up afterwards, which is many times faster than encoding running text.
"""

from __future__ import annotations

import re
import struct
from pathlib import Path

import numpy as np

from centrum.llm.worker import kept_in_process

#: Chunks, and words within them, remembered by a worker before it starts afresh; bounds memory, not results.
REMEMBERED = 400_000
REMEMBERED_WORDS = 500_000


class ChunkIds(dict):
    """Little-endian unsigned 32-bit ids, as bytes, of every chunk looked up."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words: dict[str, bytes] = {}
        # visible ASCII and the letters of Western European languages, without apostrophes
        self.plain = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+").fullmatch
        self.pieces = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall
        # the vocabulary spells a letter beyond ASCII as one character for each of its bytes
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {letter: spell(chr(letter))[0][0] for letter in range(0xC0, 0x100)}

    def __missing__(self, chunk: str) -> bytes:
        if self.plain(chunk) and "<|" not in chunk:
            found = b"".join(self.words.get(p) or self.word(p) for p in self.pieces(chunk.lower()))
        else:
            found = np.asarray(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[chunk] = found
        return found

    def word(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.translate(self.spelled)
        found = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        ids = self.words[piece] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class WholeTextIds:
    """The same interface for vocabularies whose ids depend on white space."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)

    def encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def vocabulary_text(path: str) -> str:
    """The vocabulary file's content, read once by the caller and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


def encoder(vocabulary: str):
    """The worker's encoder for a vocabulary file's content."""
    lower_words = r'"end_of_word_suffix":"</w>"' in vocabulary.replace(" ", "") and '"Lowercase"' in vocabulary
    kind = ChunkIds if lower_words else WholeTextIds
    return kept_in_process(f"encoder:{hash(vocabulary)}", lambda: kind(vocabulary))


def id_type(vocabulary: str) -> str:
    """The narrowest unsigned type that holds every id: half the bytes for small vocabularies."""
    import json

    content = json.loads(vocabulary)
    highest = max([*content["model"]["vocab"].values(), *(t["id"] for t in content.get("added_tokens", []))])
    return "<u2" if highest < 2**16 else "<u4"
