"""Token ids exactly as a tokenizer file's own library gives them, at a fraction of its time.

A byte-level BPE tokenizer first cuts a text into words, numbers, punctuation
and white space, and encodes each cut on its own.  So the ids of a piece that
starts and ends at such a cut never depend on the text around it, and each
distinct piece has to be encoded only once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: Places where a cut before a space, line break, comma or full stop may fall inside one of the tokenizer's own cuts.
_JOINED = re.compile(r"\s[\s,.]|[^\w\s][,.]|_[,.]|\0")
_DOUBLE_SPACE = re.compile(r"\s\s|\0")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it's printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class _Pieces(dict):
    """Ids of text pieces as bytes, remembered for as long as they fit into ``limit`` entries.

    If ``plain``, pieces whose end might belong together with what follows
    have no ids (None): all but those that end in a letter or digit, and single
    commas and full stops.
    """

    def __init__(self, tokenizer, dtype: str, special: list[str], plain: bool, limit: int):
        super().__init__()
        self.tokenizer, self.dtype, self.special, self.plain, self.limit = tokenizer, dtype, special, plain, limit
        self.cut, self.model, self.letters = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, _byte_letters()

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= self.limit:
            self.clear()
        value = self[piece] = None if self.plain and not (piece[-1:].isalnum() or piece in ("", ",", ".")) else self.ids(piece)
        return value

    def ids(self, piece: str) -> bytes:
        if piece[piece[:1] == " ":].isalpha():  # one word
            found = [token.id for token in self.model(piece.encode().decode("latin-1").translate(self.letters))]
        elif any(token in piece for token in self.special):
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            found = [token.id for word, _ in self.cut(piece) for token in self.model(word)]
        return np.array(found, self.dtype).tobytes()


class TextEncoder:
    """Encodes texts with a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    No begin, end or other special tokens are added; strings of special tokens
    inside a text are treated as the library does by default.  ``dtype`` is the
    numpy type of the ids: two bytes where the vocabulary allows it.
    """

    def __init__(self, path: str):
        self.pieces = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.size, self.encode_whole = model.get_piece_size(), lambda text: model.encode(text, num_threads=1)
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.size, self.encode_whole = tokenizer.get_vocab_size(), lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.dtype = "<u2" if self.size <= 2**16 else "<u4"
        if not path.endswith(".model"):
            parts = json.loads(tokenizer.to_str())
            cut = parts["pre_tokenizer"] or {}
            if parts["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space") and all(
                    not re.search(r"[\s,.]", token["content"]) and not token["lstrip"] and not token["rstrip"] for token in parts["added_tokens"]):
                special = [token["content"] for token in parts["added_tokens"]]
                self.plain = _Pieces(tokenizer, self.dtype, special, True, 600_000)
                self.pieces = _Pieces(tokenizer, self.dtype, special, False, 200_000)

    def encode(self, text: str | None) -> bytes:
        """The whole text's ids as little-endian integers of type ``dtype``; null counts as empty."""
        if not text:
            return b""
        if self.pieces is None:
            return np.array(self.encode_whole(text), self.dtype).tobytes()
        marked = text.replace(" ", "\0 ").replace("\n", "\0\n")
        fine = marked.replace(",", "\0,").replace(".", "\0.").split("\0")
        if not any(pair in text for pair in ("\0", ",,", ",.", ".,", "..")):
            try:
                return b"".join(map(self.plain.__getitem__, fine))
            except TypeError:  # a piece without ids
                pass
        if _DOUBLE_SPACE.search(text):
            return np.array(self.encode_whole(text), self.dtype).tobytes()
        return b"".join(map(self.pieces.__getitem__, marked.split("\0") if _JOINED.search(text) else fine))


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once per Python process."""
    return TextEncoder(path)
