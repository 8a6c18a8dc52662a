"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_GAP = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=\S\n)(?=\S)")
#: Latin letters end here in Unicode. What a tokenizer makes of them does not depend on their neighbours.
_LATIN_END = 0x250
#: Longer pieces, such as text without spaces, rarely repeat and are not remembered.
LONGEST_KNOWN = 64


class _Pieces(dict):
    """Ids of pieces as bytes; those of a piece not seen before are worked out on first use.

    The library spends most of its time on bringing a piece into the form that its model
    reads. For words of Latin letters this form is put together from that of each letter,
    as the tokenizer itself gave it, and the model is called directly. What follows the
    word from an ASCII digit or sign on is encoded by itself.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.older: dict[str, bytes] = {}
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        latin = [c for c in map(chr, range(_LATIN_END)) if c.isalpha()]
        forms = {c: form[0] for c in latin if len(form := self._forms(c)) == 1}
        space = self._forms(" a")[0].removesuffix(self._forms("a")[0])
        self._letters = str.maketrans(forms | {" ": space})
        self._word = re.compile("( ?[" + "".join(forms) + r"]+)([!-@\[-`{-~].*)?", re.DOTALL)
        every = " " + "".join(forms)
        if self._forms(every) != [every.translate(self._letters)]:
            self._word = re.compile(r"(?!)")  # letters do change with their neighbours

    def _forms(self, text: str) -> list[str]:
        """What the model reads of a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [form for form, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            word = self._word.fullmatch(piece)
            if word and word[2]:
                found = self[word[1]] + self[word[2]]
            else:
                ids = self._tokenizer.encode(piece, add_special_tokens=False).ids if word is None else self._word_ids(piece)
                found = b"".join([i.to_bytes(self.width, "little") for i in ids])
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = found
        return found

    def _word_ids(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word.translate(self._letters))]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    A text is cut before each space or line end that follows a visible character, and after
    a line end between two of them. Tokenizers that split text at white space before
    merging never join characters across such a cut, so the ids of the pieces, put
    together, are those of the whole text. Words repeat, and
    most pieces are found in memory. When it holds ``most_pieces``, those that were not
    used since it was last full are forgotten.
    """

    def __init__(self, tokenizer_file: str, most_pieces: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core already runs a task
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        self._known = _Pieces(tokenizer)
        self._most = most_pieces
        self.dtype = np.dtype(f"<u{self._known.width}")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned integers; none for NULL."""
        if not text:
            return b""
        known = self._known
        if len(known) > self._most:
            known.older = dict(known)
            known.clear()
        if "\0" in text or _GAP.search(text):
            pieces = _CUT.split(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join([known[piece] for piece in pieces])


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of a file, kept for the tasks that the same worker process runs later."""
    return PieceEncoder(tokenizer_file)
