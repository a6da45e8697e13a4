"""Token ids of texts by a public tokenizer, word by word."""

from __future__ import annotations

import os
from functools import lru_cache

from tokenizers import Tokenizer

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _byte_names() -> list[str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters stand for themselves, the others for 256 and on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


#: Latin letters that need no normalising, beyond folding, and how the vocabulary writes them
_LATIN = {c: "".join(_byte_names()[b] for b in chr(c).lower().encode())
          for c in (*range(97, 123), *range(0xC0, 0x100)) if c not in (0xD7, 0xF7)}
_LETTERS = "".join(map(chr, _LATIN))


class WordTokens(dict):
    """Ids of words as bytes, little-endian unsigned 32-bit each, by a byte-level tokenizer that folds case, drops white space and
    joins neither it nor punctuation with letters.

    Every word is encoded when it is first met and remembered, but for the full stops and commas behind it; once ``most`` words
    are known, further ones are encoded each time."""

    def __init__(self, definition: str, most: int = 1_000_000):
        super().__init__()
        # tasks already use all cores
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core, text = word.rstrip(b".,"), word.decode()
        if core and len(core) < len(word) and text[len(text) - len(word) + len(core) - 1] in _LETTERS:
            ids = self[core] + self[word[len(core):]]
        else:
            if text.strip(_LETTERS):
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            else:  # one run of letters: the model's own business
                found = [token.id for token in self.model.tokenize(text.translate(_LATIN))]
            ids = b"".join([i.to_bytes(4, "little") for i in found])
        if len(self) < self.most:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are told apart by case
            data = data.translate(_FOLD)
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One encoder per worker, kept from task to task."""
    return WordTokens(definition)
