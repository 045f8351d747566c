"""Token ids of whole texts, with each different word encoded once."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

#: Signs that the tokenizer parts from a letter before them.
_SIGNS = ".,;:!?%#*$&"
#: Words remembered, and the longest of them.
_MOST_WORDS, _LONGEST = 800_000, 64
#: Letters below this one are composed and have one lower-case form each.
_LATIN_END = "\u0180"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """How the tokenizer's pre-tokenizer spells each letter, for str.translate."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        self[letter] = spelled = "".join(part for part, _ in self.spell(chr(letter)))
        return spelled


class TextTokens(dict):
    """Encodes texts as little-endian unsigned 32-bit ids.

    For tokenizers that drop white space and never join characters across it:
    there the ids of a text are those of its words one after another. Words
    repeat, so their ids are remembered; the memory is emptied when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)
        # where a lower-case word of letters stays whole, its ids come straight from the model
        self.whole = all(self._model_ids(w) == self._ids(w) for w in ("a", "tokenization", "straße", "élève", "señorıta"))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def _ids(self, word: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _model_ids(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.translate(self.letters))])

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_SIGNS)
        if core != word and core and core[-1].isalpha() and core[-1] != "İ":  # its lower case ends in a mark
            ids = self[core] + self[word[len(core):]]
        elif self.whole and word.isalpha() and max(word) < _LATIN_END and "İ" not in word:
            low = word.lower()
            ids = self[low] if low != word else self._model_ids(word)
        else:
            ids = self._ids(word)
        if len(word) <= _LONGEST:
            if len(self) >= _MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids


_OPEN: dict[str, TextTokens] = {}


def text_tokens(path: str) -> TextTokens:
    """The encoder of a tokenizer file, kept by the Python worker for later tasks."""
    if path not in _OPEN:
        _OPEN[path] = TextTokens(path)
    return _OPEN[path]
