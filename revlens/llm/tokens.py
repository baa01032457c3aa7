"""Token ids of whole texts with a public tokenizer file, at the speed of a word lookup.

The byte-level tokenizer never joins characters across the start of a word with its leading
space, so a text's ids are those of its words one after another. Each Python worker encodes
a word once and keeps its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Appended to each document.
END_ID = 2
#: Ids are below 65,536 and kept in two bytes.
ID_TYPE = np.dtype(np.uint16)
#: A worker forgets its words when it has this many.
CACHED_WORDS = 1_000_000
# The Unicode white space characters, as the tokenizer's pattern sees them.
_SPACE = r"\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
#: What may follow a plain word without being joined to it.
_AFTER = _SPACE + ".,;:!?%&*#$|()"
_PLAIN = rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{_AFTER}]|$)"
_OTHER = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_WORD = re.compile(f"{_PLAIN}|{_OTHER}")
_IS_PLAIN = re.compile(_PLAIN)


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's file; by default the 50k byte-level one in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """Encodes texts to ids, two bytes each, without the end id."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the parallelism
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: The names of special tokens part a text before it is cut into words.
        self._special = re.compile("|".join(special) or r"(?!)")
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary doesn't fit two-byte ids")
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _IS_PLAIN.fullmatch(w)]
        if plain:
            # One plain word is one unit of the byte-pair model, which takes it directly.
            spelled = self._bytes.pre_tokenize_str("\n".join(plain))[0][0]
            newline = self._bytes.pre_tokenize_str("\n")[0][0]
            merge = self._tokenizer.model.tokenize
            for word, spelling in zip(plain, spelled.split(newline)):
                self._known[word] = array("H", [t.id for t in merge(spelling)]).tobytes()
        others = [w for w in words if w not in self._known]
        for word, encoded in zip(others, self._tokenizer.encode_batch(others, add_special_tokens=False)):
            self._known[word] = array("H", encoded.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        made = []
        for text in texts:
            if self._special.search(text):
                made.append(array("H", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
                continue
            words = _WORD.findall(text)
            missing = set(words).difference(self._known)
            if len(self._known) + len(missing) > CACHED_WORDS:
                self._known.clear()
                missing = set(words)
            if missing:
                self._learn(list(missing))
            made.append(b"".join(map(self._known.__getitem__, words)))
        return made


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)


def document_ids(texts: list[str | None], path: str) -> list[bytes]:
    """The ids of each text with the end id, two bytes each; a null text is empty."""
    end = np.array([END_ID], dtype=ID_TYPE).tobytes()
    return [ids + end for ids in encoder(path).encode([t or "" for t in texts])]
