"""Token ids of whole texts with a vocabulary file of the tokenizers library.

The vocabulary drops white space and never joins characters across it, so a text's ids are those of its
pieces between blanks, in order. Most pieces repeat: each worker keeps the ids of those it has met, in
tables of bounded size.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Entries that a worker's tables hold before they start anew.
CACHED_PIECES, CACHED_WORDS = 700_000, 1_000_000

#: Unseen words that are encoded as one text.
JOINED_WORDS = 1000
#: Letters before this one are Latin, Greek or Cyrillic and stay single letters in the vocabulary's normal form.
BEYOND_CYRILLIC = "\u0530"


def vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, to be sent to the executors; by default that in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        suffix = json.loads(vocabulary)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters only: many are encoded as one text and parted after the ids that end a word."""
        out = []
        for k in range(0, len(words), JOINED_WORDS):
            (raw,) = self._ids([" ".join(words[k : k + JOINED_WORDS])])
            ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(raw, "<u4")]) + 4).tolist()
            out += [raw[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def _learn(self, missing: set[str]) -> None:
        """Ids of new pieces. A plain word with ASCII punctuation after it is put together from those of both, as case
        doesn't matter to the vocabulary. Other scripts stay, as do a capital sigma, whose lower form depends on its
        place, and a dotted capital I, which becomes a letter and a mark."""
        known, parts, others = self.words, [], []
        for piece in missing:
            word = piece.rstrip(string.punctuation)
            if word.isalpha() and (word.isascii() or max(word) < BEYOND_CYRILLIC and "Σ" not in word and "İ" not in word):
                parts.append((piece, word.lower(), piece[len(word) :]))
            else:
                others.append(piece)
        words = list({word for _, word, _ in parts if word not in known})
        known.update(zip(words, self._word_ids(words)))
        rest = [x for x in {*others, *(tail for _, _, tail in parts)} if x not in known]
        known.update(zip(rest, self._ids(rest)))
        self.pieces.update((piece, known[word] + known[tail] if tail else known[word]) for piece, word, tail in parts)
        self.pieces.update((piece, known[piece]) for piece in others)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        missing = set().union(*split).difference(self.pieces)
        if missing:
            self._learn(missing)
        get = self.pieces.__getitem__
        return [b"".join(map(get, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """This worker's encoder, kept for its later tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(vocabulary)


def batches(texts: list[str | None], chars: int = 1 << 19) -> list[range]:
    """Runs of indexes whose texts have about ``chars`` characters together."""
    out, start, size = [], 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            out.append(range(start, i + 1))
            start, size = i + 1, 0
    if start < len(texts):
        out.append(range(start, len(texts)))
    return out
