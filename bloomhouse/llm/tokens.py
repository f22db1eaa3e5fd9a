"""Token ids of whole texts by a byte-level BPE tokenizer file, for use inside tasks.

The tokenizer is run once for each new word of a task instead of each occurrence: a text is cut at its
single spaces, where this kind of tokenizer always begins a new token, and the words' ids are joined.
"""

import gc
import os
import re
from functools import lru_cache

import numpy as np

#: Words that a worker remembers by default, about 150 MB; further ones are encoded anew in each batch.
REMEMBERED = 800_000
#: Words encoded as one text.
_RUN = 256
_CUT = re.compile(r"(?<=\S)(?= )")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> "Encoder":
    return Encoder(path, remembered)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens.

    A special token that stands in a text, such as <|endoftext|>, gets its own id.  `remembered` bounds the words
    whose ids are kept from batch to batch; it changes memory and time, not the ids.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for: the vocabulary writes one character for each byte.
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.width[i] = len(token)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.remembered = remembered
        self.known: dict[str, bytes | None] = {}

    def _with_special(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        try:
            return self._whole(text)
        finally:
            self.tokenizer.encode_special_tokens = True

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes | None]:
        """The ids of " word" for each word; None for those that their neighbours could change."""
        found: dict[str, bytes | None] = {w: None for w in words if not w or w[-1].isspace()}
        plain = [w for w in words if w not in found] if found else words
        runs = [plain[i:i + _RUN] for i in range(0, len(plain), _RUN)]
        texts = [" " + " ".join(run) for run in runs]
        for run, encoded in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = np.cumsum([len(w) + 1 for w in map(str.encode, run)])
            stops = (4 * np.searchsorted(np.cumsum(self.width[ids]), ends) + 4).tolist()
            data = ids.tobytes()
            found.update(zip(run, [data[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)], strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to the tokenizer's own over the whole text.

        Python's search for reference cycles is paused: it would go through the lists of words again and again,
        and they form none.
        """
        searching = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if searching:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        special = [bool(self.special.search(t)) for t in texts]
        split = [[""] if whole else t.split(" ") for t, whole in zip(texts, special, strict=True)]
        heads = [words.pop(0) for words in split]
        words = set().union(*split)
        fresh = self._learn(list(words.difference(self.known)))
        ids = self.known
        if len(ids) + len(fresh) <= self.remembered:
            ids.update(fresh)
        else:
            ids = {w: ids[w] if w in ids else fresh[w] for w in words}
        out = []
        for text, whole, head, rest in zip(texts, special, heads, split, strict=True):
            if whole:
                out.append(self._with_special(text))
                continue
            try:
                out.append((self._whole(head) if head else b"") + b"".join(map(ids.__getitem__, rest)))
            except TypeError:  # a word that its neighbours could change
                out.append(b"".join(map(self._whole, _CUT.split(text))))
        return out
