"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from sparkrec.llm.text_arrays import ASCII_SPACE, BYTE_CODES, FOLDED_CODES, JoinedTexts

SPACE, LETTER, DIGIT, OTHER, WHOLE = range(5)
_KINDS = np.full(256, OTHER, dtype=np.int8)
_KINDS[ASCII_SPACE] = SPACE
_KINDS[65:91] = _KINDS[97:123] = LETTER
_KINDS[48:58] = DIGIT
_KINDS[128:] = WHOLE
_KINDS[[ord("'"), ord("<")]] = WHOLE


def _units(joined: JoinedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and kinds of the parts that a tokenizer treats by themselves.

    Those are runs of letters (A to Z and U+00C0 to U+00FF), single digits and
    runs of other ASCII characters. A stretch between spaces that holds an
    apostrophe, a ``<`` or any further character stays in one part.
    """
    raw = joined.bytes
    kinds = _KINDS[raw]
    lead = np.flatnonzero(raw[:-1] == 0xC3)
    lead = lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = LETTER
    space = kinds == SPACE
    stretch = np.cumsum(space)
    odd = np.zeros(stretch[-1] + 1, dtype=bool)
    odd[stretch[kinds == WHOLE]] = True
    kinds[odd[stretch] & ~space] = WHOLE
    edge = np.concatenate(([True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT), [True]))
    starts = np.flatnonzero(edge[:-1] & ~space)
    return starts, np.flatnonzero(edge[1:] & ~space) + 1, kinds


class WordTokenizer:
    """A lower-casing tokenizer of the ``tokenizers`` library that drops spaces.

    Its vocabulary marks the end of each word with ``</w>``, so many words can
    be encoded in one call and told apart again.
    """

    MOST_WORDS = 400_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[int, bytes] = {}

    def _learn(self, words: dict[int, str], whole: dict[int, str]) -> None:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words.values())], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) == len(words):
            raw, last = ids.tobytes(), 0
            for word, end in zip(words, (4 * ends).tolist()):
                self.known[word] = raw[last:end]
                last = end
        else:
            whole = whole | words
        encoded = self.tokenizer.encode_batch_fast(list(whole.values()), add_special_tokens=False)
        self.known.update((word, np.array(e.ids, dtype=np.uint32).tobytes()) for word, e in zip(whole, encoded))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, as if it were encoded on its own."""
        joined = JoinedTexts(texts)
        starts, ends, kinds = _units(joined)
        joined.hash_with(np.where(kinds == WHOLE, BYTE_CODES[joined.bytes], FOLDED_CODES[joined.bytes]))
        # Hashed, not sorted: words are numbered as they first appear.
        found = pa.array(joined.span_hashes(starts, ends)).dictionary_encode()
        keys, which = found.dictionary.to_numpy().tolist(), found.indices.to_numpy()
        first = np.empty(len(keys), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        pieces = list(map(self.known.get, keys))
        new = [n for n, piece in enumerate(pieces) if piece is None]
        if len(self.known) + len(new) > self.MOST_WORDS:
            # Most words of these texts are common ones and will come again.
            self.known = {word: piece for word, piece in zip(keys, pieces) if piece is not None}
        if new:
            raw, parts = joined.bytes.tobytes(), ({}, {})
            for n in new:
                at = first[n]
                parts[int(kinds[starts[at]] == WHOLE)][keys[n]] = raw[starts[at]:ends[at]].decode()
            self._learn(*parts)
            for n in new:
                pieces[n] = self.known[keys[n]]
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        pool = np.frombuffer(b"".join(pieces), dtype=np.uint32)
        pool_starts = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        placed = np.cumsum(lengths) - lengths
        ids = pool[np.repeat(pool_starts[which] - placed, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate((placed, [len(ids)]))[np.searchsorted(starts, np.append(joined.starts, len(joined.bytes)))]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
