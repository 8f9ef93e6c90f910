"""Token ids of whole batches of text, with each distinct word going through the tokenizer once."""

import codecs
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tamiz.llm.arrays import lengths_to_offsets, concat_ranges
from tamiz.llm.tasks import text_batch_slices
from tamiz.llm.texts import TextBatch

CACHE_BYTES = 32 << 20

# A byte-level tokenizer leaves a word of Latin letters in one piece.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# It spells each byte that is no visible Latin-1 character with the next code point from 256 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class CachingTokenizer:
    """Gives the ids of a `tokenizers` definition, without special tokens; their strings are ordinary text.

    A byte-level tokenizer never joins an ASCII letter to a following ASCII non-letter, and starts afresh
    at a space beside a visible character and after a lone line feed. Texts are cut there, and the ids of
    the parts are remembered until these fill `cache_bytes`. Any other kind of tokenizer gets whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._model = self._tokenizer.model
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of each text's ids."""
        if self._known.nbytes > self._cache_bytes:
            self._forget()
        cuts = self._cuts(texts)
        parts = TextBatch(texts.data, cuts).to_arrow().dictionary_encode()
        entries = self._entries(parts.dictionary)
        numbers = parts.indices.to_numpy()
        starts = self._offsets[entries][numbers]
        counts = np.diff(self._offsets)[entries][numbers]
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(cuts, texts.offsets)],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        cut = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            letter = texts.between("a", "z") | texts.between("A", "Z")
            visible = texts.between("!", "~")
            cut[1:-1] = letter[:-1] & ~letter[1:] & (texts.data[1:] < 128)
            cut[1:-1] |= visible[:-1] & (texts.data[1:] == ord(" "))
            cut[:-2] |= (texts.data[:-1] == ord(" ")) & visible[1:]
            cut[2:-1] |= visible[:-2] & (texts.data[1:-1] == ord("\n")) & visible[2:]
        cut[texts.offsets] = True
        return np.flatnonzero(cut)

    def _ids_of(self, part: str) -> list[int]:
        if self._by_word and _PLAIN_WORD.fullmatch(part):
            spelled, _ = codecs.charmap_decode(
                part.encode(), "strict", _BYTE_TO_UNICODE
            )
            return [token.id for token in self._model.tokenize(spelled)]
        return self._tokenizer.encode(part, add_special_tokens=False).ids

    def _entries(self, parts: pa.BinaryArray) -> np.ndarray:
        """The places of some distinct parts in the cache, which takes in those that it lacks."""
        entries = np.full(len(parts) + 1, -1)
        entries[pc.index_in(self._known, parts).fill_null(len(parts)).to_numpy()] = (
            np.arange(len(self._known))
        )
        missing = np.flatnonzero(entries[:-1] < 0)
        entries[missing] = len(self._known) + np.arange(len(missing))
        new = parts.take(missing)
        ids, counts = [self._ids], []
        for portion in text_batch_slices(new, 1 << 15):
            encoded = list(
                map(self._ids_of, new[portion].cast(pa.string()).to_pylist())
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            counts.extend(map(len, encoded))
        self._known, self._ids = pa.concat_arrays([self._known, new]), np.concatenate(
            ids
        )
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(counts, dtype=np.int64)]
        )
        return entries[:-1]
