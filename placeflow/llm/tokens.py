"""Token ids of texts, encoding each different piece of text once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters of words that are encoded in lower case, and marks that never belong to such a word.
LATIN_WORD = "^[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+$"
MARKS = ".,;:!?$%&*#"
# Words put into one text for the tokenizer, which is slow to start on each text.
JOINED_WORDS = 64

# Words a worker process remembers as lately used; as many again are still at hand.
MAX_KNOWN_WORDS = 300_000


class PieceEncoder:
    """Token ids by a tokenizer for whole words that ignores case.

    It never joins text across white space, nor letters with the marks after them.
    So a text has the ids of its pieces one after the other, and each different piece
    needs encoding only once.  With ``plain_specials``, the strings of special tokens
    are ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        # Words in lower-case letters need no normalizing.
        self.word_tokenizer = Tokenizer.from_file(path)
        self.word_tokenizer.normalizer = normalizers.Sequence([])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids that end a word, which only its last id does.
        self.closing = np.zeros(1 << 16, dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.closing[number] = token.endswith("</w>")

    def _encode_words(self, words: list[str]) -> None:
        """Ids of words in lower-case letters, encoded many at a time and cut at word ends."""
        texts = [" ".join(words[i:i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        for first in range(0, len(texts), 1024):
            encoded = self.word_tokenizer.encode_batch_fast(texts[first:first + 1024],
                                                            add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint16) for e in encoded])
            data, ends = ids.tobytes(), (2 * np.flatnonzero(self.closing[ids]) + 2).tolist()
            part = words[first * JOINED_WORDS:(first + 1024) * JOINED_WORDS]
            self.known.update((word, data[start:end]) for word, start, end
                              in zip(part, [0, *ends[:-1]], ends, strict=True))

    def _encode_others(self, pieces: list[str]) -> None:
        for first in range(0, len(pieces), 65536):
            part = pieces[first:first + 65536]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (np.array(e.ids, np.uint16).tobytes() for e in encoded),
                                  strict=True))

    def _ids_of(self, pieces: pa.Array, encode: Callable[[list[str]], None]) -> list[bytes]:
        """Ids of different pieces; ``encode`` adds those not seen lately."""
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MAX_KNOWN_WORDS:
            # Words in use come back from the older ones, the others are forgotten next time.
            self.known, self.older = {}, self.known
        new = [piece for piece in pieces if piece not in self.known]
        if self.older:
            found = {piece: ids for piece in new if (ids := self.older.get(piece)) is not None}
            self.known.update(found)
            new = [piece for piece in new if piece not in found]
        encode(new)
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and the length of each."""
        if not len(texts):
            return np.zeros(0, np.uint16), np.zeros(0, np.int64)
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        different = coded.dictionary
        # A piece is a Latin word with marks after it, or is encoded as it stands.
        stems = pc.utf8_rtrim(different, MARKS)
        plain = pc.match_substring_regex(stems, LATIN_WORD)
        words = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        tails = _after(different.filter(plain), stems.filter(plain)).dictionary_encode()
        others = different.filter(pc.invert(plain))
        heads, ends = self._ids_of(words.dictionary, self._encode_words), self._ids_of(
            tails.dictionary, self._encode_others)
        whole = map(add, map(heads.__getitem__, words.indices.to_numpy().tolist()),
                    map(ends.__getitem__, tails.indices.to_numpy().tolist()))
        # Ids of the Latin pieces, the other pieces, and the end of a text.
        lists = [*whole, *self._ids_of(others, self._encode_others), np.uint16(end_id).tobytes()]
        ids = np.frombuffer(b"".join(lists), np.uint16)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 2
        starts = np.cumsum(sizes) - sizes
        plain = plain.to_numpy(zero_copy_only=False)
        at = np.append(np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1, len(plain))
        counts = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        order = at[np.insert(coded.indices.to_numpy(zero_copy_only=False), np.cumsum(counts), len(plain))]
        lengths = sizes[order]
        stops = np.cumsum(lengths)
        places = np.repeat(starts[order] - stops + lengths, lengths)
        places += np.arange(stops[-1])
        ends = stops[np.cumsum(counts + 1) - 1]
        return ids[places], np.diff(ends, prepend=0)


def _after(pieces: pa.Array, stems: pa.Array) -> pa.Array:
    """What follows the stem in each piece."""
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    starts = offsets[:-1] + pc.binary_length(stems).to_numpy(zero_copy_only=False)
    sizes = offsets[1:] - starts
    stops = np.cumsum(sizes)
    places = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)
    edges = np.concatenate([[0], stops]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(edges), pa.py_buffer(data[places].copy()))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process; its known pieces serve one task after another."""
    return PieceEncoder(path)
