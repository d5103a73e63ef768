"""Byte-pair encoding of whole texts to token ids, and decoding of ids back to text.

Words are merged over a contiguous array: the cuts between the parts of a word and, beside them,
the merge rank of each pair of neighbouring parts. The smallest rank is found by a scan, its cut
deleted and the two ranks beside it renewed. Short words make this the fastest plain way; long
runs of letters use a heap, so that their time stays in proportion to their length.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from gavel.llm.texts import slices, utf8, without

#: Parts from which a heap takes over from the scan.
LONG_WORD = 128
#: Words and word pieces that a worker remembers, and the longest ones in bytes.
CACHE_WORDS = 300_000
CACHED_BYTES = 64
NEVER = 1 << 60
#: What follows the last piece of a text.
LAST = ("", (NEVER, NEVER))


class PairEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file.

    The file's own normalizer and pre-tokenizer cut a word into pieces; they must drop white
    space, so that the words of a text can be encoded apart.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.pieces = library.normalizer, library.pre_tokenizer
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        specials = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.specials = {s: np.uint32(i).tobytes() for s, i in specials.items()}
        self.cut_specials = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        by_id = {i: t for t, i in {**self.ids, **specials}.items()}
        self.tokens = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[str]:
        """The tokens of one piece of a word."""
        if len(piece) > LONG_WORD:
            return self.merge_long(piece)
        text, rank = piece + self.suffix, self.ranks.get
        cuts = [*range(len(piece)), len(text)]
        near = [rank((text[a:b], text[b:c]), NEVER) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]
        while near and (low := min(near)) < NEVER:
            i = near.index(low)
            del cuts[i + 1], near[i]
            for j in (i - 1, i):
                if 0 <= j < len(near):
                    near[j] = rank((text[cuts[j] : cuts[j + 1]], text[cuts[j + 1] : cuts[j + 2]]), NEVER)
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge_long(self, piece: str) -> list[str]:
        """As merge(), with a heap of pairs instead of the scan."""
        parts: list[str | None] = [*piece[:-1], piece[-1] + self.suffix]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = a + b, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := self.ranks.get((parts[x], parts[y]))) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return [p for p in parts if p is not None]

    def encode_piece(self, piece: str) -> bytes:
        found = self.parts.get(piece)
        if found is None:
            found = np.array([self.ids[t] for t in self.merge(piece)], "<u4").tobytes()
            if len(piece) <= CACHED_BYTES:
                if len(self.parts) >= CACHE_WORDS:
                    self.parts.clear()
                self.parts[piece] = found
        return found

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of many words, which are cut into pieces together."""
        text = b" ".join(words).decode()
        special = self.cut_specials and self.cut_specials.search(text)
        other_space = text.split() != text.split(" ")  # it may become a space, as those between the words are
        text = self.normalizer.normalize_str(text)
        sizes = [*map(len, text.split(" "))]
        if special or other_space or len(sizes) != len(words):
            return {w: self.encode_word(w) for w in words}
        found, end, pieces = {}, -1, iter(self.pieces.pre_tokenize_str(text))
        piece, (start, _) = next(pieces, LAST)
        for word, size in zip(words, sizes):
            end += size + 1
            ids = b""
            while start < end:
                ids += self.encode_piece(piece)
                piece, (start, _) = next(pieces, LAST)
            found[word] = self.remember(word, ids)
        return found

    def remember(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= CACHED_BYTES:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one word, four little-endian bytes each."""
        text, out = word.decode(), []
        for run in self.cut_specials.split(text) if self.cut_specials else [text]:
            if run in self.specials:
                out.append(self.specials[run])
            elif run:
                out += [self.encode_piece(p) for p, _ in self.pieces.pre_tokenize_str(self.normalizer.normalize_str(run))]
        return self.remember(word, b"".join(out))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, four little-endian bytes each."""
        words = text.split()
        found = list(map(self.words.get, words))
        if None in found:
            new = self.encode_words({w for w, ids in zip(words, found) if ids is None})
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a space between them, as a tokenizer without a decoder joins them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Adds n_tokens, ids and decoded to every row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, as training loaders map
    them; ``decoded`` is the text that these ids give back. No tokens are added at either end. A
    null or empty text has no ids and decodes to an empty text. Repeated rows stay; columns of
    the same names as the new ones are replaced; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rest = without(docs, "n_tokens", "ids", "decoded")
    added = [StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", StringType())]
    schema = StructType([*rest.schema.fields, *added])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PairEncoder(shared.value)
        for batch in slices(batches, text):
            ids = [coder.encode(data) for data in utf8(batch.column(text))]
            new = [
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([coder.decode(x) for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    return rest.mapInArrow(encode, schema)
