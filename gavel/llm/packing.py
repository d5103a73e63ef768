"""Pack tokenised documents into training sequences of one length with little padding.

Documents are encoded once and cut into pieces of at most a sequence. Pieces then go to random
groups of bounded size, and each group is packed on its own: the longest pieces first, each into
the first sequence with room for it. A tournament tree over the room left in the sequences finds
that sequence in a few steps.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tiktoken import Encoding

from gavel.llm.texts import slices
from gavel.sources.storage import output_path, write_table

#: Pieces in a group, about.
GROUP_PIECES = 10_000
#: All characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a byte-level tokenizer splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space but for its last character if a word follows; or a word with that character.
CHUNK = re.compile(f"[{WHITE}]+(?![^{WHITE}])|[{WHITE}]?[^{WHITE}]+")


class RankTokenizer:
    """Encodes texts by a file of ranks: lines of a token in base 64 and its id.

    The strings in ``specials`` become their ids wherever a text holds them.
    """

    def __init__(self, ranks: bytes, specials: dict[str, int]):
        tokens = {b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.library = Encoding("ranks", pat_str=SPLITS, mergeable_ranks=tokens, special_tokens=specials)
        self.unsplit = Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=tokens, special_tokens={})
        self.cut_specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else re.compile("(?!)")

    def encode(self, text: str) -> bytes:
        """The ids of a text, four little-endian bytes each."""
        try:
            return self._ids(self.library, text)
        except ValueError:
            # The library gives up on white space of some hundred thousand characters. Cut where no
            # token reaches across, a text has the same ids.
            chunks = [c for run in self.cut_specials.split(text) for c in CHUNK.findall(run)]
            return b"".join(self._ids(self.unsplit if c.isspace() else self.library, c) for c in chunks)

    @staticmethod
    def _ids(library: Encoding, text: str) -> bytes:
        return library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The sequence of each piece, for pieces of these sizes in their order."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    left = [room] * (2 * leaves)  # of a node, the most room that a sequence below it has
    found = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if left[node] < size:
                node += 1
        found.append(node - leaves)
        left[node] -= size
        while node > 1:
            node //= 2
            left[node] = max(left[2 * node], left[2 * node + 1])
    return found


def cut_pieces(docs: DataFrame, ranks: bytes, specials: dict[str, int], end: int, length: int, doc_id: str, text: str) -> DataFrame:
    """Each document's token ids and the id ``end`` after them, cut into pieces of at most ``length``.

    Columns: piece (a number of its own), the id, start, length, doc_tokens and ids, which are
    little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, specials))
    longs = [StructField(n, LongType()) for n in ("start", "length", "doc_tokens")]
    own = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    schema = StructType([StructField("piece", LongType()), own.schema["doc"], *longs, StructField("ids", BinaryType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = RankTokenizer(*shared.value), np.array([end], "<u4").tobytes()
        piece = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            row, start, size, total, ids = [], [], [], [], []
            for i, found in enumerate(map(tokenizer.encode, texts)):
                found += last
                for at in range(0, len(found) // 4, length):
                    ids.append(found[4 * at : 4 * (at + length)])
                    row.append(i)
                    start.append(at)
                    size.append(len(ids[-1]) // 4)
                    total.append(len(found) // 4)
            numbers = np.arange(piece, piece + len(row))
            piece += len(row)
            columns = [pa.array(numbers, pa.int64()), batch.column("doc").take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, size, total)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return own.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, ranks: bytes, specials: dict[str, int], end: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` tokens.

    ``ranks`` and ``specials`` are those of a RankTokenizer. Columns: the id; start, the document's tokens before the piece; length; doc_tokens, with the id
    ``end`` that closes every document; ids, the tokens as little-endian unsigned 32-bit integers;
    sequence_id; and offset, the piece's place in the sequence. The pieces of a sequence follow each
    other from offset 0 without a gap. Every token of every document lies in one piece.

    A null or empty text has the closing token alone. Rows that repeat an id, or have none, are
    documents of their own. Other columns are not used; an empty table gives an empty table.
    """
    path = output_path(docs.sparkSession, "packing")
    pieces = write_table(cut_pieces(docs, ranks, specials, end, length, doc_id, text), f"{path}/pieces")
    # A piece that fills a sequence needs no partner.
    short = pieces.where(F.col("length") < length)
    groups = max(1, -(-short.count() // GROUP_PIECES))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(table: pa.Table) -> pa.Table:
        table = table.drop_columns("group").sort_by([("length", "descending"), ("piece", "ascending")])
        sizes, piece = table["length"].to_numpy(), table["piece"].to_numpy()
        bins = np.array(first_fit(sizes.tolist(), length))
        order = np.argsort(bins, kind="stable")
        first = np.searchsorted(bins[order], bins[order])
        before = np.cumsum(sizes[order]) - sizes[order]
        table = table.take(pa.array(order))
        # A sequence is named for its first piece.
        return table.append_column("sequence_id", pa.array(piece[order][first])).append_column("offset", pa.array(before - before[first]))

    dealt = short.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(pack, schema)
    full = pieces.where(F.col("length") == length).select("*", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).select(F.col("doc").alias(doc_id), "start", "length", "doc_tokens", "ids", "sequence_id", "offset")
