"""Documents that share almost all of their word n-grams, found without comparing all pairs.

Every document has a set of shingles, distinct runs of ``words`` words. Two documents link when
their sets have a Jaccard similarity of ``percent`` hundredths or more.

Each set is cut into parts by the hashes of its shingles. Linked sets differ in few shingles, so that
some of their parts must be equal. A part holds several shingles, and unrelated texts hardly ever share
one, however large the corpus is. Both documents cut alike: the number of parts follows from a band of
sizes, and a document is cut for every band that a smaller partner may lie in.

Equal sets are joined first and searched once. Candidates gather in clusters, which are compared
whole in blocks of bounded size. Texts that only resemble one another can chain up to large clusters,
so these are first cut by sketches of the sets, which rule out most pairs without their texts. No pair
is lost, and pairs within a group are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from gavel.llm.components import connected_components
from gavel.llm.texts import slices, utf8
from gavel.sources.storage import output_path, write_table

#: How many times its smallest size the largest one of a band is, unless sizes further apart can still link.
#: In wide bands, the parts of small sets hold few shingles, and one common phrase makes them equal.
BAND_WIDTH = 1.4
#: Documents with an equal part up to which their pairs are counted one by one.
PAIRED = 24
#: Documents with equal sets from which their rows are spread, and the parts they are spread over.
MANY_COPIES = 1_000
DEALS = 64
#: Shingles and documents that are compared in one task.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCS = 3_000
#: Bits of a sketch, and sketches that are compared in one task.
SKETCH_BITS = 1_024
BLOCK_SKETCHES = 5_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB], np.uint64)


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; with fewer words, all of them as one."""
    found = data.lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    mixed = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        mixed += hashed[i : len(found) - n + 1 + i] * _FACTORS[i % len(_FACTORS)] ^ np.uint64(i)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * _FACTORS[0]).view(np.int64))


def equal_parts(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the parts of a sorted set, and how many of them any linked document has too, at least."""
    n = len(shingles)
    if not n:
        return shingles, 0
    apart = math.log(100 / percent) + 1e-6  # sizes that can just link
    step = max(1, math.log(BAND_WIDTH) // apart) * apart
    band = lambda size: int(math.log(size) / step)
    at = shingles.view(np.uint64) ^ np.uint64(1 << 63)  # in the order of the set
    mixed, found, matches = (at ^ at >> np.uint64(29)) * _FACTORS[1], [], n
    shared = -(-percent * n // 100)
    for b in range(band(shared), band(n) + 1):
        differ = (100 - percent) * (int(math.exp((b + 1) * step)) + 1) // percent
        spare = 1 + -(-differ // 8)
        part = (at >> np.uint64(32)) * np.uint64(differ + spare) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        found.append((np.add.reduceat(mixed, first) ^ (part[first] << np.uint64(32) | np.uint64(b))) * _FACTORS[2])
        # Empty parts may be among the equal ones.
        matches = min(matches, spare - (differ + spare - len(first)))
    if matches < 1:
        # Two such sets may have only empty parts in common, but never without one of their first shingles.
        found.append(mixed[: n - shared + 1])
    return np.concatenate(found).view(np.int64), max(matches, 1)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links; compares all of them. Empty sets have no links."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # the others are in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 16_000_000 // len(sets))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= start) & (column < start + width)
        has = np.zeros((len(sets), min(width, int(column.max()) + 1 - start)), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has @ has.T
    sizes = sizes.astype(np.int64)
    return _reached(len(sets), lambda i, others: (sizes[i] > 0) & (100 * (both := common[i, others].astype(np.int64)) >= percent * (sizes[others] + sizes[i] - both)))


def sketch(shingles: np.ndarray) -> bytes:
    """The size of a set, and for each of SKETCH_BITS classes of shingles whether the set has an odd number of them."""
    odd = np.bincount((shingles >> 20) & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8)).tobytes()


def sketched_groups(sketches: list[bytes], percent: int) -> np.ndarray:
    """For each sketch, the first one that it reaches by pairs whose sets may link.

    Sets differ in at least as many shingles as their sketches do in bits.
    """
    table = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    sizes, bits = table[:, 0].astype(np.int64), table[:, 1:]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        alike = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        return alike & ((100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i]))

    return _reached(len(sketches), near)


def _reached(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items the first one that it reaches; ``linked`` says which of some others an item links with."""
    root, left = np.full(n, -1), np.arange(n)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        left = left[root[left] < 0]
        while waiting and len(left):
            found = linked(waiting.pop(), left)
            root[left[found]] = first
            waiting += left[found].tolist()
            left = left[~found]
    return root


def _signer(text: str, words: int, percent: int) -> Callable:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = [shingle_set(data, words) for data in utf8(batch.column(text))]
            parts = [equal_parts(s, percent) for s in sets]
            yield pa.record_batch(
                {
                    "doc": batch.column("doc").cast(pa.int64()),
                    "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "matches": pa.array([m for _, m in parts], pa.int32()),
                    "sketch": pa.array(map(sketch, sets), pa.binary()),
                    "parts": pa.array([p for p, _ in parts], pa.list_(pa.int64())),
                }
            )

    return sign


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, n_shingles and component_id.

    component_id is the smallest id that can be reached by links, the row's own included.
    Letters A-Z count as a-z. A text with fewer words than a shingle is one shingle; a null,
    empty or blank text has none and links with nothing. Rows that repeat an id are one document.
    A row without an id links with nothing and has no component. Other columns are not used; an
    empty table gives an empty table.
    """
    spark = docs.sparkSession
    path = output_path(spark, "near_duplicates")
    own = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    signed = own.mapInArrow(_signer("text", words, percent), "doc long, same binary, n_shingles long, matches int, sketch binary, parts array<long>")
    signed = write_table(signed, f"{path}/signed")

    with_words = signed.where("n_shingles > 0 and doc is not null")
    copies = with_words.groupBy("same").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    copy_links = _links_of_copies(with_words.select("same", "doc"), copies.where("n > 1"))

    sets = with_words.join(copies.select(F.col("same").alias("same"), F.col("first").alias("doc")), ["same", "doc"], "left_semi")
    parts = sets.select("doc", "n_shingles", "matches", F.explode("parts").alias("part"))
    met = parts.withColumn("n", F.count("*").over(Window.partitionBy("part"))).where("n > 1")
    met = write_table(met, f"{path}/met")
    clusters = connected_components(_through_frequent(met).unionByName(_through_rare(met, percent)))
    close = _links_within(signed.select("doc", "sketch"), clusters, signed, lambda sketches: sketched_groups(sketches.to_pylist(), percent), BLOCK_SKETCHES, None, f"{path}/close")
    clusters = connected_components(close)
    compare = lambda texts: linked_groups([shingle_set(data, words) for data in utf8(texts)], percent)
    links = _links_within(own, clusters, signed, compare, BLOCK_DOCS, BLOCK_SHINGLES, f"{path}/links")
    groups = connected_components(links.unionByName(copy_links))
    return (
        signed.select("doc", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select(F.col("doc").alias(doc_id), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    )


def _links_of_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Links from each repeated set to the first document that has it: columns a and b.

    A set of very many documents is spread over DEALS parts, so that no task gets all of them.
    """
    dealt = docs.withColumn("deal", F.pmod(F.xxhash64("doc"), F.lit(DEALS)))
    often = copies.where(F.col("n") > MANY_COPIES).select("same", "first", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("deal"))
    found = dealt.join(often, ["same", "deal"], "left")
    others = found.where("first is null").select("same", "doc").join(copies.where(F.col("n") <= MANY_COPIES).select("same", "first"), "same")
    both = found.where("first is not null").select("doc", "first").unionByName(others.select("doc", "first"))
    return both.where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b"))


def _in_frequent(met: DataFrame) -> DataFrame:
    """How many frequent parts a document has: columns doc and frequent."""
    return met.where(F.col("n") > PAIRED).groupBy("doc").agg(F.count("*").alias("frequent"))


def _through_frequent(met: DataFrame) -> DataFrame:
    """Candidates that may have all their equal parts among the frequent ones, as stars: columns a and b.

    Only documents whose frequent parts could be all the matches that somebody in their group asks for
    take part; a passage that many texts quote isn't enough.
    """
    here = met.where(F.col("n") > PAIRED).join(_in_frequent(met), "doc").select("doc", "matches", "frequent", "part")
    group = here.where("frequent >= matches").groupBy("part").agg(F.min("matches").alias("least"))
    able = here.join(group, "part").where("frequent >= least").select("part", "doc")
    low = able.groupBy("part").agg(F.min("doc").alias("low"))
    return able.join(low, "part").where("doc != low").select(F.col("doc").alias("a"), F.col("low").alias("b")).distinct()


def _through_rare(met: DataFrame, percent: int) -> DataFrame:
    """Pairs that share so many rare parts that frequent ones could make up the rest: columns a and b."""
    rare = met.where(F.col("n") <= PAIRED).join(_in_frequent(met), "doc", "left").select("part", "doc", "n_shingles", "matches", F.coalesce("frequent", F.lit(0)).alias("frequent"))
    least = lambda name: F.min(F.least(f"x.{name}", f"y.{name}")).alias(name)
    return (
        rare.alias("x")
        .join(rare.alias("y"), "part")
        .where("x.doc > y.doc")
        .where(100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
        .groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
        .agg(F.count("*").alias("n"), least("matches"), least("frequent"))
        # With enough frequent parts for all matches, the pair meets there unless it shares none of them.
        .where("n >= if(frequent < matches, matches - frequent, matches)")
        .select("a", "b")
    )


def _links_within(
    held: DataFrame, clusters: DataFrame, signed: DataFrame, groups: Callable[[pa.Array], np.ndarray], most_docs: int, most_shingles: int | None, path: str
) -> DataFrame:
    """Links that hold each group of a cluster together: columns a and b.

    ``held`` has what ``groups`` compares beside each document. A cluster above the size of a block is
    dealt into several; every two of them meet in a task.
    """
    size = signed.groupBy("doc").agg(F.max("n_shingles").alias("n_shingles"))
    sized = clusters.join(size, F.col("node") == F.col("doc")).select("doc", "component", "n_shingles")
    blocks = F.ceil(F.count("*") / most_docs)
    if most_shingles:
        blocks = F.greatest(F.ceil(F.sum("n_shingles") / most_shingles), blocks)
    blocks = sized.groupBy("component").agg(blocks.cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    members = sized.join(blocks, "component").select("doc", "component", "blocks", mine.alias("block"))
    other = F.expr("filter(sequence(0, blocks - 1), x -> x != block or blocks = 1)")
    value = held.columns[1]
    dealt = held.join(members, "doc").withColumn("other", F.explode(other))

    def compare(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        root = groups(table[value].combine_chunks())
        linked = docs != docs[root]
        return pa.table({"a": pa.array(docs[linked], pa.int64()), "b": pa.array(docs[root][linked], pa.int64())})

    pair = [F.col("component"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return write_table(dealt.select("doc", value, *pair).groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"), path)
