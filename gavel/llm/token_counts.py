"""Token counts of whole texts without tokenising the same word again and again.

Two tiers answer for almost every word. The first is a broadcast table with the token counts of
the most frequent words of the corpus, found from bounded per-task summaries. The second is a
cache in each Python worker, filled by the tokenizer itself. No word crosses the network but
those in the summaries, and the counts are those of the tokenizer.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from gavel.llm.texts import slices, utf8, without

#: Words that a task counts before it drops the rarest half, and words that it reports.
SUMMARY_WORDS = 200_000
REPORTED_WORDS = 20_000
#: Words in the broadcast table and, at most, in the cache of a worker; longer words stay out.
TABLE_WORDS = 50_000
CACHE_WORDS = 400_000
CACHED_BYTES = 64


def plain_words(data: bytes, specials: list[bytes]) -> list[bytes]:
    """The words, in lower case unless a special token's exact spelling may matter."""
    low = data.lower()
    return (data if any(s in low for s in specials) else low).split()


def special_strings(tokenizer: Tokenizer) -> list[bytes]:
    return [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]


def frequent_words(docs: DataFrame, text: str, specials: list[bytes], size: int) -> list[bytes]:
    """About the ``size`` most frequent words of all texts.

    Each task keeps a bounded summary and reports its most frequent words; their counts are
    summed by word. A word that is missed costs time later, never a wrong count.
    """

    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches, 0):
            for data in utf8(batch.column(0)):
                seen.update(plain_words(data, specials))
                if len(seen) > SUMMARY_WORDS:
                    seen = Counter(dict(heapq.nlargest(SUMMARY_WORDS // 2, seen.items(), lambda x: x[1])))
        top = [x for x in heapq.nlargest(REPORTED_WORDS, seen.items(), lambda x: x[1]) if len(x[0]) <= CACHED_BYTES]
        yield pa.record_batch({"word": pa.array([w for w, _ in top], pa.binary()), "n": pa.array([n for _, n in top], pa.int64())})

    found = docs.select(F.col(f"`{text}`")).mapInArrow(summary, "word binary, n long")
    return [bytes(r.word) for r in found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to every row.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer drops white space,
    so that words can be encoded apart. No begin, end, truncation or padding is applied. A null
    or empty text has 0 bytes and 0 tokens. Repeated rows stay; columns of the same names as the
    new ones are replaced; an empty table gives an empty table.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    specials = special_strings(tokenizer)
    words = frequent_words(docs, text, specials, TABLE_WORDS)
    lengths = [len(e.ids) for e in tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, dict(zip(words, lengths))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, table = shared.value
        own = Tokenizer.from_str(definition)
        own.no_truncation()
        own.no_padding()
        cache: dict[bytes, int] = {}
        for batch in slices(batches, text):
            n_bytes, n_tokens = [], []
            for data in utf8(batch.column(text)):
                found = plain_words(data, specials)
                known = list(map(table.get, found))
                missed = [w for w, n in zip(found, known) if n is None] if None in known else []
                new = {w for w in missed if w not in cache}
                if new:
                    new = list(new)
                    fresh = dict(zip(new, (len(e.ids) for e in own.encode_batch_fast([w.decode() for w in new], add_special_tokens=False))))
                    total = sum(fresh[w] if w in fresh else cache[w] for w in missed)
                    if len(cache) > CACHE_WORDS:
                        cache.clear()
                    cache.update((w, n) for w, n in fresh.items() if len(w) <= CACHED_BYTES)
                else:
                    total = sum(map(cache.__getitem__, missed))
                n_bytes.append(len(data))
                n_tokens.append(total + sum(filter(None, known)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], names=schema.names
            )

    rest = without(docs, "n_bytes", "n_tokens", "over_limit")
    schema = StructType([*rest.schema.fields, StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rest.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
