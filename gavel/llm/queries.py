"""The corpus queries: each applies one operator to the whole of its table in a data folder.

Every function takes ``(spark, data_dir)``. The folder holds ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gavel.llm.bpe import encode_and_decode
from gavel.llm.fill_in_middle import original_text, rearrange
from gavel.llm.hot_keys import join_by_key
from gavel.llm.licenses import scan_licenses
from gavel.llm.mixing import mix_sources, smoothed_weights
from gavel.llm.near_duplicates import near_duplicate_groups
from gavel.llm.neighbours import nearest_neighbours
from gavel.llm.packing import pack_documents
from gavel.llm.quality import judge_quality
from gavel.llm.token_counts import count_tokens
from gavel.llm.toxicity import score_toxicity
from gavel.llm.url_filters import judge_urls
from gavel.llm.vector_codes import codebook_digest, compress_vectors
from gavel.sources.storage import output_path, write_table
from gavel.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokenizer of training sequences, its special tokens, the id that closes a document, and the length.
SEQUENCE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_SPECIALS = {"<|endoftext|>": 50256}
SEQUENCE_END = 1
SEQUENCE_TOKENS = 2048
#: Chance from which a document counts as toxic.
TOXIC_FROM = 0.3
#: Rules for page addresses: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_json(name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_ranks(name: str = SEQUENCE_RANKS) -> bytes:
    """The content of a file of ranks in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(doc_id: str, parts: int) -> Column:
    """True for about one in ``parts`` documents, by their id; these are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 2, F.lit(False))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a 2048-token context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_json()).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document: three-word shingles, 90 hundredths in common."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document with digests of its token ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_json())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in a training order that mixes the sources by smoothed weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, smoothed_weights(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of each document, its own or that of its folder; folders are source and language."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.col("doc_id").cast("string"))
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", path.alias("path"), "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays in the corpus."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).drop("text", "lang")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4))
    scored = score_toxicity(docs, labels).select("doc_id", "score")
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    cut = rearrange(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(original_text()).alias("restored_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of each piece's tokens."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, tokenizer_ranks(), SEQUENCE_SPECIALS, SEQUENCE_END, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of each vector and its error, beside the error of all vectors with its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    stored = write_table(coded.drop("embedding"), output_path(spark, "vector_codes"))
    totals = stored.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    found = join_by_key(stored, totals, "label")
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
