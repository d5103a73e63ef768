"""From raw documents to a mixed and tokenised training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. Its
result is written to the session's shared folder and read again, so a lost executor never costs
an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gavel.llm.bpe import encode_and_decode
from gavel.llm.mixing import mix_sources, smoothed_weights
from gavel.llm.near_duplicates import near_duplicate_groups
from gavel.llm.quality import judge_quality
from gavel.llm.queries import TOXIC_FROM, read_table, tokenizer_json
from gavel.llm.texts import CARRIED, carried, unpacked
from gavel.llm.toxicity import score_toxicity
from gavel.sources.storage import output_path, write_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic."""
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).where(F.col("score") < TOXIC_FROM).select(docs.columns)


def place() -> Column:
    """The place of a row in the files of a stored table, in the order in which they were written."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the first one stored.

    Documents are told apart by their place, so different texts that share an id, or have none, all stay.
    """
    rows = carried(docs, [], key=place(), text=F.col("text"))
    groups = near_duplicate_groups(rows, words=5, percent=80, doc_id="key")
    later = groups.where("key != component_id").select("key")
    return unpacked(rows.join(later, "key", "left_anti").select(CARRIED))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, stored in an order in which every stretch follows the weights of the sources."""
    return mix_sources(docs, smoothed_weights(docs)).orderBy("position").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to.

    ``position`` keeps their order, which readers of the stored table may not see otherwise.
    """
    return encode_and_decode(docs.select("*", place().alias("position")), tokenizer_json())


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    path = output_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{path}/{number}")
    return docs
