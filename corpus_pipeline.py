"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents;
the last one returns where their tokens lie in the sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm.jaccard_join import one_of_each_group
from fundlake.llm.mixing import mixed_documents
from fundlake.llm.packing import packed_plan
from fundlake.llm.quality_rules import keep_good_documents
from fundlake.llm.repeated_passages import cut_repeats
from fundlake.llm.tables import read, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts outside the limits, and outliers of their language and source."""
    return keep_good_documents(docs.select("doc_id", "text", "lang", "source", "n_chars"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts every 100-byte string that an earlier text holds as well."""
    return cut_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes sources by their weights; a document may be taken twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the texts and packs them into sequences of 4096 tokens."""
    return packed_plan(docs)


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("repeated passages", repeated_passages),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
