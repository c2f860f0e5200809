"""From raw documents to the tokens of a training mixture.

``STAGES`` lists the steps in order.  Each takes the session, what the step
before it kept, and the folder of the stored tables, and returns a DataFrame;
``run`` writes every step's result and starts the next one from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.llm.chunked_bpe import default_tokenizer, tokenized
from draftlens.llm.exact_dedup import drop_equal_texts
from draftlens.llm.mixing import mixed_documents
from draftlens.llm.quality import drop_low_quality
from draftlens.llm.simhash import drop_near_copies
from draftlens.llm.staging import staged
from draftlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the stored labels, does not reject."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest identifier."""
    return drop_equal_texts(docs, keep="largest")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over three-word shingles are within two bits."""
    return drop_near_copies(docs, shingle_words=3, radius=2)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources weighted 5, 2, 1 in turn; a row stands once for every epoch that takes the document."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mixture, with the text that they decode to."""
    return tokenized(docs, default_tokenizer()).drop("text")


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's written result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
