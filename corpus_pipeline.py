"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, folder of tables)`` and works on what the one before it kept:
documents of low quality go, one document of each group of near copies stays, documents that
hold benchmark passages go, personal data is masked, and what is left is packed into training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.common import kept, table
from revlens.llm.decontamination import without_benchmark
from revlens.llm.near_duplicates import one_per_group
from revlens.llm.packing import pack_documents
from revlens.llm.personal_data import mask_personal_data
from revlens.llm.quality import good_documents
from revlens.llm.tokens import tokenizer_file


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data masked."""
    return mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their token ids and their places in training sequences."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
