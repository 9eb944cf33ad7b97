"""Clean a document table for training, stage by stage, and turn it into token ids.

Each stage takes the documents that the one before it kept, and writes what it
keeps; a failed run can be taken up from the last table written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geoweave.llm import decontaminate, personal_data, pieces, simhash, toxicity
from geoweave.session import stored
from geoweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that a model trained on the labelled ones finds toxic."""
    return toxicity.remove_toxic(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group whose fingerprints nearly agree."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents with passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, base, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put placeholders where texts hold personal data."""
    return personal_data.remove_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turn texts into token ids, and these back into the texts that they stand for: (doc_id, ids, decoded)."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), keep=["doc_id"], decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
