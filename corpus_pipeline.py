"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, with the columns of ``documents``;
the last returns the pieces of the packed sequences. ``run`` stores the result of each stage as
Parquet under the shared scratch folder, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.jaccard import keep_one_per_component
from starloom.llm.mixing import repeat_to_weights
from starloom.llm.packing import pack_documents
from starloom.llm.secrets import mask_secrets, train_chain_model
from starloom.llm.tables import stored, table
from starloom.llm.toxicity import held_out, keep_clean, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    model = train_toxicity_model(docs, table(spark, sf_dir, "labels"), ~held_out())
    return keep_clean(model)(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word n-grams agree to 80 % or more."""
    return keep_one_per_component(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return mask_secrets(docs, train_chain_model(docs))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources, at most twice, to even out the mix."""
    return repeat_to_weights(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage_{name.replace(' ', '_')}")
    return docs
