"""The training-corpus pipeline: filter, de-duplicate, decontaminate, redact and mix ``documents``.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run``
writes every stage as Parquet below the shared checkpoint folder and reads it
back as the next one's input, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm.decontamination import drop_contaminated
from ticketlake.llm.minhash import drop_near_duplicates
from ticketlake.llm.mixing import mix_documents
from ticketlake.llm.personal_data import redact
from ticketlake.llm.toxicity import fit_on_labels, score_toxicity
from ticketlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, score="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return drop_near_duplicates(spark, docs, shingle_words=5, similarity=0.8)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mix_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name)
    return docs
