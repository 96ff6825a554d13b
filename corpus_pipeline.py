"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor left and the data
folder, and returns a DataFrame. ``run`` writes every stage's result as Parquet
into the shared working folder and reads it back for the next one, so a lost
executor repeats work of one stage only. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.classifier import fit_quality, graded_labels, score_quality
from grantflow.llm.decontamination import without_contaminated
from grantflow.llm.linededup import remove_repeated_passages
from grantflow.llm.packing import packed_documents
from grantflow.llm.similarity import first_of_similar
from grantflow.session import work_dir
from grantflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, gives the top grade."""
    model = fit_quality(docs, graded_labels(read_table(spark, data_dir, "labels")))
    return score_quality(docs, model).where("accepted").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stood earlier; those of which such passages make up four fifths or more go."""
    cut = remove_repeated_passages(docs).where((F.col("n_removed") == 0) | (4 * F.regexp_count("text", F.lit(r"\S+")) > F.col("n_removed")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_first_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates (5-word shingles, similarity 0.8)."""
    return first_of_similar(docs, shingle=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat passages of the folder's benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated_passages", cut_repeated_passages),
    ("near_duplicates", keep_first_similar),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    path = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
