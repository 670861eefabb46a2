"""Convert raw documents into packed training sequences using four ``ordermill.llm`` operators.

Each stage takes a session, the previous stage's output, and the dataset directory. All stages but
the last only filter rows and preserve every input column. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.language_id import identify_languages, train_profiles
from ordermill.llm.quality_classifier import score_quality, train_quality_model
from ordermill.llm.queries import pack_with_checksums, read_input
from ordermill.session import get_session
from ordermill.storage.folders import checkpoint

# Text in a known language scores well above this threshold; text in another script scores near 0.
MIN_LANGUAGE_SCORE = 0.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``."""
    model = train_quality_model(docs, read_input(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_original_row(docs), model)
        .where("kept")
        .select("document.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages in the ``lang`` column.

    Language labels may be null. If all are null, every document containing a letter is kept.
    """
    profiles = train_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_nest_original_row(docs), profiles)
    return scored_df.where(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster and one row per id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each chunk with its position and ids."""
    return pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents``, checkpointing after each stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct so an operator's output columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.dataset).write.parquet(options.output)
