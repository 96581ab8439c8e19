"""From raw documents to token ids: filter by quality, drop exact and near copies, mix the sources, encode.

Each stage consumes the full output of the previous stage. All but the last return unmodified rows of `documents`;
source mixing emits a row once per time it is sampled. See each stage's operator for how it handles nulls, empty
texts, ties and duplicate rows. Extra columns are passed through, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillshift.llm import queries
from tillshift.llm.exact_dedup import drop_exact_duplicates
from tillshift.llm.mixing import cycled_weights, mix_sources
from tillshift.llm.quality import filter_by_quality_score
from tillshift.llm.simhash import drop_near_duplicates
from tillshift.session import build_session
from tillshift.sources.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table in `sf_dir` and return the documents it accepts."""
    model = queries.train_classifier(docs, queries.read_table(spark, sf_dir, "labels"))
    return filter_by_quality_score(docs, model, queries.MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, approximately preserving the total word count."""
    return mix_sources(
        docs,
        cycled_weights(docs, queries.SOURCE_WEIGHTS),
        max_epochs=queries.MAX_EPOCHS,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into token ids and byte offsets, with digests of the ids and the decoded text."""
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        output_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
