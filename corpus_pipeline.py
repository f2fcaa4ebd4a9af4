"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.frames import WHITE_SPACE
from foldwise.llm.line_dedup import remove_repeated_windows
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import new_scratch_path
from foldwise.sources.filesystem import safe_join, escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier, which rejects null and empty texts. Duplicate rows get the same result."""
    return queries.quality_classifier(docs, sf_dir).filter(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars`` and drop documents with no lines left.

    Texts that were already null or empty are kept, as are duplicate rows with the same id.
    """
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_per_near_duplicate_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Null and empty texts share a cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text. Null text has no ids."""
    return queries.compute_round_trips(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_near_duplicate_class),
    ("benchmark_decontamination", remove_benchmark_items),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. Results go to
    ``output``, which must be a new directory, or by default to the session's shared scratch directory.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(safe_join(output_dir, name))
        docs = spark.read.parquet(escape_glob(safe_join(output_dir, name)))
    return docs
