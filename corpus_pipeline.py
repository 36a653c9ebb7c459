"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import fit_language_model, keep_identified
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import read_table, sequence_layout
from tallyhouse.llm.repeated_lines import remove_repeated_lines
from tallyhouse.session import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A missing label does not exclude a row.
    """
    _use_small_batches(spark)
    return keep_identified(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents left blank as a result.

    Recomputes ``n_chars`` for modified texts. Other rows, even null or empty ones, are unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(row.n_chars)
        )
    filtered_df = deduped_df.where(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping one lowest-id row per cluster.

    Rows with no id or no words are not clustered and are always kept.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table. Null texts are kept."""
    _use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. A null or empty text yields one EOS token."""
    _use_small_batches(spark)
    return sequence_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    An executor and its workers hold several off-heap copies of each batch and retain that memory
    across stages. The setting is not restored, because each stage's result is evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
