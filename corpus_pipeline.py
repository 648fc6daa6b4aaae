"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, written as Parquet in
between, so a lost executor costs at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from popstrat.llm import contamination, packing, quality, secrets, similar
from popstrat.llm.ordering import stored
from popstrat.llm.tokens import tokenizer_file
from popstrat.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that their host repeats."""
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; returns their pieces with the token ids."""
    return packing.pack_along_curve(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", clean_of_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
