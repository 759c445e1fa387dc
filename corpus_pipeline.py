"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` unchanged, including any extra columns, regardless of name.
Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterbook.folders import scratch_folder
from meterbook.llm.decontamination import drop_contaminated
from meterbook.llm.language_id import drop_unidentified, train_dictionaries
from meterbook.llm.minhash import SimilarityConfig
from meterbook.llm.mixing import mix
from meterbook.llm.near_duplicates import drop_near_duplicates
from meterbook.llm.queries import read_table, tokenize_to_shards
from meterbook.llm.tasks import store, temporary_tables

# Session config key for a new shard output directory. If unset, a temporary directory is used.
SHARDS_DIR_KEY = "spark.meterbook.shards.dir"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop those with no letters or no identifiable language.

    Null and empty texts are dropped, as are texts where two languages tie. A null ``lang`` only
    excludes a row from training; if no row is labelled, all are dropped. Duplicates are preserved.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, ties on id are broken by hash, and identical rows collapse into one.
    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to 150% of the input word count, weighting sources 5, 2, 1 in turn.

    A null source sorts last, and a null text has no words. Duplicate rows are sampled together.
    """
    return mix(docs, weights=(5, 2, 1), total_share=1.5, most_copies=2)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to shards and return its position, length and checksum.

    A null or empty text yields only the end token. Null ids sort last; duplicates are all written.
    """
    output_dir = spark.conf.get(SHARDS_DIR_KEY, None) or scratch_folder(spark, "tokens")
    return tokenize_to_shards(docs, output_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))
