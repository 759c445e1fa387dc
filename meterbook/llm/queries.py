"""Queries that run the operators on a dataset's ``documents``, ``pages`` and ``benchmark`` tables.

Each query takes ``(spark, data_dir)``, runs one operator with production settings over a whole
table, and reduces its output to counts and digests that are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import scratch_folder
from meterbook.llm import (
    alignment,
    decontamination,
    kneser_ney,
    language_id,
    mixing,
    near_duplicates,
    ngram_model,
    pii,
    quality,
    repeats,
    scoring,
    token_shards,
    url_filter,
    warc,
    whitening,
)
from meterbook.llm.minhash import SimilarityConfig
from meterbook.llm.pii_patterns import BASE_PII_KINDS
from meterbook.llm.tasks import store
from meterbook.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(folds: int = 4) -> Column:
    """Return a predicate for the one fold held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def tokenize_to_shards(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write documents as shards of word-piece ids, then read back and summarize each document."""
    tokenizer_path = token_shards.tokenizer_file("word_bpe_49k.json")
    manifest = token_shards.write_shards(
        docs, output_dir, tokenizer_path, end_id=1, by_words=True
    )
    return token_shards.read_documents(manifest).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token offset, count and checksum in grammar-compressed shards."""
    return tokenize_to_shards(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality flags and perplexity under a full-corpus model."""
    docs = read_table(spark, data_dir, "documents")
    model = kneser_ney.train(docs, scratch_folder(spark, "bigrams"))
    return quality.evaluate_quality(docs, model).select(
        "doc_id", *quality.TEXT_STATS_SCHEMA.names, "base_failed", "kept", "perplexity"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 85% similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, SimilarityConfig(percent=85)
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using regexes and a CRF trained on rule-based labels."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(docs, pii.fit_tagger(pii.label_by_rules(docs)))

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base_spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in BASE_PII_KINDS
        ),
        f"sha2({format_spans_sql('base_spans')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's links."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and summarize the result per document."""
    docs = read_table(spark, data_dir, "documents")
    return repeats.remove_repeated_substrings(docs, length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read each record's metadata back through the index."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, scratch_folder(spark, "warc"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_records(index).select(columns)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_id.train_dictionaries(docs.filter(~held_out()))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, weighted 5:2:1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = store(mixing.measure(docs).select("doc_id", "source", "size", "draw"))
    plan = mixing.plan_mix(doc_sizes, weights=(5, 2, 1), total_share=1.5, most_copies=2)
    return mixing.allocate_copies(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report link frequencies."""
    tokenizer_paths = map(
        token_shards.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, *tokenizer_paths)
    digest = F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    aligned = store(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    with_support = alignment.add_link_support(
        aligned, alignment.count_token_pairs(aligned)
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return store(with_support.select("doc_id", *count_cols, "groups_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the training folds."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", held_out(folds=7).alias("held_out"), "text")
    model = ngram_model.train(
        docs.filter("NOT held_out"), scratch_folder(spark, "ngrams")
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scoring.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each finite vector, quantized to steps of 1/256.

    Vectors are deduplicated before fitting. ``deviation`` is exactly n squared times a vector's
    squared distance from the mean, or null if that overflows a long.
    """
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_finite("embedding")
    )
    quantized = finite_embeddings.selectExpr(
        "vec_id", "transform(embedding, c -> floor(256 * double(c))) AS x"
    )
    quantized = store(quantized)
    distinct_vectors = store(quantized.select("x").distinct())
    model = whitening.fit_whitening(distinct_vectors, "x", components=4)
    n, sums = whitening.column_sums(distinct_vectors, "x")

    def square_deviation(value: Column, total: Column) -> Column:
        scaled_diff = F.try_subtract(
            F.try_multiply(F.ifnull(value, F.lit(0)), F.lit(n)), total
        )
        return F.try_multiply(scaled_diff, scaled_diff)

    squared_deviations = F.zip_with(
        "x", F.lit(sums).cast("array<long>"), square_deviation
    )
    with_stats = quantized.select(
        "*",
        F.aggregate(squared_deviations, F.lit(0).cast("long"), F.try_add).alias(
            "deviation"
        ),
        F.struct(F.xxhash64("x").alias("long"), F.hash("x").alias("short")).alias(
            "digest"
        ),
    )
    whitened = store(whitening.whiten(with_stats, model, "x"))
    error = whitening.identity_error(
        whitened.dropDuplicates(["digest"]), len(model.variances)
    )
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, F.col("pos")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
