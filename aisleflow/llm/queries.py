"""Queries that run the corpus operators on full tables with their production parameters.

Each takes a session and the path of a *corpus*: a folder with the Parquet tables ``documents``, ``labels``,
``benchmark`` and ``pages``. Each returns a report containing digests rather than the full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from aisleflow.llm import (
    decontamination,
    jaccard,
    language_model,
    licenses,
    mixing,
    quality,
    sharding,
    urls,
    warc,
)
from aisleflow.llm.columns import is_held_out, text_or_empty
from aisleflow.llm.license_templates import FAMILY_NAMES, TEMPLATES
from aisleflow.session import materialize, scratch_folder
from aisleflow.tables.files import escape_glob

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_path}/{table}.parquet")


def training_labels(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return the labels, excluding the fold held out for evaluating the classifier."""
    return read_table(spark, corpus_path, "labels").filter(~is_held_out(QUALITY_FOLDS))


def benchmark_contamination(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 75% of the item's five-word shingles."""
    documents, benchmark = (
        read_table(spark, corpus_path, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_items(documents, benchmark)


def near_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.near_duplicate_groups(read_table(spark, corpus_path, "documents"))


def language_model_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on 90% of the documents."""
    return language_model.score_texts(
        read_table(spark, corpus_path, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def url_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each page's verdict and its matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = urls.apply_url_rules(
        read_table(spark, corpus_path, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


def shuffled_shards(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with the size and checksum of the shuffled text.

    Shards are balanced by row count, as recorded in ``law``. Assignments aren't stable when a shard is added, so
    ``grown_shard`` is null. ``size`` is the text length in bytes (0 for null) plus one byte for a separator.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, corpus_path, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Detect each document's licences. The ``base`` columns and word positions cover only plain family-name matches."""
    documents = read_table(spark, corpus_path, "documents")
    is_base = col("template").isin([TEMPLATES.index(name) for name in FAMILY_NAMES])
    summary = licenses.summarize_spans(
        documents,
        licenses.find_license_spans(documents, TEMPLATES),
        n_base=count_if(is_base),
        first_word=F.min(when(is_base, col("first_word"))),
        last_word=F.max(when(is_base, col("first_word"))),
        base_labels=sort_array(collect_set(when(is_base, col("label")))),
    )
    n_base = coalesce("n_base", lit(0)).alias("n_base")
    label_columns = [
        concat_ws(",", name).alias(name) for name in ("base_labels", "labels")
    ]
    return summary.select(
        "doc_id", "n_words", n_base, "first_word", "last_word", *label_columns, "score"
    )


def quality_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    documents = read_table(spark, corpus_path, "documents").select("doc_id", "text")
    scored = quality.score_quality(
        documents,
        quality.fit_quality_model(documents, training_labels(spark, corpus_path)),
    )
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Count the words ``taken`` from each document in a mixture that assigns ``SOURCE_WEIGHTS`` round-robin.

    Copies are counted per input row, even when ids are null or duplicated.
    """
    measured = mixing.measure_documents(read_table(spark, corpus_path, "documents"))
    sizes = materialize(
        measured.withColumn("number", monotonically_increasing_id()), "numbered"
    )
    plan = mixing.plan_mixture(sizes, mixing.cycling_weights(SOURCE_WEIGHTS))
    sampled_sizes = (
        mixing.mix_sources(sizes, plan)
        .groupBy("number")
        .agg(F.sum("size").alias("taken"))
    )
    words_taken = coalesce("taken", lit(0)).alias("taken")
    report = mixing.with_copies(sizes, plan).join(sampled_sizes, "number", "left")
    return report.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def archived_pages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch folder, read them back, and report on each page.

    Sizes and digests are computed from the bytes read back. A revisit uses the payload of its original response.
    """
    folder = scratch_folder(spark, "warc")
    warc.write_warc(read_table(spark, corpus_path, "pages"), folder)
    records = warc.read_warc(spark, escape_glob(folder)).select(
        col("headers")[warc.PAGE_ID].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_fields = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(
        materialize(records, "records"), ["page_id", *payload_fields]
    )
    payload_columns = [
        coalesce(col("original")[name], name).alias(name) for name in payload_fields
    ]
    return resolved.select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
