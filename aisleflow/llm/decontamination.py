"""Find benchmark items in documents using size-partitioned MinHash containment search (based on Zhu et al., 2016).

An item is contained in a document if the document has at least a given fraction of the item's distinct word shingles.
Both get a bottom-k MinHash signature: the smallest hashes of their shingles. A fixed-length signature would rarely
detect a short item in a long document, so documents and items are partitioned by size, and each pair of partitions is
searched to the depth that keeps the false negative probability within a given bound. Pairs that share a hash within
that depth are verified against the actual shingles.

Words are lowercased runs of letters and digits, so punctuation and formatting don't affect matching. A text with fewer
words than the shingle size is treated as a single shingle. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from aisleflow.llm.columns import unnest_row, slice_words, extract_words, nest_row
from aisleflow.operators.joins import (
    AdaptiveLookup,
    lookup_join,
    materialize_with_join_hint,
)
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.session import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Shingle counts within a size partition differ by at most this factor.
PARTITION_RATIO = 1.2
# Shingles found in more items than this (e.g. a shared instruction) count as common: matching on one would make all of
# those items candidates.
COMMON_SHINGLE_ITEMS = 8
# Size in 64-bit words of the Bloom filter that is broadcast instead of the benchmark, regardless of benchmark size.
BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Containment search parameters.

    ``miss_probability`` bounds the false negative rate at exactly ``threshold``; higher containment lowers the rate.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 <= self.miss_probability < 1
        ):
            raise ValueError(f"Impossible search: {self}")

    def depth(self, max_shingles: Column, min_shared: Column) -> Column:
        """Return how many of a document's smallest hashes to search.

        The probability that they include none of m shared shingles is at most (1 - depth / shingles) ** m.
        """
        return ceil(
            max_shingles * (1 - F.pow(lit(self.miss_probability), 1 / min_shared))
        ).cast("int")

    def shingles(self, combine: Callable[..., Column]) -> Column:
        """Return the distinct shingles of the ``words`` column, building each from its words with ``combine``."""
        words = col("words")
        starts = sequence(lit(0), greatest(F.size(words) - self.shingle_words, lit(0)))
        return array_distinct(
            transform(
                starts,
                lambda start: combine(*slice_words(words, start, self.shingle_words)),
            )
        )


DEFAULT_SEARCH = ContainmentSearchConfig()


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` whose ``text`` the document contains.

    The other columns are the item's shingle count (``n_shingles``), how many of those the document has (``n_shared``),
    and their ratio (``containment``). Texts that are null or have no words never match. Duplicate rows on either side
    count once, and null is treated as a regular ID. If either input is empty, the result is empty.
    """
    items = _prepare_benchmark_items(benchmark, config)
    signatures = AdaptiveLookup(_item_signatures(items))
    min_shared = signatures.rows.agg(F.min("least_shared")).first()[0] or 1
    texts = documents.select(struct("doc_id").alias("document"), "text")

    hashes = _document_signatures(texts, config, min_shared)
    matches = signatures.join(
        hashes if signatures.is_small else _apply_bloom_filter(hashes, signatures.rows),
        ["hash"],
        "document",
    )
    within_depth = col("rank") < config.depth(col("most_shingles"), col("least_shared"))
    candidates = materialize(
        matches.filter(within_depth).select("document", "item").distinct(), "candidates"
    )
    shared_counts = _count_shared_shingles(texts, candidates, items, config)
    verified = shared_counts.filter(col("n_shared") >= col("needed"))
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return verified.select(
        "document.doc_id", "item_id", "n_shingles", "n_shared", containment
    ).distinct()


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same ID are kept or dropped together.
    """
    contaminated_ids = find_benchmark_items(documents, benchmark, config).select(
        struct("doc_id").alias("document")
    )
    rows = nest_row(documents, document=struct("doc_id"))
    return unnest_row(
        rows.join(
            materialize_with_join_hint(contaminated_ids.distinct()), "document", "anti"
        )
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", prevent_inlining(extract_words(lower("text"), WORD_PATTERN))
    ).filter(F.size("words") > 0)


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return a bound of the partition containing ``size``: the upper with ``ceil``, the lower with ``floor``."""
    return F.pow(lit(PARTITION_RATIO), round_fn(log(PARTITION_RATIO, size)))


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContainmentSearchConfig
) -> DataFrame:
    items = _with_words(benchmark.select("item_id", "text").distinct()).select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        config.shingles(_join_words).alias("shingles"),
        config.shingles(xxhash64).alias("hashes"),
    )
    n_shingles = F.size("shingles").cast("bigint")
    n_required = ceil(n_shingles * lit(config.threshold).cast("decimal(10, 9)")).cast(
        "bigint"
    )
    return materialize(
        items.withColumns({"n_shingles": n_shingles, "needed": n_required}), "items"
    )


def _item_signatures(items: DataFrame) -> DataFrame:
    """Return one row per hash in each item's signature, with the lower bound of its partition as ``least_shared``.

    A signature omits one hash fewer than a document must share, so it always includes the smallest shared hash.
    Common shingles are omitted first. Since a document may share those instead, they lower the item's size partition.
    """
    hashes = items.select(
        "item", "n_shingles", "needed", explode("hashes").alias("hash")
    )
    common_hashes = (
        hashes.groupBy("hash").count().filter(col("count") > COMMON_SHINGLE_ITEMS)
    )
    item_window = Window.partitionBy("item")
    ranked = lookup_join(hashes, common_hashes, ["hash"], "item", "left").withColumns(
        {
            "place": row_number().over(
                item_window.orderBy(asc_nulls_first("count"), "hash")
            ),
            "assured": greatest(
                col("needed") - count("count").over(item_window), lit(1)
            ),
        }
    )
    signature_hashes = ranked.filter(
        col("place") <= col("n_shingles") - col("needed") + 1
    )
    return signature_hashes.select(
        "hash", "item", _partition_bound(col("assured"), floor).alias("least_shared")
    )


def _document_signatures(
    texts: DataFrame, config: ContainmentSearchConfig, min_shared: float
) -> DataFrame:
    """Return one row per ``hash`` in each document's signature, to the depth the smallest item partition requires."""
    hashed = _with_words(texts).select(
        "document", prevent_inlining(config.shingles(xxhash64)).alias("hashes")
    )
    with_size_bound = hashed.withColumn(
        "most_shingles", _partition_bound(F.size("hashes"), ceil)
    )
    signature = F.slice(
        sort_array("hashes"), 1, config.depth(col("most_shingles"), lit(min_shared))
    )
    return with_size_bound.select(
        "document", "most_shingles", posexplode(signature).alias("rank", "hash")
    )


def _count_shared_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    config: ContainmentSearchConfig,
) -> DataFrame:
    """For each candidate pair, count the item's shingles that have an exact match in the document.

    The shingle is a join key, so a long document is scanned once no matter how many candidate items it has.
    """
    item_shingles = items.select(
        "item", "item_id", "n_shingles", "needed", explode("shingles").alias("shingle")
    )
    candidate_shingles = lookup_join(candidates, item_shingles, ["item"], "document")
    candidate_docs = _with_words(
        texts.join(
            materialize_with_join_hint(candidates.select("document").distinct()),
            "document",
            "semi",
        )
    )
    versions = candidate_docs.select(
        "document", "words", prevent_inlining(xxhash64("text")).alias("version")
    )
    doc_shingles = versions.select(
        "document", "version", explode(config.shingles(_join_words)).alias("shingle")
    )
    prefiltered = _apply_bloom_filter(
        *(
            df.withColumn("hash", xxhash64("shingle"))
            for df in (doc_shingles, item_shingles)
        )
    )
    matches = prefiltered.join(
        candidate_shingles.hint("merge"), ["document", "shingle"]
    )
    return matches.groupBy("version", *candidate_shingles.drop("shingle").columns).agg(
        count_distinct("shingle").alias("n_shared")
    )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Use a fixed-size Bloom filter to drop most rows whose ``hash`` is not in ``build_df`` before the shuffle."""
    word_index = pmod("hash", lit(BLOOM_FILTER_WORDS)).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (24, 30, 36)
        )
    )
    bloom_filter = broadcast(
        build_df.groupBy(word_index).agg(bit_or(bitmask).alias("set_bits"))
    )
    return (
        probe_df.select("*", word_index)
        .join(bloom_filter, "word")
        .filter(col("set_bits").bitwiseAND(bitmask) == bitmask)
    )
