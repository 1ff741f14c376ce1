"""A Bloom filter cascade: exact set membership for keys from a known universe (Larisch et al., 2017).

The first level holds the member keys. The second holds the non-members that pass the first, the third the members that
pass the second, and so on until no false positives remain. A key is a member if it passes an odd number of consecutive
levels. The cascade takes a few bytes per member and grows only logarithmically with the universe, so it is embedded in
the query plan as a literal and lookups need no join. It is built and probed with native Spark functions.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bit_or,
    bool_or,
    col,
    conv,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from aisleflow.llm.columns import let
from aisleflow.session import materialize, temporary_tables

MAX_CASCADE_BYTES = 32 * 1024 * 1024
# Denser levels would save a few bits per key, but each additional level costs a Spark job.
FALSE_POSITIVE_RATE = 1 / 16


class CascadeTooLargeError(ValueError):
    """Raised when a key set's cascade is too large to send to every task."""


@dataclass(frozen=True)
class CascadeLevel:
    first_bit: int
    n_bits: int
    n_hashes: int

    def as_column(self) -> Column:
        return F.struct(
            *(
                lit(value).cast("bigint").alias(name)
                for name, value in vars(self).items()
            )
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[CascadeLevel, ...] = ()
    bits: bytes = b""

    def contains(self, key: Column) -> Column:
        """Test membership. There are no false negatives, and false positives occur only outside the universe."""
        return key.isNotNull() & (self.levels_passed(key) % 2 == 1)

    def levels_passed(self, key: Column) -> Column:
        def probe_level(n_passed: Column, level: Column) -> Column:
            params = level["shape"]
            all_bits_set = forall(
                _hash_indices(params),
                lambda hash_index: let(
                    _bit_position(key, params, hash_index), self._is_set
                ),
            )
            return when(
                (n_passed == level["number"]) & all_bits_set, n_passed + 1
            ).otherwise(n_passed)

        levels = [
            F.struct(lit(index).alias("number"), level.as_column().alias("shape"))
            for index, level in enumerate(self.levels)
        ]
        return aggregate(array(*levels), lit(0), probe_level) if levels else lit(0)

    def _is_set(self, bit: Column) -> Column:
        byte = substring(lit(self.bits), shiftright(bit, 3).cast("int") + 1, 1)
        return (
            bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
        )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, most_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes the ``key`` values in ``members_df`` from all others in ``universe_df``.

    Duplicate keys are allowed and nulls are ignored. The universe is scanned twice, and only keys that pass the first
    level are shuffled. Raises ``CascadeTooLargeError`` before collecting bits that would exceed ``most_bytes``.
    """
    with temporary_tables(members_df.sparkSession):
        members_df = materialize(members_df.select("key").dropna().distinct(), "listed")
        n_members = members_df.count()
        if not n_members:
            return BloomCascade()
        universe_df = universe_df.select("key").dropna()
        # At this rate, the expected number of false positives is at most the number of members.
        fp_rate = min(FALSE_POSITIVE_RATE, n_members / max(universe_df.count(), 1))
        cascade = _add_level(BloomCascade(), members_df, n_members, fp_rate, most_bytes)

        positives_df = universe_df.filter(cascade.contains(col("key"))).withColumn(
            "is_listed", lit(False)
        )
        grouped = positives_df.union(
            members_df.withColumn("is_listed", lit(True))
        ).groupBy("key")
        candidates_df = materialize(
            grouped.agg(bool_or("is_listed").alias("is_listed")), "undecided"
        )
        while True:
            misclassified_df = candidates_df.filter(
                cascade.contains(col("key")) != col("is_listed")
            )
            if not (n_misclassified := misclassified_df.count()):
                return cascade
            cascade = _add_level(
                cascade,
                misclassified_df,
                n_misclassified,
                FALSE_POSITIVE_RATE,
                most_bytes,
            )


def _add_level(
    cascade: BloomCascade, keys: DataFrame, n_keys: int, fp_rate: float, most_bytes: int
) -> BloomCascade:
    n_hashes = math.ceil(-math.log2(fp_rate))
    n_bytes = 8 * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    if len(cascade.bits) + n_bytes > most_bytes:
        raise CascadeTooLargeError(f"The cascade needs more than {most_bytes} bytes")
    level = CascadeLevel(8 * len(cascade.bits), 8 * n_bytes, n_hashes)
    probes_df = keys.select(
        "key", explode(_hash_indices(level.as_column())).alias("probe")
    )
    set_bits_df = probes_df.select(
        _bit_position(col("key"), level.as_column(), col("probe")).alias("bit")
    )
    words_df = set_bits_df.groupBy(shiftright("bit", 6)).agg(
        bit_or(expr("shiftleft(1L, int(bit % 64))"))
    )
    bits = bytearray(cascade.bits) + bytes(n_bytes)
    for word_index, word in words_df.collect():
        struct.pack_into("<q", bits, 8 * word_index, word)
    return BloomCascade((*cascade.levels, level), bytes(bits))


def _hash_indices(level: Column) -> Column:
    return sequence(lit(1), level["n_hashes"])


def _bit_position(key: Column, level: Column, hash_index: Column) -> Column:
    return level["first_bit"] + pmod(
        xxhash64(key, level["first_bit"], hash_index), level["n_bits"]
    )
