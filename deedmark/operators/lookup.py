"""Join a large, possibly skewed table to a lookup table, choosing the strategy by the lookup's measured size."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmark.operators.reshape import alias_columns
from deedmark.sources.storage import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 64
# Keys with at least this share of the rows are salted. This caps salted keys at 1,000, regardless of cardinality.
HOT_KEY_SHARE = 0.001


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with its JSON-encoded size and any extra aggregates computed in the same pass."""

    table: DataFrame
    size_bytes: int
    figures: Mapping[str, Any]

    @classmethod
    def of(cls, table: DataFrame, **aggregates: Column) -> Self:
        """Checkpoint the table before computing its statistics, so they describe the data that will be joined."""
        size = F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))
        checkpointed_df = checkpoint_dataframe(table)
        stats = (
            checkpointed_df.agg(size.alias("size_bytes"), *alias_columns(aggregates))
            .first()
            .asDict()
        )
        return cls(checkpointed_df, stats["size_bytes"] or 0, stats)

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Add the lookup's columns to `df` with a null-safe inner or left join.

        A small lookup is broadcast to avoid shuffling `df`. For a large one, an extra scan of `df` detects
        hot keys, and only their lookup rows are replicated across `SALT_BUCKETS` salts. The salt is based on
        the input partition ID, so it spreads out duplicate rows and is stable across task retries.
        """
        table = self.table
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            table = F.broadcast(table)
        else:
            key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys))
            hot_hashes = (
                df.select(key_hash.alias("key"))
                .freqItems(["key"], HOT_KEY_SHARE)
                .first()[0]
            )
            n_salts = F.when(key_hash.isin(hot_hashes), SALT_BUCKETS).otherwise(1)
            df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            table = table.hint("merge")
            join_keys = [*join_keys, "_salt"]
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(lookup_key))
            for key, lookup_key in key_aliases.items()
        ]
        if where is not None:
            conditions.append(where)
        joined_df = df.join(
            table.withColumnsRenamed(key_aliases),
            reduce(operator.and_, conditions),
            how,
        )
        return joined_df.drop("_salt", *key_aliases.values())
