"""Hash buckets: Parquet folders partitioned by a hex prefix of the key's hash.

The buckets for a batch of keys can be computed from the keys, so lookups read and merges rewrite only those.
Each extra digit splits a bucket into sixteen, so one table can mix prefix lengths. A small table
uses zero digits, and a large one uses as many as needed to keep its buckets small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.bloom import bloom_semi_join
from forecourt.operators.merge import upsert_rows
from forecourt.sources.filesystem import Location
from forecourt.sources.parquet import write_parquet
from forecourt.sources.schemas import Table
from forecourt.sources.sizes import estimate_parquet_bytes

BUCKET_COLUMN = "key_prefix"

# A bucket is split when it would exceed this size. Can be overridden in the session config.
BUCKET_BYTES = 32 * 2**20
BUCKET_BYTES_SETTING = "spark.forecourt.bucketBytes"

# Caps the bucket count, and the prefixes collected to the driver, at 65,536. Beyond that, buckets grow instead.
MAX_DIGITS = 4

# Maximum number of keys pushed down to the Parquet reader to skip non-matching row groups and pages.
MAX_PUSHDOWN_KEYS = 500

_HEX_PREFIX = "0x"


class KeyLookup:
    """A table lookup by full or partial key. ``keys`` is read more than once."""

    def __init__(self, table: Table, keys: DataFrame):
        self.table, self.keys = table, keys

    def buckets(self, folders: Sequence[str]) -> list[str]:
        """Return the folders that may contain any of the keys. The rest are pruned without listing their files."""
        digits = max(map(digits_of, folders), default=0)
        if not digits or self.table.key[0] not in self.keys.columns:
            return list(folders)
        prefixes = (
            with_bucket(self.keys, self.table, digits)
            .select(BUCKET_COLUMN)
            .distinct()
            .collect()
        )
        candidates = {
            prefix[: len(_HEX_PREFIX) + length]
            for (prefix,) in prefixes
            for length in range(digits + 1)
        }
        return [
            folder for folder in folders if _parse_bucket_prefix(folder) in candidates
        ]

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match any of the keys, filtering at scan time."""
        return (
            rows.filter(self._condition)
            if self._condition
            else bloom_semi_join(rows, self.keys)
        )

    @cached_property
    def _condition(self) -> str | None:
        column, *other_columns = self.keys.columns
        if other_columns or self.table.types[column] not in ("string", "int", "bigint"):
            return None
        hex_keys = (
            self.keys.dropna()
            .selectExpr(f"hex(string({column}))")
            .take(MAX_PUSHDOWN_KEYS + 1)
        )
        if len(hex_keys) > MAX_PUSHDOWN_KEYS:
            return None
        literals = {
            f"CAST(string(X'{hex_key}') AS {self.table.types[column]})"
            for (hex_key,) in hex_keys
        }
        return f"{column} IN ({', '.join(sorted(literals))})" if literals else "false"


def choose_prefix_digits(spark: SparkSession, n_bytes: int) -> int:
    """Return the shortest prefix length, up to ``MAX_DIGITS``, that fits ``n_bytes`` into buckets of the target size."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
    return next(
        (
            digits
            for digits in range(MAX_DIGITS)
            if n_bytes <= bucket_bytes * 16**digits
        ),
        MAX_DIGITS,
    )


def digits_of(folder: str) -> int:
    return len(_parse_bucket_prefix(folder)) - len(_HEX_PREFIX)


def with_bucket(rows: DataFrame, table: Table, digits: int) -> DataFrame:
    """Add the bucket column, derived from a hash of the first key column."""
    key = table.key[0]
    hashed = f"lpad(hex(xxhash64(CAST({key} AS {table.types[key]}))), 16, '0')"
    prefix = (
        f"'{_HEX_PREFIX}' || left({hashed}, {digits})" if digits else f"'{_HEX_PREFIX}'"
    )
    return rows.selectExpr("*", f"{prefix} AS {BUCKET_COLUMN}")


def bucket_without_shuffle(
    rows: DataFrame, table: Table, n_bytes: int | None = None
) -> DataFrame:
    """Assign buckets without a shuffle. Each task writes to every bucket, so at most sixteen are used."""
    return with_bucket(
        rows,
        table,
        min(
            choose_prefix_digits(
                rows.sparkSession, n_bytes or estimate_parquet_bytes(rows)
            ),
            1,
        ),
    )


def bucket_by_size(rows: DataFrame, table: Table) -> DataFrame:
    """Repartition a full table into buckets, choosing the bucket count from its estimated size."""
    digits = choose_prefix_digits(rows.sparkSession, estimate_parquet_bytes(rows))
    return _repartition_by_bucket(table, digits, with_bucket(rows, table, digits))


def merged(
    table: Table,
    folders: Sequence[str],
    scan: Callable[[list[str]], DataFrame],
    changes: DataFrame,
) -> tuple[list[str], DataFrame]:
    """Upsert ``changes`` and return the unaffected folders and the merged rows that replace the rest.

    Existing rows keep their bucket, and therefore their task. Changes use the table's longest prefix length.
    """

    def assign_buckets(rows: DataFrame, digits: int) -> DataFrame:
        return (
            with_bucket(rows, table, digits)
            if digits
            else bucket_without_shuffle(rows, table)
        )

    affected = KeyLookup(table, changes.select(*table.key)).buckets(folders)
    prefix_lengths = sorted(set(map(digits_of, folders))) or [0]
    existing = (
        assign_buckets(
            scan([folder for folder in affected if digits_of(folder) == n]), n
        )
        for n in prefix_lengths
    )
    rows = upsert_rows(
        reduce(lambda acc, df: acc.union(df), existing),
        assign_buckets(changes.select(table.columns), prefix_lengths[-1]),
        table.key,
        (
            partial(_repartition_by_bucket, table, prefix_lengths[-1])
            if prefix_lengths[-1]
            else None
        ),
    )
    return sorted(set(folders) - set(affected)), rows


def write_buckets(rows: DataFrame, table: Table, path: str) -> list[str]:
    """Write rows to a new folder and return its partition folder names. Unbucketed input goes into a single bucket."""
    table.check(
        {name: data_type for name, data_type in rows.dtypes if name != BUCKET_COLUMN}
    )
    rows = (
        rows if BUCKET_COLUMN in rows.columns else with_bucket(rows, table, 0)
    ).selectExpr(*table.columns, BUCKET_COLUMN)
    write_parquet(rows, path, [BUCKET_COLUMN], _parquet_options(table))
    return sorted(
        name
        for name, _ in Location(rows.sparkSession, path).children()
        if name.startswith(BUCKET_COLUMN)
    )


def _repartition_by_bucket(table: Table, digits: int, rows: DataFrame) -> DataFrame:
    """Repartition so that each bucket is written as one or a few files, sorted by key."""
    # With fewer partitions than buckets, each split of a large partition would write to all of its buckets.
    return rows.hint("rebalance", 16**digits, BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN, *table.key
    )


def _parquet_options(table: Table) -> dict[str, str]:
    return {
        # Files sorted by key allow page skipping on the key column, but a matching page is read in full.
        "parquet.page.row.count.limit": "32" if "html" in table.types else "2000",
        # Unsorted files are skipped using Parquet's built-in Bloom filter, sized here at 16 to 256 KB.
        f"parquet.bloom.filter.enabled#{table.key[0]}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2**18),
    }


def _parse_bucket_prefix(folder: str) -> str:
    return folder.partition(f"/{BUCKET_COLUMN}=")[2] or _HEX_PREFIX
