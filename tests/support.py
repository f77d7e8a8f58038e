"""Helpers for building small test tables and pages and for comparing results.

All ads, names and phone numbers in the tests are synthetic.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.classic import dataframe as classic
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.schemas import Table
from forecourt.sources.store import Store

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(hours: float = 0) -> datetime:
    return START_TIME + timedelta(hours=hours)


def cache_key(url: str) -> str:
    return hashlib.sha256(url.encode()).hexdigest()[:16]


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_table_file(base_dir: str, table: Table, *rows: tuple | dict) -> None:
    """Append the rows as a new Parquet file to a table in a data or inbox directory."""
    table_dir = Path(base_dir) / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table.schema, rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [
        tuple(row.values())
        for row in collect_records(rows.select(*columns or rows.columns))
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession, expression: str, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column ``x`` and return the results in input order."""
    df = create_df(spark, f"n int, x {data_type}", enumerate(values))
    return [
        result for _, result in tuples(df.selectExpr("n", f"{expression} AS result"))
    ]


def page(props: dict) -> str:
    payload = json.dumps({"props": {"pageProps": props}})
    return f'<html><body><script id="__NEXT_DATA__" type="application/json">{payload}</script></body></html>'


def search_page(*cards: object) -> str:
    return page({"componentProps": {"ads": {"ads": cards}}})


def card(listing_id: object, price: object = None, **fields: object) -> dict:
    return {"listId": listing_id, "price": {"value": price}, **fields}


def make_ad_page(ad: object, entities: Mapping | None = None) -> str:
    return page(
        {
            "apolloState": {
                "ROOT_QUERY": {'getPublishedAd({"id":1})': {"ad": ad}},
                **(entities or {}),
            }
        }
    )


def make_priced_ad_page(listing_id: object, price: object) -> str:
    return make_ad_page({"listId": listing_id, "price": {"withoutCurrency": price}})


def visit(visit_seq: int, html: str | None, run_id: int = 1, hours: float = 0) -> tuple:
    return visit_seq, run_id, 1, visit_seq, f"search/{visit_seq}", at(hours), html


def listing(listing_id: str, **columns: object) -> dict:
    """Build a row for either listing table, with ``columns`` overriding the defaults."""
    defaults = {
        "url": "",
        "scraped_at": at(),
        "search_page": 1,
        "n_photos": 0,
        "parse_errors": [],
    }
    return {"listing_id": listing_id, **defaults, **columns}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(table: Table):
    """Inject a failure after rows for ``table`` are written but before they are published, and assert the job fails."""
    original_publish = Store._publish

    def publish_or_fail(store, target_table, *args, **kwargs):
        if target_table == table:
            raise InterruptedError("stopped by the test")
        original_publish(store, target_table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "_publish", publish_or_fail)
        yield


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plan of every DataFrame written or collected within the block, from any thread."""
    plans = []

    def patch_action(cls: type, action: str, get_df) -> None:
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        patch.setattr(cls, action, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
        for action in ("collect", "count", "toArrow"):
            patch_action(classic.DataFrame, action, lambda rows: rows)
        yield plans


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the application's cumulative shuffle write size in bytes."""
    return _get_executor_summary(spark).totalShuffleWrite()


def read_bytes(spark: SparkSession) -> int:
    """Return the cumulative bytes read from files by the application's tasks."""
    return _get_executor_summary(spark).totalInputBytes()


def _get_executor_summary(spark: SparkSession):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head()


@contextmanager
def recorded_files():
    """Capture the input files of every Parquet scan created within the block, from any thread."""
    files = set()
    original_read = DataFrameReader.parquet

    def wrapper(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        files.update(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", wrapper)
        yield files


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats approximately."""

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
        )

    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected.cast(actual.schema))
    ):
        approx_row = {
            name: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for name, v in expected_row.items()
        }
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if actual_row[name] != approx_row[name]
        }
        assert not differences, f"{differences} in {actual_row}"
