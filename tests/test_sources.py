"""Tests for the table store, input tables, file readers and the flattened export."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.jobs.maintenance import compact_tables
from forecourt.sources import listing
from forecourt.sources.export import flatten_for_export
from forecourt.sources.files import read_html_pages, read_seed_file, read_seed_urls
from forecourt.sources.filesystem import Location
from forecourt.sources.schemas import (
    FOUND_URLS,
    LISTINGS,
    SEEN_URLS,
    SchemaError,
    Table,
)
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.store import KeyViolationError, Store
from forecourt.sources.tables import validate_input_schemas, read_table
from tests.support import (
    create_arrow_table,
    at,
    append_table_file,
    create_df,
    stop_before_publishing,
    tuples,
)

A = ("a", "first", True)
B = ("b", None, False)
C = ("c", "", False)


def create_urls_df(spark, *rows):
    return create_df(spark, SEEN_URLS.schema, rows)


def test_reading_unwritten_table_returns_empty_df_without_writing(
    spark, inputs, store_dir
):
    for df in (
        Store(spark, store_dir, inputs).read(LISTINGS),
        read_table(spark, inputs, LISTINGS),
    ):
        assert dict(df.dtypes) == LISTINGS.types
        assert df.count() == 0
    assert not Path(store_dir).exists()


def test_read_table_raises_on_missing_directory(spark, inputs):
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{inputs}-typo", LISTINGS)


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, inputs):
    append_table_file(
        inputs, Table(SEEN_URLS.name, ("url",), "url string, fetched int"), ("a", 1)
    )
    with pytest.raises(SchemaError, match="discovered is missing.*fetched is int"):
        validate_input_schemas(spark, inputs, LISTINGS, SEEN_URLS)


def test_schema_validation_allows_extra_columns_and_narrower_types(spark, inputs):
    schema = "note string, batch_seq int, url string, discovered string, found_at timestamp_ntz"
    append_table_file(
        inputs,
        Table(FOUND_URLS.name, FOUND_URLS.key, schema),
        ("x", 1, "a", None, at().replace(tzinfo=None)),
    )
    validate_input_schemas(spark, inputs, FOUND_URLS)
    assert tuples(read_table(spark, inputs, FOUND_URLS)) == [(1, "a", None, at())]


def test_rejected_and_failed_writes_leave_table_unchanged(spark, store_dir):
    store = Store(spark, store_dir)
    store.write(
        SEEN_URLS, create_urls_df(spark, A).select("fetched", "url", "discovered")
    )
    with pytest.raises(SchemaError, match="extra is unknown"):
        store.write(SEEN_URLS, create_urls_df(spark, B).withColumn("extra", F.lit(1)))
    for rows in ([B, B], [(None, "x", True)]):
        with pytest.raises(KeyViolationError):
            store.write(SEEN_URLS, create_urls_df(spark, *rows))
    with pytest.raises(Exception, match="task lost"):
        store.write(
            SEEN_URLS,
            store.read(SEEN_URLS).withColumn(
                "url", F.expr("string(raise_error('task lost'))")
            ),
        )
    with stop_before_publishing(SEEN_URLS):
        store.write(SEEN_URLS, create_urls_df(spark, B))
    assert tuples(Store(spark, store_dir).read(SEEN_URLS)) == [A]
    store.write(SEEN_URLS, create_urls_df(spark, C))
    assert tuples(Store(spark, store_dir).read(SEEN_URLS)) == [C]


def test_loads_are_incremental_and_later_patches_take_precedence(
    spark, inputs, store_dir
):
    append_table_file(inputs, SEEN_URLS, A)
    store = Store(spark, store_dir, start_from=inputs)
    initial_df = store.read(SEEN_URLS)
    assert tuples(
        store.append_missing(SEEN_URLS, create_urls_df(spark, ("a", "again", False), B))
    ) == [B]
    store.patch(SEEN_URLS, create_urls_df(spark, ("b", "early", False), C))
    store.patch(SEEN_URLS, create_urls_df(spark, ("b", None, True)))

    reopened = Store(spark, store_dir)
    expected = [A, ("b", None, True), C]
    assert tuples(reopened.read(SEEN_URLS)) == expected
    assert (
        tuples(
            reopened.read(SEEN_URLS, matching=create_urls_df(spark, A, B).select("url"))
        )
        == expected[:2]
    )
    assert tuples(initial_df) == [A]
    assert [reopened.compact(SEEN_URLS), reopened.compact(SEEN_URLS)] == [4, 0]
    assert tuples(reopened.read(SEEN_URLS)) == expected


def test_compaction_produces_single_part_and_store_is_portable(
    spark, inputs, store_dir, tmp_path
):
    append_table_file(inputs, SEEN_URLS, A)
    store = Store(spark, store_dir, start_from=inputs)
    store.append(SEEN_URLS, create_urls_df(spark, B))
    store.patch(SEEN_URLS, create_urls_df(spark, ("a", "late", True), C))
    assert compact_tables(spark, store_dir).figures[SEEN_URLS.name] == 3
    assert (
        len(store.manifest(SEEN_URLS).parts),
        store.manifest(SEEN_URLS).patches,
    ) == (1, [])
    copy_dir = str(shutil.copytree(store_dir, tmp_path / "copy"))
    assert tuples(read_table(spark, copy_dir, SEEN_URLS)) == [("a", "late", True), B, C]


@pytest.mark.parametrize("write", [Store.append, Store.patch, Store.merge])
def test_table_is_unaffected_by_overwriting_its_bootstrap_input(
    spark, inputs, store_dir, write
):
    append_table_file(inputs, SEEN_URLS, A)
    write(
        Store(spark, store_dir, start_from=inputs), SEEN_URLS, create_urls_df(spark, B)
    )
    (file,) = Path(inputs).glob("*/*.parquet")
    pq.write_table(create_arrow_table(SEEN_URLS.schema, [B]), file)
    assert tuples(Store(spark, store_dir, start_from=inputs).read(SEEN_URLS)) == [A, B]


def test_latest_manifest_lookup_avoids_linear_scan(spark, store_dir, monkeypatch):
    table_dir = Path(store_dir, SEEN_URLS.name)
    probes = []
    exists = Location.exists
    table_dir.mkdir(parents=True)
    for version in range(1, 3_001):
        (table_dir / f"version-{version:010d}.json").write_text(
            json.dumps({"version": version})
        )
    monkeypatch.setattr(
        Location, "exists", lambda location: probes.append(location) or exists(location)
    )
    store = Store(spark, store_dir)
    assert store.manifest(SEEN_URLS).version == 3_000 and len(probes) < 50
    probes.clear()
    assert store.manifest(SEEN_URLS).version == 3_000 and len(probes) == 1


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = materialize(outer_df).inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert outer_df.count() == 3


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note.json"))
    location.publish("première".encode())
    with pytest.raises(FileExistsError):
        location.publish(b"seconde")
    assert location.read_text() == "première"


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Location(spark, file).uri.startswith(Location(spark, checkpoint_dir).uri)
        for file in files
    )


def test_reads_only_top_level_html_files_with_content_intact(spark, tmp_path):
    pages_dir = tmp_path / "saved pages [1]"
    pages = {"a": "\ufeffé\r\n🚗\n", "empty": "", "b c+%41.x": "text", "à vide": ""}
    pages |= {
        "_x": "underscore",
        ".y": "dot",
        "10:30": "colon",
        "_:": "both",
        "_empty": "",
    }
    for subdir in ("day=1", "more.html", "_more.html"):
        (pages_dir / subdir).mkdir(parents=True)
        (pages_dir / subdir / "nested.html").write_text("nested")
        (pages_dir / subdir / "nested-empty.html").touch()
    (pages_dir / "notes.txt").write_text("other")
    for name, html in pages.items():
        (pages_dir / f"{name}.html").write_bytes(html.encode())
    expected = sorted((f"{name}.html", name, html) for name, html in pages.items())
    assert tuples(read_html_pages(spark, f"{pages_dir}/")) == expected


def test_driver_lists_directory_once_and_flushes_names_in_batches(
    spark, tmp_path, monkeypatch
):
    for number in range(25):
        (tmp_path / f"{number}.html").write_text("x" * number)
    (tmp_path / "inner").mkdir()
    events = []
    children = Location.children
    publish = Location.publish
    monkeypatch.setattr(listing, "NAMES_AT_A_TIME", 10)
    monkeypatch.setattr(
        Location,
        "children",
        lambda location: (events.append("n") or child for child in children(location)),
    )
    monkeypatch.setattr(
        Location, "publish", lambda *args: events.append(" ") or publish(*args)
    )
    file_listing = listing.list_files(spark, str(tmp_path), ".html")
    assert events.count("n") == 26 and max(map(len, "".join(events).split())) <= 11
    assert (file_listing.n_files, file_listing.n_bytes) == (25, 300)
    assert tuples(file_listing.files) == sorted(
        (f"{number}.html", number) for number in range(25)
    )


def test_hadoop_only_filesystem_falls_back_to_spark_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "NAMES_AT_A_TIME", 2)
    pages = {"a": "é\r\n", "empty": "", "b c+%41 [1]": "text", "c": "third"}
    for name, html in pages.items():
        (tmp_path / f"{name}.html").write_bytes(html.encode())
    (tmp_path / "inner.html").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.saved.link./pages", tmp_path.as_uri()
    )
    assert tuples(
        read_html_pages(spark, "viewfs://saved/pages"), "cache_key", "html"
    ) == sorted(pages.items())
    (tmp_path / "_hidden.html").write_text("x")
    with pytest.raises(OSError, match="_hidden.html"):
        read_html_pages(spark, "viewfs://saved/pages")


def test_empty_directory_returns_no_pages(spark, tmp_path):
    assert tuples(read_html_pages(spark, str(tmp_path))) == []


def test_read_seed_urls_drops_comments_and_blank_lines_but_keeps_duplicates(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_bytes(
        "\n  # note\r\nu#top\r\t u\u00a0# why\n \nnot a URL ".encode()
    )
    (tmp_path / "comments.txt").write_text("# nothing here")
    (tmp_path / "empty.txt").touch()
    assert tuples(read_seed_urls(spark, str(tmp_path))) == [
        ("a.txt", 1, "u"),
        ("a.txt", 2, "u"),
        ("a.txt", 3, "not a URL"),
    ]


@pytest.mark.parametrize("name", ["seeds.list", "_x.txt", "10:30.txt"])
def test_reads_single_seed_file_regardless_of_name(spark, tmp_path, name):
    (tmp_path / name).write_text("u # first\n\nv")
    (tmp_path / "other.txt").write_text("w")
    assert tuples(read_seed_urls(spark, str(tmp_path / name))) == [
        (name, 1, "u"),
        (name, 2, "v"),
    ]
    assert tuples(read_seed_file(spark, str(tmp_path / name))) == [("u",), ("v",)]
    assert read_seed_urls(spark, str(tmp_path)).count() == 1 + 2 * name.endswith(".txt")


def test_missing_or_unreadable_file_error_includes_filename(spark, tmp_path):
    for reader in (read_seed_urls, read_seed_file):
        with pytest.raises(FileNotFoundError, match="nowhere.txt"):
            reader(spark, str(tmp_path / "nowhere.txt"))
    (tmp_path / "_gone.txt").write_text("u")
    seeds_df = read_seed_urls(spark, str(tmp_path))
    (tmp_path / "_gone.txt").unlink()
    with pytest.raises(Exception, match="cannot read .*_gone.txt"):
        seeds_df.count()


def test_export_serializes_arrays_booleans_and_timestamps(spark):
    df = create_df(
        spark,
        "n int, scraped_at timestamp, is_urgent boolean, equipment array<string>, parse_errors array<string>",
        [
            (1, at(), True, ["abs", None, 'caméra","\\\n'], []),
            (2, None, None, [], ["x"]),
            (3, None, False, None, None),
        ],
    )
    assert tuples(flatten_for_export(df)) == [
        (1, "2025-03-03T00:00:00+00:00", 1, r'["abs", null, "caméra\",\"\\\n"]', "[]"),
        (2, None, None, None, '["x"]'),
        (3, None, 0, None, None),
    ]
