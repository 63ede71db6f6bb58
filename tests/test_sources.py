"""Tests for table store versioning, CSV and JSON files, and the relational database."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from duebook import AR, TableStore, read_ledger
from duebook.schema import PAYMENTS, SUBMISSIONS, TABLES, Feed, Table
from duebook.sources import store as stores
from duebook.sources.csv import export_ledger, read_csv, read_export, write_csv
from duebook.sources.files import read_feed, read_table
from duebook.sources.store import Append, Replace, Run, Upsert, attach_ledger
from tests.books import LedgerBuilder, build_sample_ledger
from tests.comparing import collect_sorted_rows
from tests.odd_books import EDGE_CASE_STRINGS

RECEIPTS = Table(AR, PAYMENTS)
HEADER = ",".join(RECEIPTS.fields)
CSV_LINE = "1,P-1,2,2026-07-01,3.50,Cash,,false,2026-07-01 08:00:00,2026-07-01 08:00:00"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(params=["odd_folder", "empty_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def _make_labelled_rows(spark, label, *ids):
    df = spark.range(0, 10, numPartitions=1).where(col("id").isin(*ids))
    return df.withColumn("label", lit(str(label)))


def test_appends_and_upserts_accumulate_and_preserve_version_history(spark, store):
    id_batches = [(1, 2, 3), (2, 4), (5,), (2, 5), (1, 6), (7,), (6, 7), (3,)]
    expected, history = {}, []
    for batch_index, ids in enumerate(id_batches):
        df = _make_labelled_rows(spark, batch_index, *ids)
        change = Upsert("t", df, ["id"]) if expected.keys() & ids else Append("t", df)
        store.apply(stores.Draft.write, change)
        expected |= dict.fromkeys(ids, str(batch_index))
        history.append(sorted(expected.items()))
        assert store.current().number == batch_index + 1
    assert [
        collect_sorted_rows(store.version(n + 1).read("t"))
        for n in range(len(id_batches))
    ] == history
    assert len(store.version(5).tables["t"].folders) == 1


def test_write_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), ids_per_partition=3)

    def apply_and_list_written_partitions(change):
        existing_files = set(tmp_path.glob("t/*/*/*.parquet"))
        store.apply(stores.Draft.write, change)
        return sorted(
            file.parent.name
            for file in set(tmp_path.glob("t/*/*/*.parquet")) - existing_files
        )

    assert (
        len(
            apply_and_list_written_partitions(
                Upsert("t", _make_labelled_rows(spark, "a", *range(8)), ["id"])
            )
        )
        == 3
    )
    assert apply_and_list_written_partitions(
        Upsert("t", _make_labelled_rows(spark, "b", 4), ["id"])
    ) == ["id_range=1"]
    assert (
        apply_and_list_written_partitions(
            Upsert("t", _make_labelled_rows(spark, "c"), ["id"])
        )
        == []
    )
    assert (
        apply_and_list_written_partitions(Append("t", _make_labelled_rows(spark, "d")))
        == []
    )
    assert apply_and_list_written_partitions(
        Append("t", _make_labelled_rows(spark, "e", 8))
    ) == ["id_range=2"]
    folders = store.apply(stores.Draft.compact).tables["t"].folders
    assert len(folders) == 3
    assert collect_sorted_rows(spark.read.parquet(*folders)) == list(
        enumerate("aaaabaaae")
    )


def test_published_version_is_unaffected_by_source_overwrite(folder_of, store_of):
    folder = folder_of(build_sample_ledger())
    published = store_of(folder).draft().publish()
    LedgerBuilder().write(folder)
    assert [published.read(table.name).count() for table in TABLES] == [
        5,
        5,
        6,
        5,
        2,
        2,
    ]


def test_draft_is_isolated_until_published_and_conflicting_publish_fails(spark, store):
    first, second = store.draft(), store.draft()
    first.write(Replace("t", _make_labelled_rows(spark, "first", 1)))
    second.write(Replace("t", _make_labelled_rows(spark, "second", 1)))
    with pytest.raises(LookupError):
        store.current().read("t")
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert collect_sorted_rows(store.current().read("t")) == [(1, "first")]


def test_multi_table_write_is_atomic(spark, store):
    valid_df = spark.range(1)
    failing_df = spark.range(1).selectExpr("1 DIV id AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.apply(
            stores.Draft.write, Replace("good", valid_df), Replace("bad", failing_df)
        )
    assert store.current().number == 0


def test_apply_is_idempotent_per_job_and_run_id(spark, store):
    for job, run_id in [("a", "1"), ("b", "1"), ("a", "1"), ("a", "2"), ("a", "1")]:
        store.apply(
            stores.Draft.write, Append("t", spark.range(1)), run=Run(job, run_id)
        )
    assert store.current().read("t").count() == 3


def test_attach_ledger_raises_when_ledger_is_missing(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.apply(attach_ledger, str(tmp_path))


def test_ledger_export_round_trips(spark, odd_folder, tmp_path):
    export_ledger(read_ledger(spark, odd_folder), str(tmp_path))
    reloaded_ledger = read_export(spark, str(tmp_path))
    for table in TABLES:
        assert collect_sorted_rows(reloaded_ledger.table(table)) == collect_sorted_rows(
            read_table(spark, odd_folder, table)
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(' ,"\\\r\n\t\0#aé\ufeff\u2028', max_size=5), min_size=150, max_size=200
    )
)
@example([*EDGE_CASE_STRINGS, "x" * 100_000])
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    feed = Feed("texts", "a string, b string, c string")
    folder = tmp_path_factory.mktemp("csv")
    df = spark.createDataFrame(
        [(text,) * 3 for text in [*texts, None]], feed.schema
    ).coalesce(1)
    write_csv(df, f"{folder}/texts")
    assert collect_sorted_rows(
        read_csv(spark, f"{folder}/texts", feed)
    ) == collect_sorted_rows(df)


# Each case deliberately corrupts one part of a synthetic CSV file.
@pytest.mark.parametrize(
    ("sound", "corrupt"),
    [
        ("payment_id,payment_number", "payment_number,payment_id"),
        ("Cash,,", "Cash,"),
        ("Cash,,", "Cash,,,"),
        ("3.50", "3.505"),
        ("3.50", "1" * 17),
        ("2026-07-01,", "2026-02-30,"),
        ("false", "no"),
        ("P-1", ""),
    ],
)
def test_read_csv_fails_on_schema_violation(spark, tmp_path, sound, corrupt):
    text = f"{HEADER}\n{CSV_LINE}\n"
    (tmp_path / "sound.csv").write_text(text)
    (tmp_path / "corrupt.csv").write_text(text.replace(sound, corrupt))
    assert len(read_csv(spark, f"{tmp_path}/sound.csv", RECEIPTS).collect()) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE|needs a"):
        read_csv(spark, f"{tmp_path}/corrupt.csv", RECEIPTS).collect()


def test_submissions_are_read_verbatim_from_csv_and_json(spark, tmp_path):
    header = ",".join(column.split()[0] for column in SUBMISSIONS.schema.split(", "))
    (tmp_path / "forms.csv").write_bytes(
        f'\ufeff{header}\r\n1,AR,007,,,, 1.50,"",,\r\n'.encode()
    )
    (tmp_path / "forms.json").write_text(
        '{"submission_id": 1, "invoice_type": "AR", "invoice_number": "007", "amount": " 1.50",'
        ' "tax_rate": ""}'
    )
    for file_format in ("csv", "json"):
        submissions_df = read_feed(
            spark, f"{tmp_path}/forms.{file_format}", SUBMISSIONS, file_format
        )
        assert collect_sorted_rows(submissions_df) == [
            (1, "AR", "007", None, None, None, " 1.50", "", None, None)
        ]
