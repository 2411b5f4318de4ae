"""Tests for the warehouse, scratch storage, label sheets and the model store."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyweir.errors import SchemaError, UnknownModel
from tallyweir.plans.books import Books
from tallyweir.sources import label_sheets, scratch
from tallyweir.sources.model_store import Artifact, ModelStore
from tallyweir.sources.tables import create_small_df
from tallyweir.sources.warehouse import Warehouse
from tests.builders import table
from tests.comparing import assert_same_rows
from tests.costs import cost_of


def make_df(spark, *rows):
    return create_small_df(spark, rows, "part string, key int, value string")


def read_stored_rows(warehouse):
    return sorted(map(tuple, warehouse.read("things").collect()))


def test_append_creates_then_extends_table_and_replace_overwrites_it(spark, warehouse):
    assert not warehouse.exists("things") and warehouse.tables() == []
    warehouse.write("things", make_df(spark, ("a", 1, "x")), "append")
    warehouse.write(
        "things", make_df(spark, ("a", 2, "y")).select("value", "key", "part"), "append"
    )
    assert read_stored_rows(warehouse) == [("a", 1, "x"), ("a", 2, "y")]
    warehouse.write("things", make_df(spark, ("b", 3, None)))
    assert read_stored_rows(warehouse) == [("b", 3, None)]
    assert warehouse.tables() == ["things"]


def test_rejected_writes_leave_table_unchanged(spark, warehouse):
    warehouse.write("things", make_df(spark, ("a", 1, "x")), "fail")
    with pytest.raises(FileExistsError):
        warehouse.write("things", make_df(spark, ("a", 2, "y")), "fail")
    with pytest.raises(SchemaError):
        warehouse.write("things", spark.range(1), "append")
    assert read_stored_rows(warehouse) == [("a", 1, "x")]


def test_failed_overwrite_preserves_previous_table_and_model(spark, warehouse):
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 2, raise_error('broken'), id) as id"
    )
    store = ModelStore(warehouse)
    for version in range(3):
        warehouse.write("things", make_df(spark, ("a", version, "x")))
        store.save(
            "m",
            {"item": Artifact({"version": version}, table=spark.range(version))},
            "0" * 16,
            {},
        )
    with pytest.raises(Exception, match="broken"):
        warehouse.write("things", failing_df)
    with pytest.raises(Exception, match="broken"):
        store.save("m", {"item": Artifact(table=failing_df)}, "f" * 16, {})
    artifact = store.load("m")["item"]
    assert read_stored_rows(warehouse) == [("a", 2, "x")] and (
        artifact.settings,
        artifact.table.count(),
    ) == ({"version": 2}, 2)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    warehouse.write("things", make_df(spark, ("a", 1, "x"), ("a", 2, "y")))
    warehouse.write("things", warehouse.read("things").filter("key = 2"))
    assert read_stored_rows(warehouse) == [("a", 2, "y")]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_staging"])
def test_path_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.path(name)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.upsert("things", make_df(spark), ["part", "key"], "part")
    warehouse.upsert(
        "things",
        make_df(spark, ("01", 1, "x"), ("01", 2, "y"), ("b", 1, "z")),
        ["part", "key"],
        "part",
    )
    files_before = set(Path(warehouse.path("things"), "part=b").iterdir())
    warehouse.upsert(
        "things",
        make_df(spark, ("01", 2, "new"), ("c", 1, "w")),
        ["part", "key"],
        "part",
    )
    assert read_stored_rows(warehouse) == [
        ("01", 1, "x"),
        ("01", 2, "new"),
        ("b", 1, "z"),
        ("c", 1, "w"),
    ]
    assert set(Path(warehouse.path("things"), "part=b").iterdir()) == files_before


@pytest.mark.parametrize("untouched", [100, 70_000])
def test_large_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, untouched):
    columns = "if(id < 60000, string(pmod(id, 2)), 'other') as part", "id as key"
    warehouse.write(
        "things",
        spark.range(60_000 + untouched).selectExpr(*columns, "'old' as value"),
        partition="part",
    )
    with cost_of(spark) as cost:
        warehouse.upsert(
            "things",
            spark.range(-5, 50).selectExpr(*columns, "'new' as value"),
            ["key"],
            "part",
        )
    keys = range(-5, 60_000 + untouched)
    expected = [
        (str(key % 2) if key < 60_000 else "other", key, "new" if key < 50 else "old")
        for key in keys
    ]
    assert read_stored_rows(warehouse) == sorted(expected) and cost.shuffled_rows < 1000


def test_interrupted_upsert_recovers_without_data_loss(spark, warehouse, monkeypatch):
    def fail_after_partial_write(self, name, df, partition):
        monkeypatch.undo()
        self.replace_partitions(name, df.filter("key = 2"), partition)
        raise OSError("stopped")

    warehouse.write(
        "things", make_df(spark, ("a", 1, "x"), ("a", 2, "y")), partition="part"
    )
    monkeypatch.setattr(Warehouse, "replace_partitions", fail_after_partial_write)
    with pytest.raises(OSError, match="stopped"):
        warehouse.upsert("things", make_df(spark, ("a", 2, "new")), ["key"], "part")
    warehouse.upsert("things", make_df(spark, ("a", 2, "new")), ["key"], "part")
    assert read_stored_rows(warehouse) == [("a", 1, "x"), ("a", 2, "new")]


def test_scratch_tables_use_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        scratch.get_checkpoint_dir(spark)
    )
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None) in (
        None,
        scratch.get_checkpoint_dir(spark),
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2), "outer")
    with scratch.scratch_scope(spark):
        scope_dir = Path(scratch.new_scratch_path(spark, "x")).parent
        assert scratch.materialize(spark.range(3), "inner").count() == 3
    assert not scope_dir.exists()
    assert outer_df.count() == 2


def test_label_sheets_round_trip_through_csv(spark, tmp_path):
    notes = [
        'say "hi", ok',
        " padded\t",
        "two\nlines",
        "a\r\nb\rc",
        "back\\slash\\",
        "é🙂\xa0",
        "#1",
        "null",
        None,
    ]
    rows = [
        {"label_no": label_no, "account_id": 1, "your_note": note}
        for label_no, note in enumerate(notes)
    ]
    labels_df = table(spark, "anomaly_labels", rows)
    label_sheets.write_sheet(labels_df, str(tmp_path), "anomaly_labels")
    assert_same_rows(
        label_sheets.read_sheet(spark, str(tmp_path), "anomaly_labels"), labels_df
    )


def test_manual_label_sheet_reads_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "manual_labels.csv").write_bytes(
        b'sheet_row,account_id,description,category\r\n1,2,"",\r\n2,2,A,B\r\n'
    )
    rows = Books(spark, str(tmp_path)).table("manual_labels").collect()
    assert list(map(tuple, rows)) == [(1, 2, None, None), (2, 2, "A", "B")]


def test_missing_label_sheet_returns_empty_df_and_warns(spark, tmp_path, caplog):
    assert Books(spark, str(tmp_path)).table("manual_labels").isEmpty()
    assert "no label sheet" in caplog.text


def test_save_overwrites_existing_model(spark, warehouse):
    store = ModelStore(warehouse)
    store.save("m", {"old": Artifact({"a": 1})}, "0" * 16, {})
    store.save(
        "m",
        {"new": Artifact({"b": [0.1]}, table=spark.range(2))},
        "f" * 16,
        {"f1": 0.5, "auc": None},
    )
    (name, artifact), (metadata,) = *store.load("m").items(), store.listing().collect()
    assert (name, artifact.settings, artifact.table.count()) == ("new", {"b": [0.1]}, 2)
    assert (metadata["name"], metadata["data_hash"], metadata["metrics"]) == (
        "m",
        "f" * 16,
        {"f1": 0.5, "auc": None},
    )
    assert re.match(r"\d{4}-\d\d-\d\dT", metadata["saved_at"])


def test_loading_unknown_model_raises_model_not_found(warehouse):
    with pytest.raises(UnknownModel, match="no saved model 'nothing'"):
        ModelStore(warehouse).load("nothing")
