from pathlib import Path
from types import SimpleNamespace

import pytest

from barlab.operators.frames import InvalidInputError
from barlab.settings import StudyConfig
from barlab.sources.keyed_table import KeyedTable
from barlab.sources.tables import read_table
from barlab.sources.workspace import Workspace, new_scratch_path
from tests.compare import collect_sorted_tuples


def make_keyed_table(spark, output, **options):
    schema = "key bigint, version bigint"
    return KeyedTable(Workspace(spark, output), "table", schema, ["key"], **options)


def make_single_row_df(spark, key, version):
    return spark.sql(f"SELECT {key}L AS key, {version}L AS version")


def test_read_table_reports_missing_required_column(spark, bars_of, tmp_path):
    bars_of(A=[1]).drop("volume", "adj_close").write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    with pytest.raises(
        InvalidInputError, match="daily_bars lacks the required columns volume$"
    ):
        read_table(spark, str(tmp_path), "daily_bars")


def test_workspace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "bars").write_text("precious")
    with pytest.raises(FileExistsError):
        Workspace(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["bars"]


def test_resuming_run_requires_matching_config(spark, output):
    Workspace(spark, output).bind_to(StudyConfig())
    Workspace(spark, output).bind_to(StudyConfig())
    with pytest.raises(FileExistsError, match="other settings"):
        Workspace(spark, output).bind_to(StudyConfig(rsi_limit=70))


def test_only_owning_run_can_discard_table(spark, output):
    owner_workspace = Workspace(spark, output)
    other_workspace = Workspace(spark, output)
    owner_workspace.write("rows", make_single_row_df(spark, 1, 1))
    other_workspace.discard("rows")
    assert other_workspace.has("rows")
    owner_workspace.discard("rows")
    assert not other_workspace.has("rows")


def test_scratch_paths_use_shared_storage_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "study").startswith(
        "hdfs:///shared/study-"
    )
    assert new_scratch_path(configured_session, "study") != new_scratch_path(
        configured_session, "study"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "study")


def test_commit_is_idempotent(spark, output):
    assert make_keyed_table(spark, output).read().isEmpty()
    make_keyed_table(spark, output).commit(make_single_row_df(spark, 1, 1), 0)
    make_keyed_table(spark, output).commit(make_single_row_df(spark, 1, 2), 0)
    assert collect_sorted_tuples(make_keyed_table(spark, output).read()) == [(1, 1)]


def test_partial_commit_is_ignored_and_overwritten_on_retry(spark, output):
    table = make_keyed_table(spark, output)
    table.commit(make_single_row_df(spark, 1, 1), 0)
    no_success_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    writer = make_single_row_df(spark, 2, 99).write.options(**no_success_marker_options)
    writer.parquet(f"{output}/table/commits-00000001-00000001")
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.commit(make_single_row_df(spark, 3, 1), 1)
    assert collect_sorted_tuples(table.read()) == [(1, 1), (3, 1)]


def test_precedence_overrides_commit_order(spark, output):
    table = make_keyed_table(spark, output, precedence=["version"], fan_in=2)
    for commit_id, version in enumerate([5, 3, 4]):
        table.commit(make_single_row_df(spark, 1, version), commit_id)
    assert collect_sorted_tuples(table.read()) == [(1, 5)]


def test_compaction_preserves_rows_and_limits_directory_count(spark, output):
    table = make_keyed_table(spark, output, fan_in=2)
    expected = {}
    for commit_id in range(10):
        table.commit(make_single_row_df(spark, commit_id % 3, commit_id), commit_id)
        expected[commit_id % 3] = commit_id
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert collect_sorted_tuples(table.last_changes()) == [(0, 9)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.workspace.names("table")) == 4
