import csv
from pathlib import Path
from unittest.mock import Mock

import pytest

from deedmark.errors import ConfigurationError, MissingInputError, SchemaError
from deedmark.sources.exports import land_csv_files
from deedmark.sources.storage import (
    read_json,
    new_scratch_path,
    get_checkpoint_dir,
    working_folder,
    write_json,
)
from deedmark.sources.tables import read_table, replace_small_table, materialize_table


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="guides table"):
        read_table(spark, str(tmp_path), "guides")


def test_empty_directory_raises_missing_input_error(spark, tmp_path):
    (tmp_path / "guides.parquet").mkdir()
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "guides")


def test_schema_error_lists_missing_columns(spark, odd_tables, out):
    read_table(spark, odd_tables, "guides").drop("cep", "nature").write.parquet(
        f"{out}/guides.parquet"
    )
    with pytest.raises(SchemaError, match="cep, nature"):
        read_table(spark, out, "guides")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def _session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_checkpoint_dir(_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_session_without_checkpoint_dir("yarn"))


def test_working_folder_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize_table(spark.range(3))
    with working_folder(spark) as working_dir:
        assert (
            materialize_table(
                materialized_df.selectExpr("id + 1 AS id"), working_dir
            ).count()
            == 3
        )
    assert not Path(working_dir).exists()
    assert materialized_df.count() == 3


def test_failed_replace_leaves_small_table_intact(spark, out):
    for n_rows in (3, 5):
        replace_small_table(spark.range(n_rows), out)
    with pytest.raises(Exception, match="stopped"):
        replace_small_table(
            spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL"), out
        )
    assert spark.read.parquet(out).count() == 5
    assert not list(Path(out).glob("*draft*"))


def test_write_json_overwrites_without_leaving_temp_files(spark, out):
    for document in ({"first": 1}, {"nested": {"name": "Padrão"}}):
        write_json(spark, f"{out}/document.json", document)
        assert read_json(spark, f"{out}/document.json") == document
    assert not list(Path(out).glob("*draft*"))


def test_land_csv_files_does_not_overwrite_existing_sheets(spark, tmp_path, odd_tables):
    with pytest.raises(ConfigurationError, match="will not be replaced"):
        land_csv_files(spark, str(tmp_path), odd_tables)
