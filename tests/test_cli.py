import inspect

import pytest

from deedmark.catalog import JOBS
from deedmark.cli import AUDIT_FAILED, COULD_NOT_RUN, PARAMETERS, SUCCESS, main
from tests.tables import read_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_cli_exposes_all_job_parameters_except_spark_and_lineup():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters == {*PARAMETERS, "spark", "lineup"}


def test_help_describes_every_job(capsys):
    for argv in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(argv)
    assert "Count the guides that survive" in capsys.readouterr().out


def test_prints_and_writes_result_without_overwriting(sample_tables, out, capsys):
    assert (
        main(["top_districts", sample_tables, "--length", "3", "--result", out])
        == SUCCESS
    )
    assert "n_sales" in capsys.readouterr().out
    assert sorted(row["place"] for row in read_rows(out)) == [1, 2, 3]

    assert main(["record_funnel", sample_tables, "--result", out]) == COULD_NOT_RUN
    assert len(read_rows(out)) == 3


def test_exit_code_distinguishes_audit_failure_from_job_error(
    sample_tables, out, caplog
):
    assert main(["audit_split", sample_tables]) == SUCCESS
    assert (
        main(["audit_split", sample_tables, "--expected", '{"test": 1}'])
        == AUDIT_FAILED
    )
    assert (
        main(["audit_split", sample_tables, "--scope", '{"year": 1990}'])
        == AUDIT_FAILED
    )
    assert main(["audit_interim_table", out]) == COULD_NOT_RUN
    assert f"Cannot find the interim table: {out}" in caplog.text
