import inspect

import pyarrow.parquet as pq
import pytest

from loanloom.catalogue import INPUT_TABLES, REPORTS
from loanloom.cli import main
from loanloom.plans.mart import MART_TABLE
from loanloom.session import unless_set
from loanloom.sources.database import SETTING_PREFIX, Database, read_jdbc
from tests.samples import build_delivery_files, loan, write_files


def test_nightly_report_and_sql_commands_end_to_end(spark, tmp_path, capsys):
    landing_dir = write_files(
        tmp_path / "landing",
        build_delivery_files("d1", [loan("L1", days_past_due="45"), loan("l2")]),
    )
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schema",
        "analytics=risk",
    ]
    main([*common_args, "nightly", landing_dir, "--run-date", "2025-11-30", "--strict"])
    main(
        [
            *common_args,
            "--output",
            str(tmp_path / "report"),
            "report",
            "portfolio_at_risk_rollup",
        ]
    )
    assert pq.read_table(tmp_path / "report")["ratio_30"].to_pylist() == [0.5] * 4
    main(
        [
            *common_args,
            "sql",
            "SELECT max(loan_id) FROM risk.ml_training JOIN src_loans USING (loan_id)",
        ]
    )
    assert "|L2" in capsys.readouterr().out


def test_load_exits_with_error_on_incomplete_delivery(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"d1/fact_db/a.csv": "loan_id\nL1\n"}
    )
    with pytest.raises(SystemExit, match="no files for customers, location"):
        main(["--warehouse", str(tmp_path / "warehouse"), "load", f"{landing_dir}/d1"])


def test_refresh_database_uses_jdbc_url_from_session_config(spark, tmp_path):
    landing_dir = write_files(tmp_path, build_delivery_files("d1", [loan("L1")]))
    database = Database.embedded(spark)
    with unless_set(spark, {f"{SETTING_PREFIX}url": database.url}):
        main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "refresh-database",
                f"{landing_dir}/d1",
            ]
        )
    assert read_jdbc(spark, database, MART_TABLE).first().loan_id == "L1"
    assert spark.conf.get(f"{SETTING_PREFIX}url", None) is None


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_provides_all_required_report_inputs(name):
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {*INPUT_TABLES, "warehouse", "run_date"}
