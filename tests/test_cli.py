"""Test the command-line interface."""

from rootward.cli import main
from tests.building import write_files


def test_list_prints_reports_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "rollup_all: The costs at or below every cost center."
        in capsys.readouterr().out
    )


def test_report_writes_parquet_to_output_dir(spark, small_tables, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["report", "repeated_postings", small_tables, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(output_dir).columns == [
        "id",
        "copies",
        "variants",
        "surplus_cents",
    ]


def test_report_accepts_and_validates_parameters(spark, small_tables, capsys):
    assert main(["report", "total_inclusive", small_tables, "--set", "node=G0030"]) == 0
    assert "G0030|" in capsys.readouterr().out
    assert main(["report", "bom_explosion", small_tables, "--set", "day=tomorrow"]) == 1
    assert "[day=2025-07-01]" in capsys.readouterr().err


def test_warehouse_lifecycle_from_bootstrap_to_teardown(spark, tmp_path, capsys):
    centers_dir = write_files(tmp_path / "centers", {"1.csv": "h\nr,Root,\na,A,r\n"})
    costs_dir = write_files(
        tmp_path / "costs", {"1.csv": "h\n1,2025-01-02,1.50,a,pens\n"}
    )
    corrections_dir = write_files(
        tmp_path / "fixes", {"2.csv": "h\n1,2025-01-02,7.25,a,pens\n"}
    )
    assert (
        main(["bootstrap", "shop", centers_dir, costs_dir, "--location", str(tmp_path)])
        == 0
    )
    assert main(["correct", "shop", corrections_dir]) == 0
    for command in (["totals", "shop", "--node", "r"], ["publish", "shop"]):
        capsys.readouterr()
        assert main(command) == 0
        assert " 725|" in capsys.readouterr().out
    assert main(["teardown", "shop"]) == 0
    assert main(["totals", "shop"]) == 1
    assert "does not exist" in capsys.readouterr().err
