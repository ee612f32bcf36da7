import inspect
import json

import pytest

from starload.cli import main
from starload.jobs import JOBS
from starload.schema import DATE_DIM, SALES_FACT, STAGING
from starload.sources.locations import read_table
from tests.comparing import collect_sorted_rows
from tests.tables import csv_line, make_sale, write_tables


def parse_printed_records(capsys) -> dict[str, dict]:
    return {
        record["table_name"]: record
        for record in map(json.loads, capsys.readouterr().out.splitlines())
    }


def test_jobs_lists_every_job_with_its_description(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and inspect.getdoc(job).splitlines()[0] in stdout
        for name, job in JOBS.items()
    )


def test_load_prints_row_counts_and_accepts_holiday_range(spark, tmp_path, capsys):
    source = tmp_path / "sales.csv"
    warehouse = str(tmp_path / "warehouse")
    source.write_text("header\n" + csv_line(make_sale(purchase_date="2030-07-04")))
    main(["load", str(source), warehouse, "--holidays", "2021-01-01", "2035-12-31"])
    assert [
        record["rows_inserted"] for record in parse_printed_records(capsys).values()
    ] == [1] * 8
    assert collect_sorted_rows(
        read_table(spark, warehouse, DATE_DIM), "is_holiday"
    ) == [(True,)]


def test_load_with_custom_staging_then_report_rejects_and_compact(
    spark, tmp_path, capsys
):
    source = tmp_path / "sales.csv"
    warehouse = str(tmp_path / "warehouse")
    staging = str(tmp_path / "elsewhere")
    for row in (make_sale(), make_sale(store_name="s" * 51)):
        source.write_text("header\n" + csv_line(row))
        main(["load", str(source), warehouse, "--staging", staging])
    assert collect_sorted_rows(read_table(spark, staging, STAGING), "store_name") == [
        ("s" * 51,)
    ]

    capsys.readouterr()
    main(["rejects", warehouse])
    assert list(parse_printed_records(capsys)["store_dim"].values()) == [
        "store_dim",
        "store_name",
        "too_long",
        1,
    ]
    main(["compact", warehouse])
    assert (
        capsys.readouterr().out.count("/sales_fact/")
        == read_table(spark, warehouse, SALES_FACT).count()
        == 2
    )


def test_backfill_prints_row_counts_and_withdraw_rolls_it_back(spark, tmp_path, capsys):
    feed_path = write_tables(
        tmp_path / "feed", staged_sales=[make_sale(1), make_sale(2, email=None)]
    )
    main(["backfill", feed_path, str(tmp_path / "warehouse")])
    records = parse_printed_records(capsys)
    assert (
        records["customer_dim"]["rows_rejected"],
        records["sales_fact"]["rows_inserted"],
    ) == (1, 2)
    main(["withdraw", feed_path, str(tmp_path / "warehouse"), "2026-03-03"])
    assert json.loads(capsys.readouterr().out) == {
        "load_date": "2026-03-03",
        "reloaded": False,
    }
    assert read_table(spark, str(tmp_path / "warehouse"), SALES_FACT).isEmpty()


def test_step_loads_single_table_from_staging_with_name_mapping(
    spark, tmp_path, capsys
):
    (tmp_path / "sales.csv").write_text("header\n" + csv_line(make_sale()))
    (tmp_path / "names.json").write_text(
        json.dumps({"store_dim": "Shops", "store_dim.store_name": "Shop"})
    )
    main(["step", "stage", str(tmp_path), "--source", str(tmp_path / "sales.csv")])
    main(["step", "store_dim", str(tmp_path), "--names", str(tmp_path / "names.json")])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "step": "store_dim",
        "rows_added": 1,
    }
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/Shops/*"), "Shop") == [
        ("Web Shop",)
    ]


def test_run_passes_typed_parameters_and_saves_the_result(spark, tiny, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "federal_holiday_calendar",
            tiny,
            "start=2024-01-01",
            "end=2024-12-31",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 11


def test_run_rejects_unknown_parameter(tiny):
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        main(["run", "top_products_per_category", tiny, "colour=red"])
