"""Tests for settings files and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from closebook import cli
from closebook.config import Settings
from closebook.sources import tables
from closebook.sources.warehouse import Warehouse
from tests import builders as make
from tests.builders import day, values


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == Settings()
    )


def test_settings_override_individual_defaults():
    settings = Settings.from_toml(
        "[features]\nreturn_bars = [20, 120]\n[universe]\ninclude_etf = false"
    )
    assert settings.features.measures == ["ret_20d", "ret_120d", "vol_20d", "adv_20d"]
    assert (settings.universe.include_etf, settings.universe.min_price) == (False, 1000)


@pytest.mark.parametrize(
    "text",
    [
        "[univers]",
        "[universe]\nmin_prize = 1",
        "[features]\nreturn_bars = [5]",
        "[features]\nvolatility_bars = 1",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


@pytest.mark.parametrize(
    "arguments",
    [
        "run-date --date tomorrow",
        "catchup --start-date 2026-03-09 --end-date 2026-03-02",
    ],
)
def test_rejects_invalid_dates(tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["--warehouse", str(tmp_path), *arguments.split()])


def test_ingests_response_files_into_empty_warehouse_and_marks_date_ready(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[calendar]\nweekday_rule = true")

    def run_cli(arguments: str) -> int:
        return cli.main(
            ["--warehouse", root, "--settings", str(settings_path), *arguments.split()]
        )

    assert run_cli(f"run-date --date {day(0)}") == 1
    responses = {
        "instrument_master": [make.instrument_record(5930)],
        "daily_price": [make.price_record(5930, day(0))],
        "index_daily": [make.index_record(day(0))],
    }
    for api, records in responses.items():
        (tmp_path / api).write_text(json.dumps(records, default=str))
        assert run_cli(f"land --api {api} --date {day(0)} {tmp_path / api}") == 0
    assert (
        run_cli(
            f"sync-corporate-actions --start-date {day(0)} --end-date {day(0)} --restate"
        )
        == 0
    )
    assert (
        run_cli(f"catchup --date {day(0)} --no-include-unsynced --show-preflight") == 0
    )
    assert "preflight_status" in capsys.readouterr().out
    assert values(
        Warehouse(spark, root).read(tables.READINESS), "trade_date", "research_ready"
    ) == [(day(0), True)]
    assert run_cli(f"report monthly_adjusted_bars --output {tmp_path / 'months'}") == 0
    assert values(
        spark.read.parquet(str(tmp_path / "months")), "bars", "adj_close"
    ) == [(1, 5000)]


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "weekday-calendar --start-date 2026-03-02 --end-date 2026-03-08",
            "|inserted|7|",
        ),
        ("compact", "|2|1|"),
        ("quarantine", "|[zero_price]|1|"),
        ("book-log", "|SUCCESS|1|"),
        ("consolidate-log --start-date 2026-03-02 --end-date 2026-03-08", "|entries|"),
        ("stale-dates", "|stale_bars|causes|"),
        ("restate", "|trade_date|count|"),
        ("rerun", "|trade_date|"),
        ("export-panel --start-date 2026-03-02", "|snapshot_date|status_note|"),
        ("reorganize", "|daily_price_raw|3|2|1|1|"),
        ("repair", "|corrected_pages|"),
        ("stream daily-checks {landing}", "|2026-03-02|3|1|0|0|0|FAILED|"),
    ],
)
def test_maintenance_commands_print_summary(
    spark, tmp_path_factory, capsys, command, printed
):
    bars = {
        tables.RAW_PRICES: [
            make.bar(1, day(0)),
            make.bar(1, day(0)),
            make.bar(2, day(0), 0),
        ]
    }
    landing_dir = make.write_tables(tmp_path_factory.mktemp("landing"), bars)
    seed_dir = make.write_tables(
        tmp_path_factory.mktemp("seed"),
        {**bars, tables.LEDGER: [make.ledger_run(day(0))]},
    )
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(
            [
                "--warehouse",
                root,
                "--seed",
                seed_dir,
                *command.format(landing=landing_dir).split(),
            ]
        )
        == 0
    )
    assert printed in capsys.readouterr().out.replace(" ", "")
