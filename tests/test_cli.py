"""End-to-end CLI tests, from landed files to printed tables."""

import json
import re
from pathlib import Path

import pytest

from skytally.catalog import all_queries
from skytally.cli import main
from skytally.plans.indicators import INDICATORS
from skytally.schemas import FLIGHT_COLUMNS
from tests.builders import (
    AIRPORTS,
    answer,
    at,
    list_data_files,
    write_landed_tables,
    listing,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path):
    feed = [listing(1, "early", at(-200)), listing(2, "first"), listing(3, "second")]
    details = [answer(row["feed_seq"], row["id"]) for row in feed]
    return write_landed_tables(
        tmp_path, flight_feed=feed, flight_details=details, airports=AIRPORTS
    )


def test_etl_with_config_prints_all_indicators(data_dir, tmp_path, output, capsys):
    config = {
        "extract": [
            {
                "table_name": "flight",
                "columns": FLIGHT_COLUMNS[::-1],
                "output_path": "polls/",
            },
            {
                "table_name": "heights",
                "columns": ["id", "altitude"],
                "output_path": "heights/",
            },
        ],
        "transform": {"input_path": "polls/", "output_path": "kpi/"},
        "load": {"input_path": "kpi/"},
    }
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps(config, indent=2))
    main(
        [
            "etl",
            "--data",
            data_dir,
            "--store",
            output,
            "--config",
            str(config_path),
            "--limit",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in INDICATORS)
    assert "|first|Kestrel K20" in stdout
    assert len(list_data_files(f"{output}/heights")) == 2


def test_subcommands_share_a_store(spark, data_dir, output):
    store_args = ["--store", output]
    main(["extract", "--data", data_dir, *store_args])
    main(
        [
            "sql",
            "SELECT id FROM longest_flight",
            *store_args,
            "--save",
            f"{output}/computed",
        ]
    )
    main(["refresh", *store_args])
    main(
        [
            "sql",
            "SELECT id FROM longest_flight",
            *store_args,
            "--save",
            f"{output}/stored",
        ]
    )
    for name in ("computed", "stored"):
        assert values(spark.read.parquet(f"{output}/{name}"), "id") == [
            "early",
            "first",
        ]
    main(["purge", *store_args, "--target", f"{output}/kept"])
    retained_files = list_data_files(f"{output}/kept")
    assert len(retained_files) == 1 + len(INDICATORS) and all(
        "date=2024-02-29" in name for name in retained_files
    )


def test_purge_with_target_rejects_absolute_config_paths(tmp_path, output):
    paths = {"input_path": f"{output}/flight", "output_path": "kpi"}
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"extract": [], "transform": paths, "load": paths})
    )
    with pytest.raises(SystemExit, match="absolute paths"):
        main(
            [
                "purge",
                "--store",
                output,
                "--config",
                str(config_path),
                "--target",
                f"{output}/kept",
            ]
        )


def test_query_reads_extract_output(data_dir, output, capsys):
    main(["extract", "--data", data_dir, "--store", output])
    main(["query", "top_models_per_airline", "--data", output])
    assert "|Kestrel K20   |3 " in capsys.readouterr().out


def test_named_queries_are_listed_and_run(data_dir, capsys):
    main(["list"])
    assert "extract_funnel: Per poll" in capsys.readouterr().out
    main(["query", "extract_funnel", "--data", data_dir])
    assert "|2024-02-29|8   |2 " in capsys.readouterr().out


def test_all_queries_are_documented():
    markdown = (Path(__file__).parent.parent / "QUERIES.md").read_text(encoding="utf-8")
    assert (
        set(re.findall(r"^- \[`(\w+)`\]", markdown, re.MULTILINE))
        == all_queries().keys()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing"], "no query nothing"),
        (["longest_flight", "--output", "x"], "not take --output"),
        (["longest_flight"], "no table flight in"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["query", *arguments, "--data", "no-such-folder"])
