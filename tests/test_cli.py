"""Tests for the CLI, run in the test suite's Spark session."""

import json

import pytest

from rowlore.cli import main
from rowlore.plans import JOBS
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("name", ["", *JOBS])
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", *name.split(), "--help"])
    assert ("--jdbc-url" if name else "rag_answer") in capsys.readouterr().out


def test_run_accepts_job_options_and_writes_result(spark, odd_shop, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--question",
        "Which stock?",
        "--counts",
        "2",
        "5",
        "--embedder",
        "hashing:16",
        "--result",
        result_path,
    ]
    assert main(["run", "knn_sweep", odd_shop, *options]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(result_path), "neighbors", "hits"
    ) == [(2, 2), (5, 5)]


def test_run_parses_timestamps_rules_and_argument_files(data, tmp_path, capsys):
    data.add("shop_order", [{"id": 1}])
    main(["run", "order_timestamps", data.path, "--as-of", "2030-01-02T03:00+01:00"])
    assert "2030-01-02 02:00:00" in capsys.readouterr().out
    (tmp_path / "rules.json").write_text(
        json.dumps({"shop_order": {"not_null": ["total"]}})
    )
    (tmp_path / "arguments").write_text(f"--rules\n{tmp_path / 'rules.json'}")
    main(["run", "constraint_check", data.path, f"@{tmp_path / 'arguments'}"])
    assert "total|not_null" in capsys.readouterr().out


def test_collections_create_list_compact_and_drop(spark, out, capsys):
    assert (
        main(["collections", "create", out, "notes", "--size", "3", "--metric", "l2"])
        == 0
    )
    assert main(["collections", "create", out, "notes", "--size", "4"]) == 1
    assert main(["collections", "list", out]) == 0
    assert main(["collections", "compact", out, "notes"]) == 0
    assert main(["collections", "drop", out, "notes"]) == 0
    assert main(["collections", "drop", out, "notes"]) == 1
    captured = capsys.readouterr()
    assert captured.out.splitlines() == [
        "Created notes.",
        "notes\t3\tl2\t-",
        "Compacted notes.",
        "Dropped notes.",
    ]
    assert captured.err.splitlines() == [
        "Already there: notes.",
        "There is no collection 'notes'.",
    ]


def test_ask_answers_question_from_populated_collection(data, out, capsys):
    data.add(
        "shop_products", [{"id": 1, "name": "Teal Cap"}, {"id": 2, "name": "Red Shoe"}]
    ).with_other_tables_empty()
    main(["run", "embed_768", data.path, "--out", out, "--show", "0"])
    capsys.readouterr()
    assert main(["ask", out, "Who makes the red shoe?"]) == 0
    assert capsys.readouterr().out.startswith("Product #2 is named 'Red Shoe'.")
    assert main(["ask", out, "?"]) == 1


def test_ask_passes_default_and_custom_sampling_params_to_model(data, out, capsys):
    data.add("shop_products", [{"id": 1}]).with_other_tables_empty()
    main(["run", "embed_768", data.path, "--out", out, "--show", "0"])
    capsys.readouterr()
    assert (
        main(
            [
                "ask",
                out,
                "Which?",
                "--model",
                "tests.spies.settings_echo",
                "--sampling",
                "top_k=300",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"temperature": 0.8, "top_k": 300}


def test_show_prints_filtered_quarantine_rows(odd_shop, out, capsys):
    assert main(["show", f"{out}/rejected_messages"]) == 1
    main(["run", "dead_letter", odd_shop, "--out", out, "--show", "0"])
    assert (
        main(["show", f"{out}/rejected_messages", "--where", "reason = 'bad_magic'"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "bad_magic" in stdout and "no_value" not in stdout
