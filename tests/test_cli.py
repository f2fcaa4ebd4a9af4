import json

import numpy as np
import pytest

from foldwise import sky
from foldwise.cli import main
from tests.support import csv_lines, collect_sorted_rows, run_sql


def test_end_to_end_from_ingestion_to_blended_and_stacked_submissions(
    spark, tiny_dir, tmp_path, workspace
):
    delivery_dir = tmp_path / "input" / "june"
    delivery_dir.mkdir(parents=True)
    tables = {
        name: run_sql(f"FROM sky_{name} ORDER BY id", tiny_dir).to_pandas()
        for name in ("train", "test")
    }
    for name, table in tables.items():
        table.to_csv(delivery_dir / f"{name}.csv", index=False)
    np.save(
        delivery_dir / "oof.npy",
        np.eye(3)[tables["train"]["class"].map(sky.CLASSES.index)],
    )
    np.save(delivery_dir / "test.npy", np.full((len(tables["test"]), 3), 1 / 3))
    entries = [
        {
            "path": f"june/{split}.npy",
            "member": "theirs",
            "split": split,
            "layout": "npy",
        }
        for split in ("oof", "test")
    ]
    (tmp_path / "manifest.json").write_text("\n".join(map(json.dumps, entries)))

    for command in (
        f"ingest-csv --input {delivery_dir.parent}",
        f"import-bases --input {delivery_dir.parent} --manifest {tmp_path / 'manifest.json'}",
        "run class_distribution",
        "capped --light --max-rows 100",
        "network --light --seed 7 --set epochs=2",
        "blend capped network_s7 --name mix --step 0.25",
        "stack capped never_trained --fallback mix",
        "neighbors --k 5",
        "greedy capped neighbors network_s7 --name picked --picks 3",
        "correlate-errors",
        f"ingest-untyped --input {delivery_dir.parent}",
        "rank --baseline capped",
        "submit mix --single-file",
    ):
        assert main([*command.split(), "--output", workspace.folder]) == 0, command

    names = ["capped", "mix", "neighbors", "network_s7", "picked", "stack_logistic"]
    n_objects = sum(map(len, tables.values()))
    assert collect_sorted_rows(workspace.members.read().groupBy("member").count()) == [
        (name, n_objects) for name in names
    ]
    assert {
        len(csv_lines(workspace.path("submissions", name))[1]) for name in names
    } == {len(tables["test"])}
    assert list(workspace.read_report("stack_logistic")["base_tuned_ba"]) == [
        "imported/theirs",
        "mix",
    ]
    submission_lines = csv_lines(workspace.path("submissions", "mix"))[1]
    assert [int(line.split(",")[0]) for line in submission_lines] == tables[
        "test"
    ].id.tolist()
    assert workspace.read_report("network_s7")["settings"]["epochs"] == 2


def test_missing_inputs_exit_with_clear_error_message(
    spark, tiny_dir, tmp_path, caplog
):
    assert main(["boost", "--output", str(tmp_path)]) == 1
    assert (
        main(["submit", "nobody", "--data", tiny_dir, "--output", str(tmp_path)]) == 1
    )
    assert (
        "the table sky_train is missing" in caplog.text
        and "not in the store: nobody" in caplog.text
    )
