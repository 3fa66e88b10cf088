"""Helpers for reading job output and editing checkpoints without Spark."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd


def read_json_rows(*path: str) -> list[dict]:
    part_files = sorted(Path(*path).glob("*.json"))
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]


def read_csv_rows(*path: str) -> pd.DataFrame:
    part_dfs = [
        pd.read_csv(file, dtype=float) for file in sorted(Path(*path).glob("*.csv"))
    ]
    return pd.concat(part_dfs, ignore_index=True)


def list_data_files(*path: str) -> set[str]:
    directory = Path(*path)
    return {str(file.relative_to(directory)) for file in directory.rglob("*.parquet")}


def delete_last_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(out_dir).glob("progress/*/checkpoint/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
