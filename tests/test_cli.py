"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import glob
import json

from tillspark.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "units_by_category" in listed and "stream_price_lines" not in listed
    assert set(listed) == set(available_jobs())


def test_writes_a_result(spark, sf0001, scratch):
    out = f"{scratch}/cards"
    assert main(["loyalty_cards", sf0001, "--out", out, "--format", "json"]) == 0
    records = [json.loads(line) for part in glob.glob(f"{out}/part-*")
               for line in open(part, encoding="utf-8") if line.strip()]
    assert len(records) == 1 and records[0]["cards"] >= 0
