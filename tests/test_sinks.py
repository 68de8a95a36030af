"""CSV output read back by a plain CSV reader."""

from __future__ import annotations

import csv
from pathlib import Path

from innsight.sources.sinks import write_csv


def test_csv_keeps_spaces_and_doubles_quotes(spark, tmp_path):
    values = [" Germany ", 'the "old" inn', "a,b", "line\nbreak"]
    write_csv(spark.createDataFrame([(v,) for v in values], "v string").coalesce(1), str(tmp_path / "out"))
    part = next(Path(tmp_path / "out").glob("part-*.csv"))
    with part.open(newline="") as f:
        assert [r[0] for r in csv.reader(f)][1:] == values
