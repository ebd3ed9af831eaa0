"""CSV-mode titles against Python's csv reader on the symbol files."""

import csv

import pytest

from quotewatch.plans import jobs

EDGE = "".join(chr(c) for c in range(0x21))


def python_titles(rows):
    rows = sorted(rows)
    best = {}
    for line_no, line in rows[1:]:
        rec = next(csv.reader([line.strip(EDGE)]), [])
        if len(rec) >= 3:
            best[rec[1]] = rec[2]
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_titles_match_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = [(r.line_no, r.line) for r in spark.read.parquet(f"{folder}/symbol_lines.parquet").collect()]
    got = dict(jobs.symbol_titles_csv(spark, folder).collect())
    assert got == python_titles(rows)
