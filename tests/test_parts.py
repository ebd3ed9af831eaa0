"""Part folders read from disk keep every line with its file and position."""

import os

from quotewatch.operators import symbols
from quotewatch.sources.parts import read_lines, read_symbol_file


def test_part_folder_round_trip(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/quote_lines.parquet").collect()
    folder = tmp_path / "parts"
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        target = folder / name
        os.makedirs(target.parent, exist_ok=True)
        rows.sort()
        assert [n for n, _ in rows] == list(range(len(rows)))
        target.write_text("".join(line + "\n" for _, line in rows), encoding="utf-8")
    got = read_lines(spark, str(folder / "quotes"), name_only=True).collect()
    # The line reader drops a byte-order mark at the start of a file (header lines only).
    want = {(os.path.basename(r.file), r.line_no, r.line.lstrip("\ufeff") if r.line_no == 0 else r.line) for r in lines}
    assert {(r.file, r.line_no, r.line) for r in got} == want


def test_symbol_file_from_disk(spark, tmp_path):
    # Made-up symbol file.
    path = tmp_path / "symbols.csv"
    path.write_text("Traded,Symbol,Name\nY,AAA,Old Alpha\nY,AAA,Alpha Corp\nY,ZRO,\n", encoding="utf-8")
    got = dict(symbols.symbol_titles(read_symbol_file(spark, str(path))).collect())
    assert got == {"AAA": "Alpha Corp", "ZRO": ""}


def test_jobs_from_files_match_table_jobs(spark, data_root, tmp_path):
    from quotewatch.plans import files, jobs

    folder = f"{data_root}/sf0.01"
    parts = tmp_path / "parts"
    by_file = {}
    for r in spark.read.parquet(f"{folder}/quote_lines.parquet").collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        target = parts / name
        os.makedirs(target.parent, exist_ok=True)
        target.write_text("".join(line + "\n" for _, line in sorted(rows)), encoding="utf-8")
    symbol_file = tmp_path / "symbols.csv"
    sym = spark.read.parquet(f"{folder}/symbol_lines.parquet").orderBy("line_no").collect()
    symbol_file.write_text("".join(r.line + "\n" for r in sym), encoding="utf-8")

    from compare import same_rows

    got = files.bars_from_files(spark, str(parts), str(symbol_file), str(tmp_path / "store"), str(tmp_path / "q"))
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in jobs.bars_from_lines(spark, folder).collect()])
    assert ok, msg
    alerts = files.anomalies_from_files(spark, str(parts), str(symbol_file))
    ok, msg = same_rows(
        [tuple(r) for r in alerts.collect()], [tuple(r) for r in jobs.anomalies_from_lines(spark, folder).collect()]
    )
    assert ok, msg


def test_replayed_part_folder_matches_replayed_lines(spark, data_root, tmp_path):
    from quotewatch.plans import files, jobs
    from quotewatch.sources.topic import FileTopic

    folder = f"{data_root}/sf0.001"
    by_file = {}
    for r in spark.read.parquet(f"{folder}/quote_lines.parquet").collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        target = tmp_path / "parts" / name
        os.makedirs(target.parent, exist_ok=True)
        target.write_text("".join(line + "\n" for _, line in sorted(rows)), encoding="utf-8")
    topic = FileTopic(spark, str(tmp_path / "topic"))
    assert files.replay_files(spark, str(tmp_path / "parts"), topic, pause=0) == len(by_file)
    columns = ["pos", "line_no", "msg_key", "msg_value", "step"]
    got = sorted(map(tuple, topic.read().select(*columns).collect()))
    want = sorted(map(tuple, jobs.replay_parts(spark, folder).select(*columns[:-1]).collect()))
    assert [row[:-1] for row in got] == want
    # Steps follow the order of the files.
    steps = [row[-1] for row in got]
    assert steps == sorted(steps)


def test_files_in_many_splits_are_numbered_without_moving_their_text(spark, tmp_path):
    """Part files made up for the test: one long, one with only a header, one with blank lines."""
    from quotewatch.sources.parts import read_placed

    texts = {"a.csv": ["head"], "b.csv": ["head", *(f"{n},{'x' * (n % 90)}" for n in range(900))], "sub/c.csv": ["head", "", "", "last"]}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    # Small splits, without merging several of them into one task.
    options = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}
    kept = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    try:
        found = read_placed(spark, str(tmp_path), name_only=True)
        assert found.rdd.getNumPartitions() > 10
        rows = [tuple(r) for r in found.collect()]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    want, pos = [], 0
    for step, (name, lines) in enumerate(texts.items(), 1):
        want += [(name.split("/")[-1], n, line, step, pos + n) for n, line in enumerate(lines)]
        pos += len(lines) - 1
    assert sorted(rows) == sorted(want)
    moved = [line for line in plan.splitlines() if "Exchange" in line and "line#" in line]
    assert not moved
