"""Round trips for the file sources: rows are rendered to files, read back through the
real readers, and compared with the rows they came from."""

import os

import pandas as pd
from pyspark.sql import functions as F
from keelson.operators.banking import CUSTOMER_SCHEMA
from keelson.session import read_table
from keelson.sources.files import partition_audit, scan_csv_typed, sink_by_record_type, sink_replace_partitions
from keelson.sources.landed import landed_lines, read_text_lines
from keelson.sources.textfiles import parse_bar_lines, parse_log_lines


def _render(lines_pdf: pd.DataFrame, root) -> None:
    for path, group in lines_pdf.groupby("file_path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(group.sort_values("line_no")["line"]) + "\n")


def test_log_tree_and_bar_files_read_back(spark, sf001, tmp_path):
    for prefix, parse in [("logs/", parse_log_lines), ("bars/", parse_bar_lines)]:
        table = landed_lines(spark, sf001, prefix)
        _render(table.toPandas(), tmp_path)
        back = read_text_lines(spark, str(tmp_path)).where(F.col("file_path").startswith(prefix))
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
        assert sorted(map(tuple, parse(back).collect())) == sorted(map(tuple, parse(table).collect()))


def test_large_text_files_are_read_in_parts(spark, tmp_path):
    # Lines made up for the test: of any length, some empty, some ending in a carriage return.
    long = "".join("é" * (i * 7 % 23) + ("\r\n" if i % 5 == 0 else "\n") for i in range(3000))
    texts = {"a/long.log": long, "b.log": "x\ry\n\n", "none.log": "", "open.log": "1\n2"}
    (tmp_path / "a").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        tasks = spark.read.text(str(tmp_path / "a")).rdd.getNumPartitions()
        got = [tuple(r) for root in (tmp_path, f"file://{tmp_path}") for r in read_text_lines(spark, str(root)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    split = {name: text.replace("\r\n", "\n").removesuffix("\n").split("\n") for name, text in texts.items() if text}
    want = [(name, i, line) for name, lines in split.items() for i, line in enumerate(lines, 1)]
    assert tasks > 5 and sorted(got) == sorted(want * 2)


def test_csv_bound_by_header_name(spark, sf001, tmp_path):
    customers = read_table(spark, sf001, "bank_customers")
    pdf = customers.select(*[customers[c].cast("string") for c in customers.columns]).toPandas()
    # Headers as a spreadsheet would have them, in another order, with an extra column.
    renamed = {
        "customer_id": "CustomerId",
        "num_of_products": "NumOfProducts",
        "has_credit_card": " Has Credit Card ",
        "estimated_salary": "EstimatedSalary",
    }
    messy = pdf.rename(columns=renamed)[list(reversed([renamed.get(c, c) for c in pdf.columns]))]
    messy["Unused"] = "x"
    path = str(tmp_path / "customers.csv")
    messy.to_csv(path, index=False)
    back = scan_csv_typed(spark, path, CUSTOMER_SCHEMA)
    assert back.columns == [f.name for f in CUSTOMER_SCHEMA.fields]
    want = sorted(map(tuple, customers.select(*back.columns).collect()), key=str)
    got = sorted(map(tuple, back.collect()), key=str)
    assert len(got) == len(want)
    assert got == want


def test_partition_sinks_replace_only_their_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, v int")
    sink_replace_partitions(first, path, ["d"])
    again = spark.createDataFrame([("2024-01-02", 3)], "d string, v int")
    sink_replace_partitions(again, path, ["d"])
    sink_replace_partitions(again, path, ["d"])
    got = sorted((str(r["d"]), r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 3)]
    events = spark.createDataFrame([("T", 1), ("T", 2), ("B", 3)], "partition string, v int")
    out = str(tmp_path / "events")
    sink_by_record_type(events, out)
    assert {r["partition"]: r["rows"] for r in partition_audit(spark, out).collect()} == {"T": 2, "Q": 0, "B": 1}


def test_log_entries_among_odd_white_space_and_times(spark):
    # Made-up log lines.
    texts = [
        "\t[ 2024-01-02 03:04:05,5 ]{ a b }  ERROR -  two \n lines \r",
        "[2024-01-02 03:04:05,000001] {x} INFO {y} WARNING -",
        "[2024-02-30 03:04:05,1] {no such day} INFO - text",
        "[2024-01-02 03:04:05.1] {dot} INFO - text",
        "x [2024-01-02 03:04:05,1] {late} INFO - text",
        "",
        None,
    ]
    rows = [("logs/a.log", n, text) for n, text in enumerate([*texts, texts[0]])]
    found = parse_log_lines(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"))
    first = ("a b", "ERROR", "two \n lines")
    assert [(r.line_no, r.ts.microsecond, r.file_info, r.level, r.message) for r in found.orderBy("line_no").collect()] == [
        (0, 500_000, *first), (1, 1, "x} INFO {y", "WARNING", ""), (7, 500_000, *first),
    ]


def test_clean_datasets_report_and_output(spark, odd, tmp_path):
    """Sizes are observed during the cleaned write; they match DuckDB's counts on the odd
    tables (NULLs and repeated rows), and the written CSV holds exactly the kept rows."""
    from conftest import duck

    from keelson.plans.profiling import clean_datasets

    names = ["pet_orders", "bank_loans", "grocery_orders"]
    report = {r["dataset"]: r for r in clean_datasets(spark, odd, str(tmp_path), names).collect()}
    con = duck(odd)
    for name in names:
        cols = [c for c, in con.execute(f"SELECT column_name FROM (DESCRIBE {name})").fetchall()]
        complete = " AND ".join(f'"{c}" IS NOT NULL' for c in cols)
        before = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        after = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {complete})").fetchone()[0]
        row = report[name]
        assert (row["status"], row["rows_before"], row["rows_after"]) == ("ok", before, after)
        written = spark.read.option("header", "true").csv(str(tmp_path / f"cleaned_{name}"))
        assert written.count() == after and written.columns == cols


def test_clean_datasets_counts_incomplete_rows_as_one_group(spark, tmp_path):
    from keelson.operators import profiling as P
    from keelson.plans.profiling import clean_datasets

    rows = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None), (None, None), (3, "")], "`item id` int, `a.b` string"
    )
    groups = P.row_copies(P.blank_incomplete_rows(rows), "n")
    assert sorted(map(tuple, groups.collect()), key=str) == [(1, "a", 2), (3, "", 1), (None, None, 4)]
    rows.write.parquet(str(tmp_path / "some.parquet"))
    rows.limit(0).write.parquet(str(tmp_path / "none.parquet"))
    report = clean_datasets(spark, str(tmp_path), str(tmp_path / "out"), ["some", "none", "missing"])
    assert sorted(map(tuple, report.collect())) == [
        ("missing", None, None, None, None, "failed"), ("none", 0, 2, 0, 2, "ok"), ("some", 7, 2, 2, 2, "ok"),
    ]


def test_daily_load_reports_match_separate_quality_summaries(spark, odd, tmp_path):
    """The reports observed during the write equal quality summaries computed on their own
    from the raw and the cleaned trades (odd tables: NULL ids, repeated rows)."""
    from keelson.operators import market as M
    from keelson.operators.profiling import quality_summary
    from keelson.plans import market

    events = market.market_events(spark, odd)
    stored, before, after = market.daily_load(events, str(tmp_path / "daily"))
    trades = M.sized_trades(events)
    assert before == quality_summary(trades)
    assert after == quality_summary(M.clean_trades(trades))
    assert stored.count() == after["total_rows"]
