from pyspark.sql import functions as F
from tabml.sources import uploads
from tabml.schema import CSV_COLUMNS

HEADER = ",".join(CSV_COLUMNS)


def _row(cid="0001-AAAAA", tenure="5", monthly="20.5", total="102.5"):
    vals = [cid, "Female", "0", "Yes", "No", tenure, "Yes", "No", "DSL", "No", "No", "No", "No",
            "No", "No", "Month-to-month", "Yes", "Electronic check", monthly, total, "No"]
    return vals


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_quotes_bom_cr_and_bad_lines(spark):
    # Made-up upload files for the test.
    reordered = list(reversed(CSV_COLUMNS))
    quoted = ",".join('"' + v.replace('"', '""') + '"' for v in reversed(_row(cid='9,"9"')))
    files = {
        "f1.csv": ["﻿" + HEADER + "\r", ",".join(_row()) + "\r", "", ",".join(_row(total=" ")),
                   ",".join(_row()) + ",extra", ",".join(_row(tenure="x")), "# comment"],
        "f2.csv": [",".join(reordered), quoted, ",".join(reversed(_row(monthly="")))],
    }
    lines = _lines(spark, files)
    parsed = uploads.parse_lines(lines)
    rows = {(r.file_name, r.line_no): r for r in uploads.typed_rows(parsed).collect()}
    assert set(rows) == {("f1.csv", 2), ("f1.csv", 4), ("f2.csv", 2), ("f2.csv", 3)}
    assert rows[("f1.csv", 2)].tenure == 5 and rows[("f1.csv", 2)].TotalCharges == "102.5"
    assert rows[("f1.csv", 4)].TotalCharges == " "
    assert rows[("f2.csv", 2)].customerID == '9,"9"'
    assert rows[("f2.csv", 3)].MonthlyCharges is None
    bad = {r.line_no: r.reason for r in uploads.quarantine(parsed).collect()}
    assert bad == {5: "field_count", 6: "bad_value", 7: "field_count"}
    summary = {r.file_name: r for r in uploads.file_summary(lines, parsed).collect()}
    s1 = summary["f1.csv"]
    assert (s1.n_lines, s1.header_columns, s1.header_ok, s1.n_blank, s1.n_rows, s1.n_bad) == \
        (7, 21, True, 1, 2, 3)
    assert summary["f2.csv"].header_ok
    types = {(r.file_name, r.column_name): r.inferred_type
             for r in uploads.inferred_types(parsed).collect()}
    assert types[("f1.csv", "tenure")] == "int"
    assert types[("f1.csv", "MonthlyCharges")] == "double"
    assert types[("f1.csv", "TotalCharges")] == "string"
    assert types[("f2.csv", "TotalCharges")] == "double"


def test_landing_folder_round_trip(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/landing")
    with open(f"{tmp_dir}/landing/a.csv", "w") as f:
        f.write(HEADER + "\n" + ",".join(_row()) + "\n")
    uploads.ingest_uploads(spark, f"{tmp_dir}/landing", f"{tmp_dir}/rows", f"{tmp_dir}/bad")
    rows = spark.read.parquet(f"{tmp_dir}/rows").collect()
    assert len(rows) == 1 and rows[0].line_no == 2 and rows[0].customerID == "0001-AAAAA"
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == 0


def _python_rows(path):
    """Typed rows and bad lines of every upload file, parsed with Python's csv module."""
    import csv
    import pyarrow.parquet as pq
    t = pq.read_table(path).to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    rows, bad = {}, {}
    for name, lines in files.items():
        lines.sort()
        text = {n: l[:-1] if l.endswith("\r") else l for n, l in lines}
        header = next(csv.reader([text[1].lstrip("﻿")]))
        for n, l in sorted(text.items()):
            if n == 1 or l == "":
                continue
            fields = next(csv.reader([l]))
            if len(fields) != len(header):
                bad[(name, n)] = "field_count"
                continue
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            ok = True
            for c in ("SeniorCitizen", "tenure"):
                v = rec.get(c)
                if v is not None and not (v.lstrip("+-").isdigit() and v[:1] not in (" ",)
                                          and -2**31 <= int(v) < 2**31):
                    ok = False
            v = rec.get("MonthlyCharges")
            if v is not None:
                import re
                if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
                    ok = False
            if not ok:
                bad[(name, n)] = "bad_value"
                continue
            rows[(name, n)] = tuple(rec.get(c) for c in CSV_COLUMNS)
    return rows, bad


def test_stored_uploads_match_python_csv(spark, data_root):
    from tabml.plans.uploads import csv_scan, upload_quarantine
    for scale in ("sf0.01", "odd"):
        d = f"{data_root}/{scale}"
        want_rows, want_bad = _python_rows(f"{d}/upload_lines.parquet")
        got_bad = {(r.file_name, r.line_no): r.reason for r in upload_quarantine(spark, d).collect()}
        assert got_bad == want_bad
        got = {}
        for r in csv_scan(spark, d).collect():
            vals = []
            for c in CSV_COLUMNS:
                v = r[c]
                vals.append(None if v is None else (v if isinstance(v, str) else v))
            got[(r.file_name, r.line_no)] = vals
        assert set(got) == set(want_rows)
        for k, want in want_rows.items():
            for c, g, w in zip(CSV_COLUMNS, got[k], want):
                if c in ("SeniorCitizen", "tenure"):
                    assert g == (None if w is None else int(w)), (k, c)
                elif c == "MonthlyCharges":
                    assert g == (None if w is None else float(w)), (k, c)
                else:
                    assert g == w, (k, c, g, w)


def test_landing_line_numbers_across_splits(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/many")
    # Made-up files, large enough to be cut into many splits below.
    for name, n in (("a.csv", 3000), ("b.csv", 1700)):
        with open(f"{tmp_dir}/many/{name}", "w") as f:
            f.write(HEADER + "\n")
            for i in range(2, n + 1):
                f.write(",".join(_row(cid=f"{i:04d}-{name[0].upper()}AAAA")) + ("\n" if i % 7 else "\r\n"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = uploads.read_landing_folder(spark, f"{tmp_dir}/many")
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3000 + 1700
    assert got[("a.csv", 1)] == HEADER and got[("b.csv", 1)] == HEADER
    for name, n in (("a.csv", 3000), ("b.csv", 1700)):
        for i in (2, 777, n):
            assert got[(name, i)].startswith(f"{i:04d}-")


def test_long_quoted_field_and_text_behind_a_quote(spark):
    long = "x" * 1_000_000
    lines = spark.createDataFrame([(f'"{long}",1',), ('"abc"def,2',), ('"a,""b""",3',)], "line string")
    from tabml.sources.uploads import split_fields, unquote
    rows = lines.select(F.transform(split_fields(F.col("line")), unquote).alias("f")).collect()
    assert [r.f for r in rows] == [[long, "1"], ['"abc"def', "2"], ['a,"b"', "3"]]
