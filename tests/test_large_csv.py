"""CSV files read in ranges against the reader of whole files."""

from __future__ import annotations

import random

from routewise.config import read_table
from routewise.sources.csvfile import read_records
from routewise.sources.largecsv import read_large_records


def _rows(df):
    return sorted((r.path.rpartition("/")[2], r.line_no, sorted(r.fields.items())) for r in df.collect())


def _compare(spark, folder, contents, range_bytes):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    files = spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()], "path string, content binary")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    try:
        got = _rows(read_large_records(spark, [str(folder)]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = _rows(read_records(files))
    assert got == want
    return got


def test_records_across_range_borders(spark, tmp_path):
    """Made-up files in which quoted fields, rejected lines and line ends fall on the borders."""
    rng = random.Random(7)
    parts = [b'"', b'""', b",", b"\n", b"\n", b"\r\n", b"a", b"b c", b'"x\ny"', b"\n\n", b"\xff", "é".encode(), b"\r"]
    contents = {f"f{i}": b"id,name,id\n" + b"".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(10)}
    contents |= {
        "empty": b"", "bom": b"\xef\xbb\xbfid,x\n1,2\r\n3", "only-bom": b"\xef\xbb\xbf\n1,2\n", "blank": b"\n1,2\n", "bad": b"\xff\n\n\xef\xbb\xbfid\n7\r",
        "open": b'id,x\n1,"never closed\n2,3\n', "long": b'id,x\n1,"' + b"line\n" * 30 + b'",5\n2,3\n',
    }
    assert len(_compare(spark, tmp_path, contents, 24)) > 20


def test_exports_read_in_ranges(spark, tables, tmp_path):
    file = read_table(spark, tables, "landing_files").orderBy("length", ascending=False).select("content").first()
    assert _compare(spark, tmp_path, {"export": bytes(file.content)}, len(file.content) // 12)
