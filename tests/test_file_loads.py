"""Export files in drop folders: loaded once, corrected in place, numbered lines."""

import os

from feedforge.sources.feeds import read_lines

HISTORY = "<trackingHistories><trackingHistory><trackingStatus>Booked</trackingStatus></trackingHistory></trackingHistories>"


def booking(number, histories=HISTORY):
    return f"<booking><bookingId>{number}</bookingId>{histories}</booking>"


def put(folder, name, text, time=None):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    if time:
        os.utime(path, (time, time))


def rows(spark, out, table, column):
    return sorted(r[0] or "" for r in spark.read.parquet(f"{out}/{table}").select(column).collect())


def test_lines_of_files_read_in_blocks(spark, tmp_path):
    """Only a line feed ends a line, and numbers go on from block to block."""
    lines = {name: [f"{name} {i}\r" + "x" * (i % 50) for i in range(n)] for name, n in (("a.txt", 3000), ("b.txt", 700), ("c.txt", 1))}
    for name, texts in lines.items():
        put(tmp_path, name, "\n".join(texts))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        found = read_lines(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 3
        found = {(os.path.basename(r.file_name), r.line_no): r.line for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i + 1): line for name, texts in lines.items() for i, line in enumerate(texts)}
