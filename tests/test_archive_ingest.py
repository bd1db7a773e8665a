"""ZIP files to landed minutes, in one run and resumed with a new archive."""

from __future__ import annotations

import zipfile

from linkpulse.streaming.archive_jobs import ingest_archives


def line(ms: int) -> str:
    return f"host|owner|1|{ms}|eth0|1000|1.5|2.5|0|0|0|0|10|20"


def archive(folder, name: str, entries: dict[str, str]) -> None:
    with zipfile.ZipFile(folder / name, "w") as out:
        for entry, text in entries.items():
            out.writestr(entry, text)


def test_archives_land_once(spark, tmp_path):
    """The malformed lines are made up for the test."""
    zips, work = tmp_path / "zips", str(tmp_path / "work")
    zips.mkdir()
    assert ingest_archives(spark, str(zips), work).count() == 0
    long_entry = "\n".join(["header"] + [line(60_000 + i) for i in range(9_500)]) + "\n\n"
    archive(zips, "a.zip", {"x/pi_ifutil_raw_20260302_0000.csv": long_entry, "qos_raw_20260302_0000.csv": "h\n" + line(0)})
    assert {(r.path, r.n) for r in ingest_archives(spark, str(zips), work).collect()} == {
        ("year=1970/month=1/day=1/hour=0/minute=1", 9_500)}
    archive(zips, "b.zip", {"pi_ifutil_raw_20260302_0005.csv": "\n".join(["header", line(0), "", "short|line", line(60_000)])})
    for _ in range(2):
        assert {(r.path, r.n) for r in ingest_archives(spark, str(zips), work).collect()} == {
            ("year=1970/month=1/day=1/hour=0/minute=0", 1), ("year=1970/month=1/day=1/hour=0/minute=1", 9_501)}
    assert spark.read.parquet(f"{work}/rejects").count() == 2
    assert {(r.archive, r.n_lines) for r in spark.read.parquet(f"{work}/sent_per_entry").collect()} == {("a.zip", 9_500), ("b.zip", 4)}
