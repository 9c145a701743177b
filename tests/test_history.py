"""The history of quality reports over exports that load, fail and lack a table."""

from __future__ import annotations

from tidemark.contracts import CATALOG
from tidemark.plans.history import compared_reports, record_exports
from tidemark.sources.locations import Location

# Made-up exports: records of each file by export time.
GOOD = {
    "movie.csv": ["1,Harbour (1999),Drama", "2,,Drama"],
    "rating.csv": ["1,1,4.0,10", "1,1,3.0,10"],
    "tag.csv": ["1,1,noir,10"],
    "link.csv": ["1,0000123,7"],
    "genome_scores.csv": ["1,1,0.5"],
}
EXPORTS = {
    # No genome_tags.csv: that table has never landed.
    100: GOOD,
    # The rating file holds a malformed record, so only movies are replaced.
    200: GOOD | {"movie.csv": ["1,Harbour (1999),Drama", "2,,Drama", ",,", "3,Paper (2004),"], "rating.csv": ["x,1,4.0,10"], "tag.csv": []},
    300: GOOD | {"genome_tags.csv": ["1,noir"], "rating.csv": ["1,1,4.0,10"]},
}


def _lines(spark):
    rows = []
    for time, files in EXPORTS.items():
        for name, records in files.items():
            header = ",".join(CATALOG.by_file_name(name).columns)
            rows += [(len(rows) + i, time, f"weekly/{name}", i + 1, text) for i, text in enumerate([header, *records])]
    return spark.createDataFrame(rows, "line_id long, exported_at long, file_name string, line_no long, line string")


def test_reports_are_kept_and_compared(spark, tmp_path):
    history, said = str(tmp_path / "history"), []
    record_exports(spark, _lines(spark), Location.folder(tmp_path / "landing"), history, log=said.append)
    assert len(said) == 2
    assert "100" in said[0] and "genome_tags" in said[0]
    assert "200" in said[1] and "ratings" in said[1] and "malformed" in said[1]
    found = {(r.run_time, r.dataset): r for r in compared_reports(spark.read.parquet(history)).collect()}
    assert len(found) == 18

    def counts(time, table):
        r = found[time, table]
        return r.rows, r.duplicate_keys, r.error_flag, r.rows_change, r.duplicate_keys_change, r.missing_change

    assert counts(100, "movies") == (2, 0, False, None, None, None)
    assert counts(200, "movies") == (4, 0, False, 2, 0, 2)
    assert counts(300, "movies") == (2, 0, False, -2, 0, -2)
    assert counts(200, "ratings") == (2, 1, False, 0, 0, 0)
    assert counts(300, "ratings") == (1, 0, False, -1, -1, 0)
    assert counts(200, "tags") == (1, 0, False, 0, 0, 0)
    assert counts(200, "genome_tags") == (0, 0, True, 0, 0, 0) and found[200, "genome_tags"].nulls == {}
    assert counts(300, "genome_tags") == (1, 0, False, 1, 0, 0)


def test_a_second_run_adds_to_the_history(spark, tmp_path):
    history, lines = str(tmp_path / "history"), _lines(spark)
    for time in (100, 300):
        record_exports(spark, lines.where(f"exported_at = {time}"), Location.folder(tmp_path / "landing"), history, log=lambda _: None)
    assert sorted({r.run_time for r in spark.read.parquet(history).collect()}) == [100, 300]
