import pytest

from popstrat.sources.panel import filter_panel, panel_quarantine, read_panel

# Panel lines made up for the test: tab, space and ragged rows, a CRLF line,
# a repeated line, a blank line and one sample listed with two populations.
LINES = [
    ("a.panel", 1, "S1\tKEL\tNRT\tP1,\tP2"),
    ("a.panel", 2, "S2  TAB  STH  P3 "),
    ("a.panel", 3, "S3\tKEL\r"),
    ("a.panel", 4, "S1\tKEL\tNRT\tP1,\tP2"),
    ("a.panel", 5, ""),
    ("a.panel", 6, "lonely"),
    ("b.panel", 1, "S9\tKEL\tNRT\tP1"),
    ("b.panel", 2, "S9\tkel\tNRT\tP1"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_read_panel_parses_ragged_rows(lines):
    rows = {r.sample_id: r for r in read_panel(lines, "a.panel").collect()}
    assert set(rows) == {"S1", "S2", "S3"}
    assert rows["S1"].platforms == ["P1", "P2"] and rows["S1"].super_population == "NRT"
    assert rows["S2"].population == "TAB" and rows["S2"].platforms == ["P3"]
    assert rows["S3"].super_population is None and rows["S3"].platforms == []


def test_conflicting_populations_fail_and_name_the_sample(lines):
    with pytest.raises(Exception, match="S9"):
        read_panel(lines, "b.panel").collect()


def test_filter_panel_is_case_sensitive(lines):
    panel = read_panel(lines, "a.panel")
    assert {r.sample_id for r in filter_panel(panel, ["KEL"]).collect()} == {"S1", "S3"}
    assert filter_panel(panel, ["kel"]).count() == 0
    assert filter_panel(panel, []).count() == 0


def test_quarantine_reasons(lines):
    got = {(r.file_name, r.line_no): r.reason for r in panel_quarantine(lines).collect()}
    assert got == {
        ("a.panel", 4): "repeat",
        ("a.panel", 5): "blank",
        ("a.panel", 6): "too_few_fields",
        ("b.panel", 1): "conflict",
        ("b.panel", 2): "conflict",
    }
