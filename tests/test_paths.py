"""Path helpers used when matching listed files to scanned ones."""

from civicstat.sinks.paths import literal_path, scan_path


def test_literal_path_escapes_glob_characters():
    assert literal_path("/x/a[1]{b}*?.json") == "/x/a\\[1\\]\\{b\\}\\*\\?.json"
    assert literal_path("/x/plain.json") == "/x/plain.json"


def test_scan_path_encodes_like_file_scans(spark):
    assert scan_path(spark, "file:/x/a b.json") == "file:/x/a%20b.json"
    assert scan_path(spark, "file:/x/c%d.json") == "file:/x/c%25d.json"
