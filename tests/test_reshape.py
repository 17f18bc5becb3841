"""Round trips through files and reshaping operators, on rows the tests build."""
from ledgerlake.sources.tables import scan_offset_header


def test_offset_header(spark, tmp_path):
    # A made-up export with two title lines before the header.
    path = tmp_path / "export.tsv"
    path.write_text("Volume export\nrun 7\nBU\tSEG\t202501\nPAYMENTS\tSMB\t1,5\nWALLET\t\t-\n")
    df = scan_offset_header(spark, str(path), 3)
    assert df.columns == ["BU", "SEG", "202501"]
    assert [tuple(r) for r in df.collect()] == [("PAYMENTS", "SMB", "1,5"), ("WALLET", None, "-")]
