"""Tests for CSV reading and writing, line parsing, the catalog, and recovery from failed writes."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.catalog import Catalog, MissingInputError, TableSpec
from riskloom.sources.csv_fields import NULL_VALUES
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.csv_lines import infer_line_schema, parse_lines
from riskloom.sources.csv_records import DamagedCsvError, is_one_record_per_line


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        [(n, n, text) for n, text in enumerate(lines, 1)],
        "line_id int, line_no int, line_text string",
    )


def test_parse_lines_assigns_first_matching_verdict(spark):
    long_text = 'a ""b"", ' * 20_000
    # The malformed lines are synthetic test data.
    cases = {
        '1,"a, ""b""",1e3': ("ok", 1, 'a, "b"', 1000.0),
        '"+2", x ,-.5': ("ok", 2, " x ", -0.5),
        '3,"N/A",""': ("ok", 3, None, None),
        f'4,"{long_text}",5.': ("ok", 4, long_text.replace('""', '"'), 5.0),
        "9223372036854775807,😀,": ("ok", 2**63 - 1, "😀", None),
        **dict.fromkeys(
            ["1,a", "1,a,2,3", '1,a"b,2', '1,"a"b,2', '1,"a,2', '1, "a",2', " "],
            ("bad_shape",),
        ),
        **dict.fromkeys(
            ["1.0,a,2", "9223372036854775808,a,2", "١,a,2", "1,a,2\n", "NA,a,x"],
            ("bad_number",),
        ),
        **{
            f"1,a,{number}": ("bad_number",)
            for number in (" 2", "1e999", "Infinity", "2d", "0x10", ".", "1e")
        },
        "null,a,2": ("no_id",),
    }
    parsed_df = parse_lines(
        make_lines_df(spark, ["ID,T,X", "", *cases]),
        StructType.fromDDL("id bigint, t string, x double"),
        "id",
    )
    actual = {row.line_text: row[3:] for row in parsed_df.collect()}
    assert actual == {
        text: (*expected, None, None, None)[:4] for text, expected in cases.items()
    }


def test_schema_inference_ignores_malformed_lines(spark):
    lines_df = make_lines_df(
        spark,
        ['A,"B",C,D', "1,1,1,NA", "2,2.5,x,", "x,x", "3,99999999999999999999,nan,None"],
    )
    assert sorted(infer_line_schema(lines_df).collect()) == [
        (1, "a", "bigint", 0, 3, 0, 0),
        (2, "b", "double", 0, 1, 2, 0),
        (3, "c", "string", 1, 1, 0, 1),
        (4, "d", "double", 3, 0, 0, 0),
    ]


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "breaks",
    [[], ["two\nlines", "old\rmac", "win\r\ndows", "\n"]],
    ids=["flat", "multiline"],
)
def test_csv_round_trip_preserves_special_characters_and_numeric_precision(
    spark, tmp_path, single_file, breaks
):
    texts = [
        " padded ",
        'say "hi", then',
        '"',
        "back\\slash\\",
        '\\"',
        "#hash",
        "技工",
        "\t",
        "na",
        None,
        *breaks,
    ]
    rows = [
        (2**62 + i, text, 1 / (i + 3) * 10.0 ** (i * 3 - 20))
        for i, text in enumerate(texts)
    ]
    path = str(tmp_path / "new" / "table.csv")
    df = spark.createDataFrame(rows, "ID bigint, Note string, x double")
    write_csv(df.limit(1), path, single_file)
    write_csv(df, path, single_file)
    assert os.path.isfile(path) == single_file
    assert [
        name for name in os.listdir(tmp_path / "new") if not name.startswith(".")
    ] == ["table.csv"]
    assert is_one_record_per_line(spark, path, 3) != bool(breaks)
    actual = read_csv(spark, path)
    assert (actual.dtypes, sorted(actual.collect())) == (
        [("id", "bigint"), ("note", "string"), ("x", "double")],
        rows,
    )


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "damage", ['10,"unclosed', "10,a,extra", "10", '10,5" disk\n11,3" disk', '10,"a"b']
)
def test_malformed_line_raises_instead_of_dropping_rows(spark, tmp_path, damage):
    lines = [f"{n},text" for n in range(1_000)]
    (tmp_path / "t.csv").write_text(
        "\n".join(["N,T", *lines[:10], damage, *lines[11:]])
    )
    with pytest.raises(DamagedCsvError, match="t.csv has .*: '10"):
        read_csv(spark, str(tmp_path / "t.csv"))


def test_large_multiline_csv_is_read_across_multiple_partitions(spark, tmp_path):
    texts = [
        (
            'a "quoted"\r\n\nN,T\n7,' + "more\n" * (n % 7 + 900 * (n == 50))
            if n % 3
            else "plain"
        )
        for n in range(600)
    ]
    records = [
        '{},"{}"'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    ]
    (tmp_path / "t.csv").write_bytes("\r\n".join(["N,T", *records, ""]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    assert session.read.text(str(tmp_path / "t.csv")).rdd.getNumPartitions() > 10
    assert sorted(read_csv(session, str(tmp_path / "t.csv")).collect()) == list(
        enumerate(texts)
    )


def test_write_csv_overwrites_file_or_directory_and_preserves_output_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "scores.csv")
    for n_rows, single_file in enumerate([False, True, False], 1):
        write_csv(spark.range(n_rows), path, single_file)
        with pytest.raises(Exception, match="stopped"):
            write_csv(
                spark.range(1).select(F.raise_error("stopped").cast("int")),
                path,
                single_file,
            )
        assert (os.path.isfile(path), spark.read.csv(path, header=True).count()) == (
            single_file,
            n_rows,
        )


def test_read_csv_parses_null_markers_and_rejects_invalid_numbers(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        "N,T\n3.0,x\n" + "".join(f'{marker},"{marker}"\n' for marker in NULL_VALUES)
    )
    assert read_csv(spark, str(path), {"n": "bigint"}).collect() == [
        (3, "x"),
        *[(None, None)] * len(NULL_VALUES),
    ]
    with pytest.raises(Exception, match="column t is declared double but holds x"):
        read_csv(spark, str(path), {"t": "double"}).collect()


def test_catalog_resolves_files_case_insensitively_and_reports_missing_inputs(
    spark, tmp_path
):
    (tmp_path / "POS_Cash.csv").write_text("ID,EXTRA\n1,2.5\n")
    (tmp_path / "keyless.csv").write_text("OTHER\n1\n")
    spec = TableSpec(["id"], {"id": "bigint"})
    catalog = Catalog(
        spark, str(tmp_path), dict.fromkeys(["pos_cash", "keyless", "absent"], spec)
    )
    assert catalog["pos_cash"].first().asDict() == {"id": 1, "extra": 2.5}
    with pytest.raises(MissingInputError, match="keyless lacks the key column id"):
        catalog.load(["keyless"])
    with pytest.raises(MissingInputError, match="no table absent"):
        catalog.load(["pos_cash", "absent"])


def make_versioned_df(spark, keys, version):
    return spark.createDataFrame(
        [(version, key) for key in keys], "version int, key int"
    )
