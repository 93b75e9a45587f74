"""Test ingestion of XLSX and CSV files as written by other tools. All test data is synthetic."""

import csv
import zipfile
from datetime import date

import pytest

from tests.support import assert_rows
from vialflow.plans.sheet_load import conform_text_sheet, load_workbooks
from vialflow.sources.tables import open_tables
from vialflow.sources.workbooks import read_workbooks
from vialflow.sources.xlsx import Workbook

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
STYLES = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0&quot; doses&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def text(value):
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def number_cell(value, style=0):
    return f'<c s="{style}"><v>{value}</v></c>'


def text_cells(*values):
    return "".join(map(text, values))


def write_workbook(path, sheets, strings="", properties="", row_tag="<row>"):
    """Write a workbook from each row's cell XML. ``row_tag`` may have a row number placeholder."""
    parts = [("styles", "styles.xml"), ("sharedStrings", "/xl/strings.xml")]
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        sheets_xml = ""
        for sheet_name, rows in sheets.items():
            sheets_xml += f'<sheet name="{sheet_name}" r:id="link{len(parts)}"/>'
            parts.append(("worksheet", f"sheets/{len(parts)}.xml"))
            row_elements = (
                f"{row_tag.format(n)}{row}</row>" for n, row in enumerate(rows, 1)
            )
            body = f"<sheetData>{''.join(row_elements)}</sheetData>"
            archive.writestr(
                f"xl/{parts[-1][1]}", f"<worksheet {MAIN_XMLNS}>{body}</worksheet>"
            )
        rels_xml = "".join(
            f'<Relationship Id="link{index}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{member}"/>'
            for index, (kind, member) in enumerate(parts)
        )
        workbook_xml = f"<workbookPr {properties}/><sheets>{sheets_xml}</sheets>"
        workbook_xml = f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{workbook_xml}</workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/styles.xml", STYLES)
        archive.writestr("xl/strings.xml", f"<sst {MAIN_XMLNS}>{strings}</sst>")
    return path


def decode(tmp_path, rows, **kwargs):
    content = write_workbook(
        tmp_path / "book.xlsx", {"Sheet": rows}, **kwargs
    ).read_bytes()
    return [row for _, sheet in Workbook(content).sheets() for row in sheet]


def test_decodes_shared_strings_rich_text_and_escapes(tmp_path):
    strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    row = '<c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>sum</v></c>'
    row += text_cells(" a &amp; b_x000D_\n", "_x005F_x0041_", "_xD83D__xDE42_")
    expected = ["rich", "plain", "sum", " a & b\r\n", "_x0041_", "🙂"]
    assert decode(tmp_path, [row], strings=strings) == [expected]


def test_preserves_positions_of_missing_cells_and_interior_blank_rows(tmp_path):
    rows = ['<c r="B1"><v>1</v></c><c r="AA1"><v>2</v></c>', '<c r="A2" s="1"/>', ""]
    rows.append('<c t="e"><v>#N/A</v></c>' + number_cell(3))
    expected = [[None, "1", *[None] * 24, "2"], [], [], [None, "3"]]
    assert decode(tmp_path, ["", *rows, ""]) == expected


def test_omitted_rows_are_decoded_as_blank(tmp_path):
    rows = [f'{number_cell(1)}</row><row r="4">{number_cell(2)}', number_cell(3)]
    assert decode(tmp_path, rows) == [["1"], [], [], ["2"], ["3"]]


def test_numbers_are_decoded_as_dates_only_with_date_style(tmp_path):
    row = (
        number_cell("30.0")
        + number_cell("3E2", CUSTOM_NUMBER)
        + number_cell("-2.5")
        + number_cell(44237)
    )
    row += number_cell(44237, BUILT_IN_DATE) + number_cell(44237.5, CUSTOM_DATE)
    row += (
        number_cell(1, BUILT_IN_DATE)
        + number_cell(60, BUILT_IN_DATE)
        + number_cell(61, BUILT_IN_DATE)
    )
    row += '<c t="d"><v>1850-01-02T00:00:00Z</v></c>'
    numbers = ["30", "300", "-2.5", "44237"]
    dates = ["2021-02-10", "2021-02-10 12:00:00"]
    early_dates = ["1900-01-01", "60", "1900-03-01", "1850-01-02"]
    assert decode(tmp_path, [row]) == [numbers + dates + early_dates]
    epoch_1904_rows = decode(
        tmp_path, [number_cell(1, BUILT_IN_DATE)], properties='date1904="1"'
    )
    assert epoch_1904_rows == [["1904-01-02"]]


def test_large_sheets_and_long_strings_are_not_truncated(tmp_path):
    values = [f"é{n}" * (5000 if n == 700 else 1) for n in range(2000)]
    strings = "".join(f"<si><t>{value}</t></si>" for value in values) + "<extLst/>"
    rows = [f'<c t="s"><v>{n}</v></c>{text(value)}' for n, value in enumerate(values)]
    assert decode(tmp_path, rows, strings=strings) == [
        [value, value] for value in values
    ]


def plain_row(n):
    shared_cell = '<c r="A1" t="s"><v>0</v></c>'
    date_cell = '<c r="E1" s="1"><v>44237</v></c>'
    return f'{shared_cell}<c r="B1" s="1"/><c r="D1"><v>{n}</v></c>{date_cell}'


def test_plain_values_are_decoded_without_building_xml_tree(tmp_path, monkeypatch):
    monkeypatch.delattr(Workbook, "_elements")
    rows = [plain_row(1), "", plain_row(3)]
    strings = "<si><t>a &amp; b_x000D_</t></si>"
    first, last = (["a & b\r", None, None, n, "2021-02-10"] for n in "13")
    assert decode(tmp_path, rows, strings=strings, row_tag='<row r="{}">') == [
        first,
        [],
        last,
    ]


@pytest.mark.parametrize(
    "other", ['<c r="F1"><f>D1</f></c>', '<!-- </row><row r="9"> -->', "\n"]
)
def test_mid_sheet_parser_fallback_does_not_drop_or_duplicate_rows(tmp_path, other):
    rows = [plain_row(n) + other * (n == 2500) for n in range(3000)]
    decoded = decode(
        tmp_path, rows, strings="<si><t>é</t></si>", row_tag='<row r="{}">'
    )
    expected = [["é", None, None, str(n), "2021-02-10"] for n in range(3000)]
    assert [row[:5] for row in decoded] == expected


def test_small_workbooks_are_packed_into_fewer_partitions(spark, tmp_path):
    num_files = 10 * spark.sparkContext.defaultParallelism
    for n in range(num_files):
        write_workbook(tmp_path / f"{n}.xlsx", {"Sheet": [number_cell(n)]})
    df = read_workbooks(spark, str(tmp_path))
    assert 1 < df.rdd.getNumPartitions() < num_files / 2
    assert_rows(df.select("cells"), [([str(n)],) for n in range(num_files)])


def test_loads_table_from_multiple_workbooks_with_different_headers(spark, tmp_path):
    source_dir = tmp_path / "books"
    target = str(tmp_path / "tables")
    first_workbook = {
        "Symptoms": [
            text_cells(" Name", "CRITICALITY ", "Note"),
            text(" fever") + number_cell(0) * 2,
        ],
        "Diagnosis": [
            text_cells("patient", "symptom", "date"),
            text_cells("P1", "fever") + number_cell(44237, BUILT_IN_DATE),
            text_cells("P1", "fever", "10/2/2021"),
            text_cells("P1", "fever") + number_cell(44237),
            text_cells("", "fever", "2021-02-10"),
        ],
        "Read me": [text_cells("Hello"), text_cells("there")],
    }
    second_workbook = {
        "SYMPTOMS": [
            text_cells("criticality", "symptom"),
            *[text_cells("high", "rash")] * 2,
        ]
    }
    write_workbook(source_dir / "first book.xlsx", first_workbook)
    write_workbook(source_dir / "later" / "second.XLSX", second_workbook)
    (source_dir / "~$first book.xlsx").write_text("lock file")
    (source_dir / "notes.txt").write_text("not a workbook")

    for _ in range(2):
        profile = load_workbooks(spark, str(source_dir), target)

    tables = open_tables(spark, target)
    assert_rows(tables["symptoms"], [(" fever", 0), ("rash", None), ("rash", None)])
    parsed_dates = [date(2021, 2, 10), date(2021, 10, 2)]
    assert_rows(
        tables["diagnoses"],
        [("P1", "fever", diagnosed_on) for diagnosed_on in parsed_dates],
    )
    assert_rows(
        profile.filter("table_name = 'symptoms'").drop("table_name"),
        [("symptom", 3, 2, 14), ("criticality", 1, 1, 1)],
    )
    errors_df = spark.read.parquet(f"{target}/misfits.parquet").select(
        "problem", "raw_value"
    )
    schema_errors = [("unknown_sheet", "Hello"), ("unknown_column", "Note")]
    assert_rows(
        errors_df,
        schema_errors + [("failed_cast", raw) for raw in ("high", "high", "44237")],
    )


def test_corrupt_workbook_aborts_load_and_reports_file_name(spark, tmp_path):
    (tmp_path / "damaged.xlsx").write_text("deliberately not a zip file")
    with pytest.raises(Exception, match="cannot read the workbook .*damaged.xlsx"):
        load_workbooks(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_csv_files_are_conformed_to_schema_using_per_file_headers(spark, tmp_path):
    special_chars = ' Hall, "B"\\\nÖst 🙂 '
    sheets = {
        "a.csv": [
            ["Location", " BatchID ", "AMOUNT", "Note, free", "Expiration"],
            [special_chars, "B1", "10", "x", "2021-12-31"],
            ["#1", "B2", "n/a", "", "2021-02-29"],
        ],
        "b c.csv": [
            ["amount", "batchid", "manufDate", "Batch_ID"],
            ["12.5", "B3", "2021.1.2", "other"],
            ["", "B4", "", ""],
        ],
    }
    (tmp_path / "in").mkdir()
    for (name, rows), ending in zip(sheets.items(), ["\n", "\r\n"]):
        with open(
            tmp_path / "in" / name, "w", newline="", encoding="utf-8-sig"
        ) as stream:
            csv.writer(stream, lineterminator=ending).writerows(rows)

    batches_df = conform_text_sheet(spark, str(tmp_path / "in"), output=str(tmp_path))

    assert_rows(
        batches_df,
        [
            ("B1", 10, None, None, None, date(2021, 12, 31), special_chars, 0),
            ("B2", None, None, None, None, None, "#1", 2),
            ("B3", None, None, None, date(2021, 1, 2), None, None, 1),
            ("B4", None, None, None, None, None, None, 0),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "misfits_batches.parquet")).drop("sheet_id"),
        [
            ("unknown_column", None, "Note, free"),
            ("repeated_column", "batch_id", "Batch_ID"),
            ("failed_cast", "amount", "n/a"),
            ("failed_cast", "expires_on", "2021-02-29"),
            ("failed_cast", "amount", "12.5"),
        ],
    )


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"])
def test_every_csv_field_is_loaded_or_reported(spark, tmp_path, ending):
    records = [
        '\ufeff"BatchID","Note\r\nto, self",Location,AMOUNT,Expiration',
        'B1,x,"a\r\nb\nc\rd",10,Feb 3 2021',
        'B2,5" vial,Hall,20,"2021-01-01",,7" stray,"last"',
        "B3",
    ]
    (tmp_path / "sheet.csv").write_bytes((ending.join(records) + ending).encode())
    batches_df = conform_text_sheet(
        spark,
        str(tmp_path / "sheet.csv"),
        output=str(tmp_path),
        date_formats=["MMM d yyyy"],
    )
    assert_rows(
        batches_df.select("batch_id", "station", "amount", "expires_on"),
        [
            ("B1", "a\r\nb\nc\rd", 10, date(2021, 2, 3)),
            ("B2", "Hall", 20, date(2021, 1, 1)),
            ("B3", None, None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/misfits_batches.parquet").select(
            "problem", "raw_value"
        ),
        [
            ("unknown_column", "Note\r\nto, self"),
            ("no_header", '7" stray'),
            ("no_header", "last"),
        ],
    )
