"""Tests for parsing individual XLSX workbooks. The corrupt files are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.sources.xlsx import read_first_sheet
from tests.support import archive, make_raw_workbook, make_workbook

SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> plain </t></si>'
    "<si><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>guide</t></rPh></si>"
    "<si><t/></si>"
)
VALID_WORKBOOK = make_workbook(["sku_id", "qty"], ["007", 2.5])
XML_TEXT = st.text(
    st.characters(exclude_categories=["Cs", "Cc", "Cn"]) | st.sampled_from("\t\r\n")
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "bold"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="inlineStr"><is><r><t>0</t></r><r><t>07</t></r></is></c>', "007"),
        ("<c><v>12.0</v></c>", "12"),
        ("<c><v>1.25E+3</v></c>", "1250"),
        ("<c><v>1E+21</v></c>", "1000000000000000000000"),
        ("<c><v>-2.5E-7</v></c>", "-0.00000025"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-0</v></c>", "0"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ("<c><f>2+3</f><v>5</v></c>", "5"),
        ('<c t="str"><f>A2</f><v>1.50</v></c>', "1.50"),
        ('<c t="e"><f>1/0</f><v>#DIV/0!</v></c>', None),
        ("<c><f>2+3</f></c>", None),
    ],
)
def test_cell_values(cell, text):
    expected = {1: {1: text}} if text else {}
    assert (
        read_first_sheet(make_raw_workbook(f"<row>{cell}</row>", SHARED_STRINGS_XML))
        == expected
    )


def test_sparse_sheet_preserves_row_and_column_numbers():
    rows = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    assert read_first_sheet(make_raw_workbook(rows)) == {
        3: {28: "1", 29: "2"},
        4: {2: "3"},
    }


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(b"", id="empty"),
        pytest.param(b"sku_id,qty\n1,2\n", id="text"),
        pytest.param(VALID_WORKBOOK[:-40], id="cut off"),
        pytest.param(archive({"scan/page.xml": "<page/>"}), id="another archive"),
        pytest.param(
            make_raw_workbook("<row><c><v>1</v></c></row><row>"), id="broken XML"
        ),
        pytest.param(
            make_raw_workbook('<row><c t="s"><v>5</v></c></row>'), id="unknown text"
        ),
        pytest.param(
            make_raw_workbook('<row><c r="ZZZZZZZZ1"><v>5</v></c></row>'),
            id="off the grid",
        ),
    ],
)
def test_unreadable_files(content):
    assert read_first_sheet(content) is None


@settings(database=None, deadline=None)
@given(XML_TEXT.filter(bool), st.floats(allow_nan=False, allow_infinity=False))
def test_text_and_numbers_round_trip(text, number):
    cells = read_first_sheet(make_workbook([text, number]))[1]
    assert cells[1] == text
    assert float(cells[2]) == number and "e" not in cells[2].lower()


@settings(database=None, deadline=None, max_examples=500)
@given(st.integers(0, len(VALID_WORKBOOK) - 1), st.binary(min_size=1, max_size=4))
def test_corrupted_workbook_never_raises(offset, noise):
    corrupted = VALID_WORKBOOK[:offset] + noise + VALID_WORKBOOK[offset + len(noise) :]
    assert read_first_sheet(corrupted) in (None, read_first_sheet(VALID_WORKBOOK))
