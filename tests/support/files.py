"""Synthetic dealer files: a small sheet with known results, and an XLSX workbook builder."""

import io
import zipfile

LABEL_HEADERS = (
    "Customer Gender,Customer Age,Product Category,Sub Category,State,Country,Measure"
)
SEGMENT = "F,30,Boats,Sea Kayaks,North,Aland"

# Covers sparse costs, a duplicate key, a city in the state column, a missing state, an
# out-of-scope product and two invalid cells.
SMALL_SHEET = f"""Sales extract,,,,,,,,,
{LABEL_HEADERS},2014-12-28,2015-01-04,2016-01-03
F,24,Accessories,Helmets,California,United States,Revenue,100,,300
F,24,Accessories,Helmets,California,United States,Cost,60,,
F,24,Accessories,Helmets,California,United States,Quantity,2,,3
F,24,Accessories,Helmets,California,United States,Unit Price,50,,100
F,24,Accessories,Helmets,California,United States,Unit Cost,30,,
M,25,Bikes,Road Bikes,Bayern,Germany,Revenue,,150,
M,25,Bikes,Road Bikes,Bayern,Germany,Revenue,,250,
M,25,Bikes,Road Bikes,Bayern,Germany,Cost,,410,
M,65,Clothing,Caps,Chicago,United States,Revenue,20,x,
F,40,Clothing,Caps,,France,Revenue,30,,
F,50,Bikes,Touring Bikes,Nord,France,Revenue,500,0,
M,0,Clothing,Socks,Nord,France,Revenue,10,inf,
"""

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def sheet(week_headers: str, *revenue_rows: str) -> str:
    """Build a single-segment CSV sheet with one Revenue record per comma-separated string."""
    records = [f"{SEGMENT},Revenue,{cells}" for cells in revenue_rows]
    return "\n".join(["junk", f"{LABEL_HEADERS},{week_headers}", *records])


def workbook(rows: list[list[str]], properties: str = "") -> bytes:
    """Build an XLSX workbook with `rows` in its first tab, stored after an empty dummy worksheet.

    Digit-only values are stored as numbers and other text as shared strings. Empty cells are
    omitted. A value starting with 't=' or '>' is inserted as raw XML to complete the <c> element.
    """
    shared_strings, row_elements = [], []
    for row_no, row in enumerate(rows, start=1):
        cells = []
        for col_idx, text in enumerate(row):
            cell_prefix = f'<c r="{_column_letters(col_idx)}{row_no}" '
            if text.startswith(("t=", ">")):
                cells.append(f"{cell_prefix}{text}</c>")
            elif text.isdigit():
                cells.append(f"{cell_prefix}><v>{text}</v></c>")
            elif text:
                cells.append(f'{cell_prefix}t="s"><v>{len(shared_strings)}</v></c>')
                shared_strings.append(f"<si><t>{text}</t></si>")
        if cells:
            row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    members = {
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{properties}<sheets>'
            '<sheet name="Sales" r:id="b"/><sheet name="Decoy" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def split_csv_cells(csv_text: str) -> list[list[str]]:
    """Split CSV text into rows of cells. Quoted fields are not supported."""
    return [line.split(",") for line in csv_text.splitlines()]


def _column_letters(col_idx: int) -> str:
    quotient, remainder = divmod(col_idx, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
