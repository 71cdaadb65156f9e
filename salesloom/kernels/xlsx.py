"""Extract cell text from the first sheet of an .xlsx workbook. Spark does all later processing."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

_HEADER_ROW = 2
_MAX_COLUMNS = 16_384
_RECORDS_PER_BLOCK = 2000

# Offset in days between the default 1900 date system and the 1904 system of older Mac workbooks.
_DAYS_TO_1904 = 1462

# Exceptions raised when reading a truncated, encrypted or corrupt workbook.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Record = list[str | None]


def decode_workbook_batches(
    batches: Iterator[pa.RecordBatch], label_headers: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Replace `content` with the `header`, `serials` and `records` from `read_first_sheet_blocks`.

    Workbooks are compressed, so output batches are sized by record count rather than file count.
    A large sheet produces multiple rows. An unreadable workbook produces one row of nulls.
    """
    for batch in batches:
        files = batch.drop_columns("content")
        blocks = []
        num_buffered = 0
        for file_idx, content in enumerate(batch["content"]):
            for block in _read_validated_blocks(content.as_py() or b"", label_headers):
                blocks.append((file_idx, *block))
                num_buffered += len(block[-1] or ())
                if num_buffered >= _RECORDS_PER_BLOCK:
                    yield _to_record_batch(files, blocks)
                    blocks, num_buffered = [], 0
        if blocks:
            yield _to_record_batch(files, blocks)


def _read_validated_blocks(
    content: bytes, label_headers: Collection[str]
) -> Iterator[tuple]:
    """Return all blocks of the first sheet, or a single null block if the workbook is corrupt.

    Multi-block sheets are parsed twice: the first pass validates them without buffering all blocks.
    """
    try:
        blocks = read_first_sheet_blocks(content, label_headers)
        first_block = next(blocks)
        num_remaining = sum(1 for _ in blocks)
    except _CORRUPT_FILE_ERRORS:
        return iter([(None, None, None)])
    return (
        read_first_sheet_blocks(content, label_headers)
        if num_remaining
        else iter([first_block])
    )


def _to_record_batch(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    file_indices, headers, serials, records = zip(*blocks)
    string_list_type = pa.list_(pa.string())
    return (
        files.take(list(file_indices))
        .append_column("header", pa.array(headers, string_list_type))
        .append_column("serials", pa.array(serials, string_list_type))
        .append_column("records", pa.array(records, pa.list_(string_list_type)))
    )


def read_first_sheet_blocks(
    content: bytes, label_headers: Collection[str]
) -> Iterator[tuple[list[str], Record, list[Record]]]:
    """Stream the first sheet as tuples of the header, its date serials and a block of data rows.

    Only numeric header cells have a serial. Blank cells are None. Error cells are None in
    `label_headers` columns and keep their text, such as '#REF!', in other columns.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet_part, strings_part = _locate_parts(archive, workbook)
        strings = [
            _extract_text(item) for item in _iter_elements(archive, strings_part, "si")
        ]
        rows, cells, row_no = _iter_elements(archive, sheet_part, "row"), {}, 0
        for row in rows:
            row_no = int(row.get("r", row_no + 1))
            if row_no >= _HEADER_ROW:
                cells = _parse_cells(row, strings) if row_no == _HEADER_ROW else {}
                break
        header_cells = [
            cells.get(idx, ("s", "")) for idx in range(max(cells, default=-1) + 1)
        ]
        header = [text for _, text in header_cells]
        serials = [
            _parse_date_serial(text, workbook) if kind == "n" else None
            for kind, text in header_cells
        ]

        def parse_record(row: ElementTree.Element) -> Record:
            record = [None] * len(header)
            for idx, (kind, text) in _parse_cells(row, strings).items():
                if idx < len(header) and not (
                    kind == "e" and header[idx] in label_headers
                ):
                    record[idx] = text
            return record

        records = map(parse_record, rows)
        blocks = iter(lambda: list(islice(records, _RECORDS_PER_BLOCK)), [])
        for block in chain([next(blocks, [])], blocks):
            yield header, serials, block


def _parse_date_serial(text: str, workbook: ElementTree.Element) -> str | None:
    """Convert a numeric cell to a whole-day serial in the 1900 date system, or None if invalid."""
    days = text.partition(".")[0]
    is_1904 = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.findall("{*}workbookPr")
    )
    return str(int(days) + _DAYS_TO_1904 * is_1904) if days.isdecimal() else None


def _locate_parts(
    archive: zipfile.ZipFile, workbook: ElementTree.Element
) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in tab order) and the shared strings table."""
    by_id, by_type = {}, {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        by_id[rel.attrib["Id"]] = member
        by_type[posixpath.basename(rel.get("Type", ""))] = member
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    default_strings = "xl/sharedStrings.xml"
    fallback_strings = (
        default_strings if default_strings in archive.namelist() else None
    )
    return by_id[rel_id], by_type.get("sharedStrings", fallback_strings)


def _iter_elements(
    archive: zipfile.ZipFile, member: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream an archive member's `tag` elements, clearing each after use to free memory."""
    if member is None:
        return
    suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_cells(
    row: ElementTree.Element, strings: list[str]
) -> dict[int, tuple[str, str]]:
    """Return the type and text of each non-empty cell, keyed by zero-based column index."""
    namespace = row.tag.removesuffix("row")
    cells, column_no = {}, 0
    for cell in row.findall(namespace + "c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        kind = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if kind == "inlineStr":
            cells[column_no - 1] = kind, "".join(
                map(_extract_text, cell.findall(namespace + "is"))
            )
        elif raw_value:
            cells[column_no - 1] = kind, _decode_cell_value(kind, raw_value, strings)
    return cells


def _decode_cell_value(kind: str, raw_value: str, strings: list[str]) -> str:
    if kind == "s":
        return strings[int(raw_value)]
    if kind == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value.partition("T")[0] if kind == "d" else raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Extract a string item's text, joining rich text runs and skipping phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    parts = [item, *item.findall(namespace + "r")]
    return "".join(part.findtext(namespace + "t", "") for part in parts)


def _parse_column_number(address: str) -> int:
    """Return the one-based column number of an address such as 'AB7', or 0 if it is omitted."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"Not a cell address: {address}")
    return number
