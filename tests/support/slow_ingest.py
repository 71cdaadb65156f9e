"""Plain-Python reference implementations of file ingestion, using stdlib CSV and date parsers."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom

import pyarrow.parquet as pq

from tests.support.files import LABEL_HEADERS

REQUIRED_HEADERS = LABEL_HEADERS.split(",")
MEASURE_NAMES = ["Cost", "Quantity", "Revenue", "Unit Cost", "Unit Price"]
EXCEL_EPOCH = date(1899, 12, 30)
DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy-MM-dd": "%Y-%m-%d",
    "M/d/yyyy": "%m/%d/%Y",
}


@dataclass
class Sheet:
    file: dict
    status: str
    header: list = field(default_factory=list)
    records: list = field(default_factory=list)
    dates: list = field(default_factory=list)
    date_format: str | None = None

    @property
    def absent(self) -> list[str]:
        return [name for name in REQUIRED_HEADERS if name not in self.header]

    @property
    def weeks(self) -> list[int]:
        return [
            col_idx
            for col_idx, name in enumerate(self.header)
            if name not in REQUIRED_HEADERS
        ]

    def numbers_below(self, col_idx: int) -> int:
        return sum(
            number(get_cell(record, col_idx)) is not None for record in self.records
        )

    def cells(self):
        """Yield (labels, column index, text) for each non-empty week cell of an accepted sheet."""
        for record in self.records if self.status == "accepted" else []:
            labels = tuple(
                text_or_none(get_cell(record, self.header.index(name)))
                for name in REQUIRED_HEADERS
            )
            yield from (
                (labels, i, get_cell(record, i))
                for i in self.weeks
                if get_cell(record, i)
            )

    def amounts(self) -> dict[tuple, dict[str, list]]:
        """Group numeric cell values by fact key and measure name."""
        amounts_by_key = defaultdict(lambda: defaultdict(list))
        for (*segment, measure), col_idx, text in self.cells():
            has_required_keys = None not in (
                *segment[:4],
                segment[5],
                measure,
                self.dates[col_idx],
            )
            if has_required_keys and number(text) is not None:
                amounts_by_key[(*segment, self.dates[col_idx])][measure].append(
                    number(text)
                )
        return amounts_by_key

    def facts(self) -> list[tuple]:
        return [
            (self.file["file_id"], key[0], whole(key[1]), *key[2:])
            + tuple(amount(values_by_measure[name], 18, 6) for name in MEASURE_NAMES)
            for key, values_by_measure in self.amounts().items()
        ]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_cell(record: list, col_idx: int) -> str:
    return record[col_idx] if col_idx < len(record) else ""


def text_or_none(text: str) -> str | None:
    return None if text in ("", "NA", "N/A", "null", "None", "nan") else text


def number(text: str) -> Decimal | None:
    trimmed = text.strip(" ")
    if not trimmed.isascii() or "_" in trimmed or trimmed != trimmed.strip():
        return None
    try:
        value = Decimal(trimmed)
    except InvalidOperation:
        return None
    return None if value.is_nan() else value


def whole(text: str) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and abs(value) < 2**31 and value % 1 == 0
        else None
    )


def amount(values: list, precision: int, scale: int) -> Decimal | None:
    if not values or not all(
        value is not None and value.is_finite() for value in values
    ):
        return None
    total = sum(values).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return total if abs(total) < 10 ** (precision - scale) else None


def parse_date(text: str, pattern: str) -> date | None:
    try:
        return datetime.strptime(text, pattern).date()
    except ValueError:
        return None


def read_csv_sheet(file: dict) -> Sheet:
    if "." in file["file_name"] and not file["file_name"].lower().endswith(".csv"):
        return Sheet(file, "bad_suffix")
    buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
    records = [record for record in csv.reader(buffer) if record]
    if len(records) < 2:
        return Sheet(file, "no_header")
    sheet = Sheet(file, "accepted", records[1], records[2:])
    if sheet.absent:
        return Sheet(file, "missing_columns", records[1])
    numeric_counts = {col_idx: sheet.numbers_below(col_idx) for col_idx in sheet.weeks}
    for sheet.date_format, pattern in DATE_FORMATS.items():
        sheet.dates = [parse_date(name, pattern) for name in sheet.header]
        if (
            sum(n for i, n in numeric_counts.items() if not sheet.dates[i])
            <= sum(numeric_counts.values()) / 2
        ):
            break
    return sheet


def read_workbook(file: dict) -> Sheet:
    if not file["file_name"].lower().endswith(".xlsx"):
        return Sheet(file, "bad_suffix")
    if not zipfile.is_zipfile(io.BytesIO(file["content"])):
        return Sheet(file, "unreadable")
    rows = _read_first_worksheet(zipfile.ZipFile(io.BytesIO(file["content"])))
    sheet = Sheet(
        file, "accepted", rows[2], [row for row_no, row in rows.items() if row_no > 2]
    )
    sheet.dates = [
        (
            EXCEL_EPOCH + timedelta(int(name))
            if name.isdigit()
            else parse_date(name, "%Y-%m-%d")
        )
        for name in sheet.header
    ]
    return Sheet(file, "missing_columns", sheet.header) if sheet.absent else sheet


def _read_first_worksheet(archive: zipfile.ZipFile) -> dict[int, list[str]]:
    def read_elements(member: str, tag: str) -> list:
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        children = element.getElementsByTagName(tag)
        return "".join(node.data for child in children for node in child.childNodes)

    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    rows = defaultdict(list)
    for element in read_elements(f"xl/{first_sheet_path}", "c"):
        letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", element.getAttribute("r")
        ).groups()
        col_idx = (
            sum(26**power * (ord(c) - 64) for power, c in enumerate(reversed(letters)))
            - 1
        )
        cell_type = element.getAttribute("t")
        text = get_text(element, "v") + get_text(element, "t")
        row = rows[int(row_no)]
        row += [""] * (col_idx - len(row))
        in_label_column = (
            int(row_no) > 2 and get_cell(rows[2], col_idx) in REQUIRED_HEADERS
        )
        is_label_error = cell_type == "e" and in_label_column
        row.append(
            shared_strings[int(text)]
            if cell_type == "s"
            else "" if is_label_error else text
        )
    return rows


def stage_lines(lines: list[dict]) -> list[tuple]:
    staged_rows = []
    for line in lines:
        fields = next(csv.reader([line["line_text"]]), [])
        if (
            len(fields) == 12
            and len(fields[6]) == 10
            and parse_date(fields[6], "%Y-%m-%d")
        ):
            staged_rows.append(
                (
                    line["file_id"],
                    line["line_no"],
                    text_or_none(fields[0]),
                    whole(fields[1]),
                )
                + (*map(text_or_none, fields[2:6]), parse_date(fields[6], "%Y-%m-%d"))
                + tuple(amount([number(text)], 12, 2) for text in fields[7:])
            )
    return staged_rows
