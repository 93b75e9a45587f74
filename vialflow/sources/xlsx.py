"""Parse .xlsx cells as strings. Runs on executors and needs only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from itertools import islice, product
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

# IDs of the built-in .xlsx number formats for dates and times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Fast path: spreadsheet programs write plain values in a fixed form, so no XML tree is needed.
# Anything else, such as formulas, rich text or comments, falls back to the XML parser.
_FAST_PATH_PREFIX = (
    rb'(?:<\?xml version="1.0"(?: encoding="(?i:utf-8)")?(?: standalone="\w+")?\?>)?'
    rb"(?:[^<]|<[^!?])*?<%b(?: [^<>]*[^/<>])?>"
)
_FAST_PATH_STRING = re.compile('<si><t(?: xml:space="preserve")?>([^<]*)</t></si>')
_FAST_PATH_CELL_OR_ROW = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="(\d+)")?(?: t="([a-z]+)")?(?:><v>([^<&\r]*)</v></c>|/>)(?:</row>)?'
    r'|<row r="(\d+)"[^<>]*>(?:</row>)?|(.)',
    re.ASCII | re.DOTALL,
)
_BLOCK_BYTES = 1 << 16
# Parse XML in small chunks so elements are freed before they trigger garbage collection.
_CHUNK_BYTES = 8192

# Maps column letters (A to Z, AA to ZZ, then AAA onwards) to zero-based positions.
_COLUMN_POSITIONS = {
    "".join(letters): position
    for position, letters in enumerate(
        letters
        for length in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=length)
    )
}


class _XmlParserRequired(Exception):
    """The fast path cannot handle the markup and must fall back to the XML parser."""


class Workbook:
    """A workbook reader that streams each sheet row by row."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._index = fromstring(self._archive.read("xl/workbook.xml"))
        self._namespace = self._index.tag.removesuffix("workbook")
        self._cell_tag, self._value_tag, self._text_tag = (
            self._namespace + tag for tag in "cvt"
        )
        rels = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        self._members = {rel.get("Id"): _resolve_member_path(rel) for rel in rels}
        by_type = {
            posixpath.basename(rel.get("Type")): _resolve_member_path(rel)
            for rel in rels
        }
        self._strings = self._read_strings(by_type.get("sharedStrings"))
        self._date_styles = self._read_date_styles(by_type.get("styles"))
        settings = self._index.find("{*}workbookPr")
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        self._number = lru_cache(maxsize=1 << 16)(self._format_number)

    def sheets(self) -> Iterator[tuple[str, Iterator[list[str | None]]]]:
        """Yield each sheet's name and row iterator. Missing cells are None."""
        for sheet in self._index.iterfind("{*}sheets/{*}sheet"):
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            yield sheet.get("name"), self._rows(self._members[rel_id])

    def _rows(self, member: str) -> Iterator[list[str | None]]:
        """Yield non-empty rows, and an empty list for each blank or missing row between them."""
        row_number, last_non_empty = 0, None
        for declared_number, cells in self._stored_rows(member):
            row_number = int(declared_number or row_number + 1)
            if any(cells):
                if last_non_empty and row_number > last_non_empty + 1:
                    yield from ([] for _ in range(last_non_empty + 1, row_number))
                yield cells
                last_non_empty = row_number

    def _stored_rows(
        self, member: str
    ) -> Iterator[tuple[str | None, list[str | None]]]:
        """Yield each stored row's declared number and its cells."""
        rows_read = 0
        try:
            for rows in map(
                self._plain_rows, self._blocks(member, b"sheetData", b"row")
            ):
                yield from rows
                rows_read += len(rows)
        except _XmlParserRequired:
            for row in islice(
                self._elements(member, "sheetData", "row"), rows_read, None
            ):
                yield row.get("r"), self._cells(row)

    def _plain_rows(self, block: str) -> list[tuple[str, list[str | None]]]:
        rows, strings = [], self._strings
        for (
            column,
            style,
            kind,
            value,
            row_num,
            unmatched,
        ) in _FAST_PATH_CELL_OR_ROW.findall(block):
            if row_num:
                rows.append((row_num, cells := []))
                continue
            if unmatched or not rows:
                raise _XmlParserRequired
            if skipped := _COLUMN_POSITIONS[column] - len(cells):
                cells += [None] * skipped
            if kind == "s" and value:
                cells.append(strings[int(value)])
            else:
                cells.append(self._value(kind or "n", value, style or "0"))
        return rows

    def _read_strings(self, member: str | None) -> list[str]:
        strings: list[str] = []
        try:
            for block in self._blocks(member, b"sst", b"si") if member else ():
                texts = _FAST_PATH_STRING.findall(block)
                if block.count("<") != 4 * len(texts):
                    raise _XmlParserRequired
                if "&" in block or "\r" in block or "_x" in block:
                    items = fromstring(
                        f'<sst xmlns="{self._namespace[1:-1]}">{block}</sst>'
                    )
                    texts = map(self._text, items)
                strings += texts
        except _XmlParserRequired:
            return list(map(self._text, self._elements(member, "si")))
        return strings

    def _blocks(self, member: str, parent: bytes, child: bytes) -> Iterator[str]:
        """Yield the inner XML of ``parent`` in blocks split after a closing ``child`` tag."""
        with self._archive.open(member) as stream:
            first_chunk = stream.read(_BLOCK_BYTES)
            if not (prefix_match := re.match(_FAST_PATH_PREFIX % parent, first_chunk)):
                raise _XmlParserRequired
            remainder, chunk = b"", first_chunk[prefix_match.end() :]
            while chunk:
                block, closing_tag, remainder = (remainder + chunk).rpartition(
                    b"</%b>" % child
                )
                yield (block + closing_tag).decode()
                chunk = stream.read(max(_BLOCK_BYTES, len(remainder)))
        if not remainder.startswith(b"</%b>" % parent):
            raise _XmlParserRequired
        # Raises if the XML surrounding the element is malformed.
        fromstring(prefix_match[0] + remainder)

    def _elements(self, member: str, *path: str) -> Iterator[Element]:
        """Stream the elements at a root-relative path, without a Python call per descendant."""
        *parents, tag = (self._namespace + name for name in path)
        parent_path = "/".join(["*", *parents])
        builder = TreeBuilder()
        # Wrap the root in an extra element so the tree is accessible while it is being built.
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(member) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := document.find(parent_path)) is not None:
                    complete = parent[:-1]
                    del parent[:-1]
                    yield from [element for element in complete if element.tag == tag]
        parser.close()
        yield from document.iterfind(f"{parent_path}/{tag}")

    def _read_date_styles(self, member: str | None) -> set[str]:
        if member is None:
            return set()
        styles = fromstring(self._archive.read(member))
        date_formats = _BUILT_IN_DATE_FORMATS | {
            int(custom.get("numFmtId"))
            for custom in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[ymdhs]", _FORMAT_LITERALS.sub("", custom.get("formatCode")).lower()
            )
        }
        return {
            str(position)
            for position, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            if int(style.get("numFmtId", 0)) in date_formats
        }

    def _cells(self, row: Element) -> list[str | None]:
        cells: list[str | None] = []
        for cell in row.findall(self._cell_tag):
            if address := cell.get("r"):
                if skipped := _COLUMN_POSITIONS[address.rstrip(digits)] - len(cells):
                    cells += [None] * skipped
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                cells.append(
                    "".join(map(self._text, cell.findall(self._namespace + "is")))
                )
            else:
                cells.append(
                    self._value(
                        kind, cell.findtext(self._value_tag), cell.get("s", "0")
                    )
                )
        return cells

    def _value(self, kind: str, value: str | None, style: str) -> str | None:
        if not value or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(value)]
        if kind == "d":
            return value.replace("T", " ")[:19].removesuffix(" 00:00:00")
        return self._number(value, style) if kind == "n" else value

    def _format_number(self, value: str, style: str) -> str:
        number = float(value)
        if style in self._date_styles:
            return self._date(number) or value
        return value if value.isdigit() or not number.is_integer() else str(int(number))

    def _date(self, serial: float) -> str | None:
        """Format an Excel serial date as a date or timestamp, or return None if it is invalid."""
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        elif int(serial) == 60:
            # Excel counts the nonexistent 29 February 1900, which shifts later dates by one day.
            return None
        else:
            epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            timestamp = epoch + timedelta(seconds=round(serial * 86400))
        except OverflowError:
            return None
        return timestamp.isoformat(" ").removesuffix(" 00:00:00")

    def _text(self, item: Element) -> str:
        """Return the unescaped text of a string item, stored as plain text or rich text runs."""
        text = item.findtext(self._text_tag)
        if text is None:
            text = "".join(run.text or "" for run in item.iterfind("{*}r/{*}t"))
        if "_x" not in text:
            return text
        unescaped = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _resolve_member_path(rel: Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
