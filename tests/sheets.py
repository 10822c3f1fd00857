"""Helpers to inspect XLSX workbooks and mimic third-party ones without using the code under test."""

import zipfile
from pathlib import Path
from xml.etree import ElementTree

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


class Workbook:
    """A parsed XLSX package. Every part must be well-formed XML."""

    def __init__(self, path: Path):
        with zipfile.ZipFile(path) as package:
            self.parts = {
                n: ElementTree.fromstring(package.read(n)) for n in package.namelist()
            }
        self.sheet = self.parts["xl/worksheets/sheet1.xml"]
        self.rows = self.sheet.findall(".//{*}row")
        self.texts = [["".join(cell.itertext()) for cell in row] for row in self.rows]
        self.sheet_names = [
            s.get("name") for s in self.parts["xl/workbook.xml"].find("{*}sheets")
        ]

    def look(self, cell: ElementTree.Element) -> dict:
        """Return a cell's font, fill and border styles."""
        styles = self.parts["xl/styles.xml"]
        style = styles.find("{*}cellXfs")[int(cell.get("s"))]
        font, fill, border = (
            styles.find(f"{{*}}{name}s")[int(style.get(f"{name}Id"))]
            for name in ("font", "fill", "border")
        )
        return {
            "bold": font.find("{*}b") is not None,
            "font": font.find("{*}color").get("rgb"),
            "fill": [color.get("rgb") for color in fill.findall(".//{*}fgColor")],
            "borders": [(side.get("style"), side[0].get("rgb")) for side in border],
        }


def write_external_workbook(
    path: Path, sheet_name: str, shared_strings: list[str], rows_xml: str
) -> None:
    """Write a workbook that uses shared strings and has the target sheet in second position."""
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>
            <sheet name="cover" r:id="a"/><sheet name="{sheet_name}" r:id="b"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/data.xml"/>
            <Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}"><si>{"</si><si>".join(shared_strings)}</si></sst>',
        "xl/worksheets/data.xml": f"""<worksheet xmlns="{SPREADSHEET_NS}">
            <sheetData>{rows_xml}</sheetData></worksheet>""",
    }
    with zipfile.ZipFile(path, "w") as package:
        for name, content in parts.items():
            package.writestr(name, content)
