"""Zip unpacking and workbook decoding on archives built in the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from grantflow.dimensions import COUNTRY_SETS
from landed import data_dir

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _xlsx(rows: list[list[tuple[str, str | None, str | None]]], shared: list[str] | None = None) -> bytes:
    """A minimal workbook: each cell is (ref, type, value)."""
    sheet = [f'<worksheet xmlns="{_MAIN}"><sheetData>']
    for r, cells in enumerate(rows, start=1):
        sheet.append(f'<row r="{r}">')
        for ref, kind, value in cells:
            if kind == "inlineStr":
                sheet.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif kind is None:
                sheet.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                sheet.append(f'<c r="{ref}" t="{kind}"><v>{value}</v></c>')
        sheet.append("</row>")
    sheet.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                    'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                    'package/2006/relationships"><Relationship Id="rId7" Target="worksheets/data.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/worksheets/data.xml", "".join(sheet))
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{items}</sst>')
    return buf.getvalue()


def _zip(members: list[tuple[str, bytes | None]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if data is None:
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


ORG_BOOK = _xlsx([
    [("A1", "inlineStr", "projectID"), ("B1", "s", "0"), ("C1", "inlineStr", "organisationID"),
     ("D1", "inlineStr", "SME"), ("E1", "inlineStr", "ecContribution"), ("F1", "inlineStr", "order"),
     ("G1", "inlineStr", "unlisted")],
    [("A2", None, "101"), ("B2", "s", "1"), ("C2", None, "999.0"), ("D2", "b", "1"), ("E2", None, "12.5"),
     ("F2", None, "1"), ("G2", "inlineStr", "x")],
    [],
    [("A4", None, "102"), ("E4", "inlineStr", "12,5"), ("D4", "b", "0"), ("F4", "inlineStr", "n/a")],
], shared=["projectAcronym", "ALPHA"])


def test_landed_archives_decode(spark):
    from landed import data_dir
    from grantflow.plans import loads
    members = loads.unpack_archives_at(spark, data_dir("sf0.01"))
    errors = members.where("error IS NOT NULL").count()
    assert errors >= 1
    orgs = loads.load_archive_orgs_at(spark, data_dir("sf0.01"))
    assert orgs.count() > 0
    assert orgs.where("frameworkProgramme IS NULL").count() == 0
