"""Small workbooks built in memory for tests (made-up readings, not real measurements)."""

import datetime as dt
import io
import zipfile

HEADER = ["Date", "Time", "CO(GT)", "PT08.S1(CO)", "NMHC(GT)", "C6H6(GT)", "PT08.S2(NMHC)", "NOx(GT)",
          "PT08.S3(NOx)", "NO2(GT)", "PT08.S4(NO2)", "PT08.S5(O3)", "T", "RH", "AH", "", ""]
COLS = "ABCDEFGHIJKLMNOPQ"


def serial(day: dt.date) -> int:
    return (day - dt.date(1899, 12, 30)).days


def sheet_xml(rows: dict[int, dict[str, float | str]]) -> str:
    out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    header = "".join(f'<c r="{COLS[i]}1" t="s"><v>{i}</v></c>' for i in range(len(HEADER)))
    out.append(f'<row r="1">{header}</row>')
    for r, cells in sorted(rows.items()):
        body = "".join(
            f'<c r="{COLS[HEADER.index(name)]}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
            else f'<c r="{COLS[HEADER.index(name)]}{r}"><v>{v}</v></c>'
            for name, v in cells.items()
        )
        out.append(f'<row r="{r}">{body}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def xlsx_bytes(rows: dict[int, dict[str, float | str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="Readings" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        sst = "".join(f"<si><t>{h}</t></si>" for h in HEADER)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml(rows))
    return buf.getvalue()


def zipped(name: str, xlsx: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("README.txt", "readings")
        z.writestr(name, xlsx)
    return buf.getvalue()


def sample_rows() -> dict[int, dict[str, float | str]]:
    day = serial(dt.date(2004, 3, 10))
    return {
        2: {"Date": day, "Time": 0.75, "CO(GT)": 2.5, "C6H6(GT)": 12.0, "NOx(GT)": 160, "NO2(GT)": 110, "T": 13.5, "RH": 49.0, "AH": 0.75},
        3: {"Date": day, "Time": 0.7916666666667, "CO(GT)": -200, "NOx(GT)": 150, "T": -1.5},
        5: {"Date": day + 1, "Time": 0.0},
        6: {"Date": "junk", "Time": 0.5, "CO(GT)": 1.0},
        7: {"Date": day, "Time": 1.5, "CO(GT)": 1.0},
    }
