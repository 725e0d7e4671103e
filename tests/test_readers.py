"""File readers by round trip over small files written here."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import types as T

from lapidary.sources import readers


def folder() -> str:
    return tempfile.mkdtemp(prefix="lapidary-read-")


def test_ragged_delimited(spark):
    path = os.path.join(folder(), "ledger.txt")
    with open(path, "w") as fh:
        fh.write("id|memo|cur|amt|amt\n1|plain|USD|5|6\n2|has|pipe|USD|7|8\n3|short|USD\n4|a|b|c|USD|9\n5|x|y|USD|1\n")
    out = readers.read_ragged_delimited(spark, path, "|", ["USD"])
    assert out.columns == ["id", "memo", "cur", "amt", "amt_1"]
    assert sorted(map(tuple, out.collect()))[:3] == [("1", "plain", "USD", "5", "6"), ("2", "has|pipe", "USD", "7", "8"), ("3", "short", "USD", None, None)]
    anchored = sorted(map(tuple, readers.read_ragged_delimited(spark, path, "|", ["USD"], anchor_column="cur").collect()))
    assert anchored == [("1", "plain", "USD", "5", "6"), ("2", "has|pipe", "USD", "7", "8"), ("3", "short", "USD", None, None),
                        ("4", "a|b|c", "USD", "9", None), ("5", "x|y", "USD", "1", None)]


def test_zipped_latin1_csv_drops_tax_id(spark):
    d = folder()
    # made up for the test: a landed archive with a tax-id column and accented names
    text = "Account #,Naïve Name,SSN\nA1,Zoë,900-00-0001\nA2,,900-00-0002\n".encode("latin-1")
    for i in range(2):
        with zipfile.ZipFile(os.path.join(d, f"f{i}.zip"), "w") as z:
            z.writestr("data.csv", text)
    out = readers.read_zipped_csv(spark, d, ["account_num", "naïve_name", "ssn"])
    rows = sorted(map(tuple, out.collect()))
    assert rows == [("A1", "Zoë", None), ("A1", "Zoë", None), ("A2", "", None), ("A2", "", None)]


def xlsx(rows):
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    shared = ["Name", "Amount"]
    sheet = ""
    for i, r in enumerate(rows):
        cells = ""
        for j, v in enumerate(r):
            ref = f"{chr(65 + j)}{i + 1}"
            if v in shared:
                cells += f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
            elif isinstance(v, str):
                cells += f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
            elif v is not None:
                cells += f'<c r="{ref}"><v>{v}</v></c>'
        sheet += f'<row r="{i + 1}">{cells}</row>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{m}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{m}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{m}"><sheetData>{sheet}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_with_declared_schema(spark):
    d = folder()
    with open(os.path.join(d, "a.xlsx"), "wb") as fh:
        fh.write(xlsx([["Name", "Amount"], ["ring", 12.5], ["watch", "n/a"], [None, 3]]))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType())])
    rows = sorted(map(tuple, readers.read_workbooks(spark, d, schema).collect()), key=str)
    assert rows == sorted([("ring", 12.5), ("watch", None), (None, 3.0)], key=str)


def test_xml_namespaces_and_attributes(spark):
    path = os.path.join(folder(), "docs.xml")
    with open(path, "w") as fh:
        fh.write('<Docs xmlns:x="urn:t"><Doc x:id="1"><x:Name>a</x:Name><x:Part x:n="1">p</x:Part></Doc><Doc x:id="2"><x:Name>b</x:Name></Doc></Docs>')
    out = readers.read_xml_documents(spark, path, "Doc")
    assert set(out.columns) >= {"id", "Name", "Part_n", "Part_value"}
    assert sorted((r.id, r.Name) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_external_csv_keeps_quoted_newlines(spark):
    path = os.path.join(folder(), "f.csv")
    with open(path, "w") as fh:
        fh.write('id,note\n1,"two\nlines"\n2,plain\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    assert sorted(map(tuple, readers.read_external(spark, path, "csv", schema).collect())) == [(1, "two\nlines"), (2, "plain")]
