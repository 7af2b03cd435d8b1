import os
import tempfile
import zipfile

from pickyard.sources.workbooks import read_order_csvs, read_order_workbooks, sheet_rows

# A made-up two-row order sheet for the test: shared strings, an inline
# string, a number and a blank cell.
WORKBOOK = """<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Customer Id</t></si><si><t>Sku</t></si><si><t>Qty</t></si><si><t>PK-01000-BLK</t></si></sst>"""
SHEET = """<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>12</v></c></row>
<row r="3"><c r="A3" t="inlineStr"><is><t>x9</t></is></c><c r="C3"><v>3</v></c></row>
</sheetData></worksheet>"""


def make_workbook(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET)


def test_sheet_rows_decode():
    folder = tempfile.mkdtemp(prefix="pickyard-wb-")
    path = os.path.join(folder, "orders.xlsx")
    make_workbook(path)
    rows = sheet_rows(open(path, "rb").read())
    assert rows == [(2, [("Customer Id", "7"), ("Sku", "PK-01000-BLK"), ("Qty", "12")]),
                    (3, [("Customer Id", "x9"), ("Sku", None), ("Qty", "3")])]


def test_read_workbooks_and_csvs(spark):
    folder = tempfile.mkdtemp(prefix="pickyard-wb-")
    make_workbook(os.path.join(folder, "orders.xlsx"))
    with open(os.path.join(folder, "more.csv"), "w") as f:
        f.write("Customer Id,Sku,Qty\n5,SL-1,4\n6,,2\n")
    wb = read_order_workbooks(spark, folder).collect()
    assert [(r.file_name, r.row_no, [(c.header, c.value) for c in r.cells]) for r in wb] == [
        ("orders.xlsx", 2, [("Customer Id", "7"), ("Sku", "PK-01000-BLK"), ("Qty", "12")]),
        ("orders.xlsx", 3, [("Customer Id", "x9"), ("Sku", None), ("Qty", "3")])]
    csv = sorted(read_order_csvs(spark, folder).collect(), key=lambda r: r.row_no)
    assert [(r.file_name, r.row_no, [(c.header, c.value) for c in r.cells]) for r in csv] == [
        ("more.csv", 2, [("Customer Id", "5"), ("Sku", "SL-1"), ("Qty", "4")]),
        ("more.csv", 3, [("Customer Id", "6"), ("Sku", None), ("Qty", "2")])]


def test_workbook_folder_becomes_order_documents(spark, root):
    import json

    import pandas as pd

    from pickyard.plans.document_jobs import import_workbook_folder
    data_dir = os.path.join(root, "sf0.001")
    maps = pd.read_parquet(os.path.join(data_dir, "sheet_mappings.parquet"))
    tmpl = maps[maps.template_id == maps.template_id.min()]
    header_of = {}
    for r in tmpl.sort_values("map_kind").itertuples():
        header_of[r.field] = r.header
    sku = pd.read_parquet(os.path.join(data_dir, "products.parquet")).sku.iloc[0]
    # A made-up one-line order on the template's headers.
    values = {"customer_id": "1", "facility_id": "2", "reference_num": "T-1", "sku": sku,
              "qty": "5", "carrier": "UPS"}
    fields = sorted(header_of)
    sst = "".join(f"<si><t>{s}</t></si>" for s in [header_of[f] for f in fields]) + "".join(
        f"<si><t>{values[f]}</t></si>" for f in fields if f in values)
    cells1 = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(fields)))
    k = len(fields)
    cells2 = ""
    for i, f in enumerate(fields):
        if f in values:
            cells2 += f'<c r="{chr(65 + i)}2" t="s"><v>{k}</v></c>'
            k += 1
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
             f'spreadsheetml/2006/main"><sheetData><row r="1">{cells1}</row>'
             f'<row r="2">{cells2}</row></sheetData></worksheet>')
    folder = tempfile.mkdtemp(prefix="pickyard-drop-")
    with zipfile.ZipFile(os.path.join(folder, "order.xlsx"), "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml",
                    '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/'
                    f'spreadsheetml/2006/main">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    docs = import_workbook_folder(spark, folder, data_dir).collect()
    assert len(docs) == 1
    d = docs[0]
    assert (d.customer_id, d.facility_id, d.reference_num, d.line_count, d.total_qty) == (
        1, 2, "T-1", 1, 5)
    body = json.loads(d.body)
    assert body["orderItems"] == [{"itemIdentifier": {"sku": sku}, "qty": 5}]
    assert body["routingInfo"]["carrier"] == "UPS"


def test_has_files(spark):
    from pickyard.sources.tables import has_files
    folder = tempfile.mkdtemp(prefix="pickyard-drop-")
    assert not has_files(spark, folder, "*.csv")
    open(os.path.join(folder, "a.csv"), "w").write("x\n1\n")
    assert has_files(spark, folder, "*.csv")
