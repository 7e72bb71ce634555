"""Where jobs write, and the file formats they write.

Job outputs go under one root folder: the ``shoal.output.dir`` setting when
given, else a ``shoal`` folder in the session's ``spark.checkpoint.dir``, else
in the SQL warehouse folder. All three are shared storage on a cluster. A
"new version" is a fresh sub-folder, so a table being read is never
overwritten in place.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from xml.sax.saxutils import escape

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    conf = spark.conf
    explicit = conf.get("shoal.output.dir", None)
    if explicit:
        return explicit
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return os.path.join(ckpt, "shoal")
    return os.path.join(conf.get("spark.sql.warehouse.dir"), "shoal")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh folder for the next version of ``table``."""
    return os.path.join(output_root(spark), table, f"version={uuid.uuid4().hex}")


def table_location(spark: SparkSession, table: str) -> str:
    """The fixed folder of a table that is replaced as a whole on every run."""
    return os.path.join(output_root(spark), table)


def write_version(df: DataFrame, spark: SparkSession, table: str, partition_by: list[str] | None = None) -> str:
    path = new_version_path(spark, table)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the whole content of ``path`` (a rerun replaces, never appends)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that is read more than once.

    With a checkpoint folder configured the frame is written there once
    (``checkpoint``), so later reads neither recompute it nor depend on lost
    executors; without one it is returned as it is and recomputed per read.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    # Kept while the checkpoint is written, so the frame is computed once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def _col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)):
        if v != v:
            return ""
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'


def xlsx_bytes(header: list[str], rows, sheet: str = "Datos") -> bytes:
    """A minimal Office Open XML workbook with one sheet holding a header and rows."""
    out = [
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>',
    ]
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(_cell(f"{_col_name(c)}{r}", v) for c, v in enumerate(values))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": "".join(out),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def read_xlsx_rows(path: str) -> tuple[str, list[list[str]]]:
    """Sheet name and cell texts of a workbook written by :func:`xlsx_bytes` (for checks)."""
    import re

    with zipfile.ZipFile(_local(path)) as z:
        wb = z.read("xl/workbook.xml").decode()
        sheet = re.search(r'<sheet name="([^"]*)"', wb).group(1)
        xml = z.read("xl/worksheets/sheet1.xml").decode()
    rows = []
    for row in re.findall(r"<row [^>]*>(.*?)</row>", xml):
        rows.append([m[0] or m[1] for m in re.findall(r"<t[^>]*>(.*?)</t>|<v>(.*?)</v>", row)])
    return sheet, rows
