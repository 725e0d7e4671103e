"""Readers for landed files: JDBC extracts, XML, ragged ledgers, zipped CSV, workbooks, external files.

Each reader returns a DataFrame and runs in parallel over files or partitions.
Per-file Python (unzip, spreadsheet XML) runs inside ``mapInPandas`` tasks, one
file at a time, so no file passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.functions.cleanse import normalize_column_names
from lapidary.operators.nested import flatten_struct


# --- JDBC -------------------------------------------------------------------------


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    split_col: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
    decimal_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Full extract of a table or a ``(SELECT ...) alias`` query, read in parallel ranges.

    With ``split_col`` the bounds come from one small min/max query and the scan is
    split into ``num_partitions`` ranges. ``decimal_columns`` pins exact decimal
    types (``{"amount": "DECIMAL(38,9)"}``) so money never passes through floats.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in props.items():
        reader = reader.option(k, v)
    if decimal_columns:
        reader = reader.option("customSchema", ", ".join(f"{c} {t}" for c, t in decimal_columns.items()))
    if split_col:
        bounds = (
            spark.read.format("jdbc").option("url", url).options(**props)
            .option("query", f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table_or_query}")
            .load().first()
        )
        if bounds and bounds[0] is not None:
            reader = reader.option("partitionColumn", split_col).option("lowerBound", str(bounds[0])).option(
                "upperBound", str(bounds[1])).option("numPartitions", num_partitions)
    return reader.load()


# --- XML ----------------------------------------------------------------------------


def read_xml_documents(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None, sep: str = "_") -> DataFrame:
    """XML documents to rows: namespace prefixes and attribute marks dropped, nested names joined with ``sep``."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreNamespace", "true").option("attributePrefix", "").option(
        "valueTag", "value"
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    nested = T.StructType([f for f in df.schema.fields])
    wrapped = df.select(F.struct(*[F.col(f"`{f.name}`") for f in nested.fields]).alias("_doc"))
    return flatten_struct(wrapped, "_doc", [], sep)


# --- ragged delimited text ----------------------------------------------------------------


def suffix_repeats(names: Sequence[str]) -> list[str]:
    """Repeated header names get ``_1``, ``_2``... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    return out


def read_ragged_delimited(spark: SparkSession, path: str, sep: str, anchors: Sequence[str], anchor_column: str | None = None) -> DataFrame:
    """Delimited text whose free-text field may contain a stray delimiter.

    Every file starts with the header line (repeated names get suffixes). With
    ``anchor_column``, a row whose first anchor token sits later than that
    column's header position has the fields before the anchor merged back
    until the anchor is in place; without it, a row with one field too many gets
    the two fields before its first anchor merged. Short rows are padded with
    nulls. All splitting runs on Spark.
    """
    lines = spark.read.text(path)
    header_line = lines.first()[0]
    names = suffix_repeats([h.strip() for h in header_line.split(sep)])
    n = len(names)
    pattern = re.escape(sep)
    rows = lines.filter(F.col("value") != F.lit(header_line)).select(F.split("value", pattern, -1).alias("f"))
    anchor_pos = F.array_position(F.transform("f", lambda x: F.trim(x).isin(*anchors)), True)
    if anchor_column is not None:
        expected = names.index(anchor_column) + 1
        extra = anchor_pos - expected
        stray = (anchor_pos > expected) & (expected > 1)
        merged = F.concat(
            F.slice("f", 1, expected - 2) if expected > 2 else F.array().cast("array<string>"),
            F.array(F.array_join(F.slice("f", expected - 1, extra + 1), sep)),
            F.slice("f", anchor_pos, F.size("f")),
        )
    else:
        stray = (F.size("f") == n + 1) & (anchor_pos > 2)
        merged = F.concat(
            F.slice("f", 1, anchor_pos - 3),
            F.array(F.concat_ws(sep, F.element_at("f", (anchor_pos - 2).cast("int")), F.element_at("f", (anchor_pos - 1).cast("int")))),
            F.slice("f", anchor_pos, F.size("f")),
        )
    fixed = F.when(stray, merged).otherwise(F.col("f"))
    return rows.select(fixed.alias("f")).select(*[F.try_element_at("f", F.lit(i + 1)).alias(names[i]) for i in range(n)])


# --- zipped CSV -----------------------------------------------------------------------------


def _unzip_csv_batches(encoding: str, drop: Sequence[str], columns: Sequence[str], chunk_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if not member.lower().endswith(".csv"):
                            continue
                        with archive.open(member) as fh:
                            reader = pd.read_csv(fh, encoding=encoding, dtype=str, keep_default_na=False, chunksize=chunk_rows)
                            for chunk in reader:
                                chunk.columns = normalize_column_names(list(chunk.columns))
                                chunk = chunk.drop(columns=[c for c in drop if c in chunk.columns])
                                yield chunk.reindex(columns=list(columns)).astype(object).where(chunk.reindex(columns=list(columns)).notna(), None)
    return run


def read_zipped_csv(spark: SparkSession, path: str, columns: Sequence[str], encoding: str = "latin-1",
                    drop: Sequence[str] = ("ssn", "tax_id", "tin"), chunk_rows: int = 25_000) -> DataFrame:
    """Zipped CSV archives (any encoding) to one table of text columns.

    Headers are cleaned with :func:`normalize_column_names`; tax-identifier columns
    are dropped before any row leaves the task. Archives are read in parallel,
    one per task slot, each streamed in chunks of ``chunk_rows``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("content")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return files.mapInPandas(_unzip_csv_batches(encoding, drop, columns, chunk_rows), schema)


# --- spreadsheet workbooks --------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def workbook_rows(content: bytes, sheet: str | None) -> list[list[str | None]]:
    """Cell text of one sheet of an .xlsx workbook (shared and inline strings, numbers as text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        sheets = book.findall("m:sheets/m:sheet", _NS)
        chosen = next((s for s in sheets if sheet is None or s.get("name") == sheet), None)
        if chosen is None:
            return []
        target = targets[chosen.get(f"{{{_NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        data = ElementTree.fromstring(z.read(target))
        out = []
        for row in data.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    text = v.text if v is not None else None
                cells[_col_index(c.get("r"))] = text
            width = max(cells) + 1 if cells else 0
            out.append([cells.get(i) for i in range(width)])
        return out


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, sheet: str | None = None) -> DataFrame:
    """A folder of .xlsx workbooks, one sheet each, to one table with a declared schema.

    The first row of each sheet is the header; columns are matched by cleaned
    header name and cast to the schema with ``try_cast`` (bad values become null).
    """
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook_rows(content, sheet)
                if not rows:
                    continue
                header = normalize_column_names([h or "" for h in rows[0]])
                body = [r + [None] * (len(header) - len(r)) for r in rows[1:]]
                frame = pd.DataFrame(body, columns=header, dtype=object)
                yield frame.reindex(columns=names).astype(object).where(frame.reindex(columns=names).notna(), None)

    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")
    raw = files.mapInPandas(parse, text_schema)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


# --- external files -----------------------------------------------------------------------


def read_external(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Query landed files in place: CSV (header, quoted newlines), JSON, Parquet or Avro."""
    fmt = fmt.lower()
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("multiLine", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, max_bad: float | None = None) -> DataFrame:
    """Newline-delimited JSON with a declared schema and a bad-record budget.

    Malformed lines are kept with their text in ``_corrupt_record``; when
    ``max_bad`` is set and the bad share exceeds it the load fails.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    df = spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(path)
    if max_bad is not None:
        # the parsed columns must be read too: a query of the corrupt column alone is refused
        parsed = F.count(F.col(schema.fields[0].name))
        total, bad, _ = df.agg(F.count(F.lit(1)), F.count_if(F.col("_corrupt_record").isNotNull()), parsed).first()
        if total and bad / total > max_bad:
            raise RuntimeError(f"{bad} of {total} JSON lines are malformed (budget {max_bad:.0%})")
    return df
