"""Field and record extraction from HTML columns.

Each page is parsed once, inside an Arrow-batched ``mapInArrow`` task, and
every requested field is read from that one parse. Pass-through columns go
back to the JVM as the Arrow arrays they arrived in, so only the HTML column
is turned into Python objects. Filter rows and prune columns before calling:
neither crosses the Python boundary, and only ``keep`` columns travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.functions.html import Document, Field, Records

# Rows read at a time inside a task, so that it holds the results of a few pages and not of a whole batch.
ROWS_AT_ONCE = 64
# Page text sent to a task's Python at a time, however large the table's files are.
BATCH_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow mapping for {dt}")


def _field_type(f: Field) -> T.DataType:
    return T.ArrayType(T.StringType(), False) if f.many else T.StringType()


def _records_type(r: Records) -> T.DataType:
    return T.ArrayType(
        T.StructType(
            [T.StructField("pos", T.IntegerType(), False)]
            + [T.StructField(k, _field_type(f)) for k, f in r.fields.items()]
        ),
        False,
    )


def spread(df: DataFrame) -> DataFrame:
    """Give a coarse scan enough partitions for the per-page Python pass.

    A scan that already has at least one partition per core is left alone,
    so large inputs are never reshuffled with their page bodies.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def extract(
    df: DataFrame,
    html_col: str,
    fields: dict[str, Field] | None = None,
    records: dict[str, Records] | None = None,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Parse ``html_col`` once per row and add one column per field or record list.

    Field columns are strings (arrays of strings for ``texts``/``attrs``); a
    record list is ``array<struct<pos int, ...fields>>`` in document order.
    A null page gives null fields and empty lists. The session's Arrow batches are
    held to ``BATCH_BYTES`` from then on.
    """
    fields = dict(fields or {})
    records = dict(records or {})
    keep = list(keep)
    clash = set(fields) & set(records) | (set(fields) | set(records)) & set(keep)
    if clash:
        raise ValueError(f"output names used twice: {sorted(clash)}")
    src = df.select(*keep, F.col(html_col).alias("__page"))
    out_fields = [src.schema[k] for k in keep]
    out_fields += [T.StructField(k, _field_type(f)) for k, f in fields.items()]
    out_fields += [T.StructField(k, _records_type(r), False) for k, r in records.items()]
    out_schema = T.StructType(out_fields)
    new_types = [_arrow_type(f.dataType) for f in out_schema.fields[len(keep):]]
    names = [f.name for f in out_schema.fields]
    field_items = list(fields.items())
    record_items = list(records.items())
    n_keep = len(keep)

    def parse_batches(batches):
        for batch in slices(batches):
            pages = batch.column(n_keep).to_pylist()
            cols: list[list] = [[] for _ in range(len(field_items) + len(record_items))]
            for page in pages:
                if page is None:
                    for i, (_, f) in enumerate(field_items):
                        cols[i].append([] if f.many else None)
                    for j in range(len(record_items)):
                        cols[len(field_items) + j].append([])
                    continue
                doc = Document(page)
                for i, (_, f) in enumerate(field_items):
                    cols[i].append(f.evaluate(doc))
                for j, (_, r) in enumerate(record_items):
                    cols[len(field_items) + j].append(r.evaluate(doc))
            arrays = [batch.column(i) for i in range(n_keep)]
            arrays += [pa.array(c, type=t) for c, t in zip(cols, new_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    src.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spread(src).mapInArrow(parse_batches, out_schema)


def extract_fields(pages: DataFrame, html_col: str, fields: dict[str, Field],
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per page: ``keep`` columns plus one column per field."""
    return extract(pages, html_col, fields=fields, keep=keep)


def extract_records(pages: DataFrame, html_col: str, row_selector: str,
                    fields: dict[str, Field], keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per element matching ``row_selector``: ``keep``, ``pos`` and the fields.

    ``pos`` is the 0-based position of the element among the page's matches.
    Pages without a match give no rows.
    """
    parsed = extract(pages, html_col, records={"__rows": Records(row_selector, fields)}, keep=keep)
    return parsed.select(*keep, F.inline("__rows"))
