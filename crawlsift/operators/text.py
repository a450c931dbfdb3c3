"""Plain text and numbers read from extracted markup and free-text fields."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.functions.html import Document, all_text, compile_selector
from crawlsift.operators.extract import slices, spread


class TextSpec:
    """Text of an HTML fragment column.

    ``select``: read only the first element matching it (all its text);
    ``skip``: leave out the subtrees of elements matching it; ``br``: text
    written for each ``br`` element. Script and style content is never text.
    """

    def __init__(self, column: str, select: str | None = None, skip: str | None = None,
                 br: str | None = None):
        self.column = column
        self.select = select
        self.skip = skip
        self.br = br
        if select:
            compile_selector(select)
        if skip:
            compile_selector(skip)

    def read(self, fragment: str | None) -> str | None:
        if fragment is None:
            return None
        doc = Document(fragment)
        skip = None
        if self.skip:
            sel = compile_selector(self.skip)
            last = sel.steps[-1][1]

            def skip(n):
                return last(n) and sel.ancestors_match(n, doc.root)
        if self.select:
            found = doc.select(compile_selector(self.select), first=True)
            if not found:
                return None
            return all_text(found[0], skip, self.br)
        return all_text(doc.root, skip, self.br)


def html_texts(df: DataFrame, specs: dict[str, TextSpec], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one text column per spec, one Python pass per row."""
    cols = list(dict.fromkeys(s.column for s in specs.values()))
    src = df.select(*keep, *[F.col(c).alias(f"__in{i}") for i, c in enumerate(cols)])
    out_schema = T.StructType([src.schema[k] for k in keep]
                              + [T.StructField(k, T.StringType()) for k in specs])
    index = {c: len(keep) + i for i, c in enumerate(cols)}
    items = list(specs.items())
    names = [f.name for f in out_schema.fields]
    n_keep = len(keep)

    def run(batches):
        for batch in slices(batches):
            inputs = {c: batch.column(i).to_pylist() for c, i in index.items()}
            arrays = [batch.column(i) for i in range(n_keep)]
            for _, spec in items:
                arrays.append(pa.array([spec.read(v) for v in inputs[spec.column]], type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return spread(src).mapInArrow(run, out_schema)


def collapse_space(c) -> Column:
    """Runs of white space (tabs, newlines, no-break spaces) as one space, trimmed; '' is null."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.trim(F.regexp_replace(col, r"(?U)\s+", " "))
    return F.when(s != "", s)


def strip_space(c) -> Column:
    """Surrounding white space removed (Unicode white space included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def first_number(c) -> Column:
    """The first number in a text, comma separators removed, as a double; null if none."""
    col = F.col(c) if isinstance(c, str) else c
    raw = F.regexp_extract(col, r"(\d[\d,]*(?:\.\d+)?)", 1)
    return F.when(raw != "", F.regexp_replace(raw, ",", "").cast("double"))


def release_year(c) -> Column:
    """The last maximal four-digit run of digits, when it lies in 1970-2100."""
    col = F.col(c) if isinstance(c, str) else c
    runs = F.filter(F.regexp_extract_all(col, F.lit(r"(\d+)"), 1), lambda r: F.length(r) == 4)
    year = F.try_element_at(runs, F.lit(-1)).cast("int")
    return F.when(year.between(1970, 2100), year)


def rating_numbers(c) -> tuple[Column, Column]:
    """(percent_positive, review_total) of a rating tooltip such as '56% of the 1,021 ...'."""
    col = F.col(c) if isinstance(c, str) else c
    pct = F.regexp_extract(col, r"^[^%]*?(\d*)%", 1)
    total = F.regexp_extract(col, r"^[^%]*%.*?of the (\d+(?:,\d+)*)", 1)
    return (F.when(pct != "", pct.cast("int")),
            F.when(total != "", F.regexp_replace(total, ",", "").cast("bigint")))


def price_cents(c) -> Column:
    """100 x the first '$' amount of a text; 0 when there is none but 'Free' appears."""
    col = F.col(c) if isinstance(c, str) else c
    amount = F.regexp_extract(col, r"\$(\d{1,3}(?:,\d{3})+|\d+)(\.\d{2})?", 0)
    dollars = F.regexp_replace(F.regexp_extract(col, r"\$(\d{1,3}(?:,\d{3})+|\d+)(\.\d{2})?", 1), ",", "")
    cents = F.regexp_extract(col, r"\$(\d{1,3}(?:,\d{3})+|\d+)(\.\d{2})?", 2)
    value = (dollars.cast("bigint") * 100
             + F.when(cents != "", F.substring(cents, 2, 2).cast("bigint")).otherwise(F.lit(0)))
    return (F.when(amount != "", value)
            .when(F.lower(col).contains("free"), F.lit(0).cast("bigint")))
