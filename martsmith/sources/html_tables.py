"""Tables extracted from fetched HTML pages.

Pages are parsed on the executors with the standard library's HTML parser, a batch of pages
at a time, so a page table of any size is handled by as many tasks as it has partitions. Script
text and comments hold no elements, entities are decoded and inline tags inside cells are
dropped. A page without the wanted table gives no rows, and a row whose cell count differs
from the header's is skipped, so one bad page cannot fail the job.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_ROWS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
])


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first ``<table>`` whose class list holds ``css_class``."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0          # table nesting depth inside the wanted table; 0 = outside
        self.done = False
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif self.css_class in (dict(attrs).get("class") or "").split():
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_row()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self.depth == 1 and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and self.depth:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None


def table_rows(html: str, css_class: str) -> list[list[str]]:
    """Raw cell texts, row by row, of the first table with the class; [] if there is none."""
    parser = _FirstTableParser(css_class)
    parser.feed(html or "")
    parser.close()
    parser._close_row()
    return parser.rows


def long_rows(page_id: int, html: str, css_class: str) -> Iterator[tuple]:
    """(page_id, row_no, column_name, value) for each cell below the header row."""
    rows = table_rows(html, css_class)
    if not rows:
        return
    header = [" ".join(cell.split()) for cell in rows[0]]
    for row_no, cells in enumerate(rows[1:], start=1):
        if len(cells) != len(header):
            continue
        for name, cell in zip(header, cells):
            yield page_id, row_no, name, cell.strip()


def extract_html_table(pages: DataFrame, css_class: str, html_col: str = "html",
                       id_col: str = "page_id") -> DataFrame:
    """One row per cell of the first table of class ``css_class`` on each page.

    ``row_no`` counts the rows after the header from 1; a skipped ragged row still uses up its
    number. ``column_name`` is the header cell above, with white space runs collapsed.
    """
    # The parser travels with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for pid, html in zip(batch[id_col], batch[html_col])
                   for r in long_rows(int(pid), html, css_class)]
            yield pd.DataFrame(out, columns=["page_id", "row_no", "column_name", "value"])

    return pages.select(id_col, html_col).mapInPandas(parse, TABLE_ROWS_SCHEMA)
