"""Reading table rows out of one stored web page.

This is the only per-row Python in the library: it turns one HTML string into rows of
cells. Spark runs it inside ``mapInArrow`` over batches of pages (see
:mod:`tatami.operators.html`); everything after it is Column expressions.

The page is read as one stream of tags and text, with the lenient nesting rules the crawled
site needs: void elements such as ``<br>`` never take children, a cell or row ends where the next one of its table begins, an end tag closes the most
recent open element of that name (and everything opened inside it), a stray end tag is
ignored, and character references are decoded. A cell is a ``<td>`` inside a ``<tr>``; its
text is all text inside it, untrimmed; its ``span_text`` is the text of the first ``<span>``
inside it and its ``href`` the ``href`` of the first ``<a>`` inside it, as written. These are
the answers an element tree built with the same rules gives, found without building one.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# HTML lets cells and rows go without an end tag: the next one ends them, unless it lies in a table of
# its own. For each start tag: which open elements it ends, and which ones hide those further out.
ENDED_BY_NEXT = {
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}


class _Done(Exception):
    """All rows asked for are read; the rest of the page does not matter."""


class _Cell:
    """A table cell while its page is read."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.span: list[str] | None = None
        self.href: str | None = None
        self.linked = False

    def value(self) -> tuple[str, str | None, str | None]:
        return "".join(self.text), None if self.span is None else "".join(self.span), self.href


class _RowReader(HTMLParser):
    """Collects rows as tags pass by; ``open`` has each open element with what it gathers."""

    def __init__(self, table_class: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.seeks = None if table_class is None else "table"
        self.scope: str | None = None
        self.open: list[tuple[str, object]] = []
        self.names: Counter[str] = Counter()  # of the open elements
        self.rows: list[list[_Cell]] = []
        # What the open elements gather: usually one row, one cell and the texts of it and its span.
        self.open_rows: list[list[_Cell]] = []
        self.open_cells: list[_Cell] = []
        self.texts: list[list[str]] = []

    def updatepos(self, i: int, j: int) -> int:
        """The place after a token; line numbers, which the parser would count here, are not needed."""
        return j

    def _begin(self, tag: str, attrs: list[tuple[str, str | None]]) -> object:
        if self.seeks:
            if self.seeks == tag and (tag == "tbody" or dict(attrs).get("class", None) == self.table_class):
                self.scope = tag
                self.seeks = "tbody" if tag == "table" else None
                return self
            return None
        if tag == "td" and self.open_rows:
            cell = _Cell()
            for row in self.open_rows:
                row.append(cell)
            return cell
        if tag == "tr":
            self.rows.append([])
            return self.rows[-1]
        if tag == "span" and (cells := [c for c in self.open_cells if c.span is None]):
            # Nested cells share the list, so its text is stored once.
            cells[0].span = []
            for cell in cells:
                cell.span = cells[0].span
            return (cells[0].span,)
        if tag == "a":
            for cell in self.open_cells:
                if not cell.linked:
                    cell.linked = True
                    cell.href = next(("" if v is None else v for k, v in reversed(attrs) if k == "href"), None)
        return None

    def _end(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        done = False
        for tag, gathers in self.open[place:]:
            self.names[tag] -= 1
            if gathers is self:
                done = True
            elif type(gathers) is list:
                self.open_rows.pop()
            elif gathers is not None:
                self.texts.pop()
                if type(gathers) is _Cell:
                    self.open_cells.pop()
        del self.open[place:]
        if done:
            raise _Done

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDED_BY_NEXT:
            ends, within = ENDED_BY_NEXT[tag]
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in ends:
                    self._end(place)
                    break
                if self.open[place][0] in within:
                    break
        gathers = self._begin(tag, attrs)
        if tag in VOID_ELEMENTS:
            return
        self.open.append((tag, gathers))
        self.names[tag] += 1
        if gathers is None or gathers is self:
            return
        if type(gathers) is list:
            self.open_rows.append(gathers)
        elif type(gathers) is _Cell:
            self.open_cells.append(gathers)
            self.texts.append(gathers.text)
        else:
            self.texts.append(gathers[0])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._begin(tag, attrs) is self:
            raise _Done

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            place = len(self.open) - 1
            while self.open[place][0] != tag:
                place -= 1
            self._end(place)

    def handle_data(self, data: str) -> None:
        for text in self.texts:
            text.append(data)


def table_rows(html: str, table_class: str | None = None):
    """Rows of cells of one page.

    Without ``table_class``: every ``<tr>`` of the page that has a ``<td>``. With it: the
    ``<tr>`` rows of the first ``<tbody>`` in the first ``<table>`` whose class attribute
    equals ``table_class`` exactly. Returns ``(state, rows)`` where state is ``'ok'``,
    ``'no_table'`` or ``'no_tbody'`` and rows is a list of ``(text, span_text, href)`` cell
    lists; ``<th>`` cells are not cells.
    """
    reader = _RowReader(table_class)
    try:
        reader.feed(html)
        reader.close()
    except _Done:
        pass
    if table_class is not None and reader.scope != "tbody":
        return ("no_table" if reader.scope is None else "no_tbody"), []
    return "ok", [[cell.value() for cell in row] for row in reader.rows if row]
