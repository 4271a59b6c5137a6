"""A slow, plainly written reading of table rows, used to check the library's fast reader.

It builds a whole element tree with the standard library's ``html.parser`` and then
searches it. The tree follows the lenient rules the crawled site needs: void elements such as ``<br>`` never
take children, a cell or row ends where the next one begins, an end tag closes the most recent open element of that name, a stray end tag
is ignored and character references are decoded. A cell's text is all descendant text,
untrimmed; its ``span_text`` is the text of the first ``<span>`` inside and its ``href`` the
``href`` of the first ``<a>`` inside, as written.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Element: [tag, attrs, children]; a child is an element or a text string.
TAG, ATTRS, CHILDREN = 0, 1, 2


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root: list = ["#document", {}, []]
        self.stack: list[list] = [self.root]

    def _end_earlier(self, tag):
        """A cell ends the one before it in its row, a row the one before it in its table."""
        if tag not in ("td", "th", "tr"):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i][TAG]
            if name == "tr" if tag == "tr" else name in ("td", "th"):
                del self.stack[i:]
                return
            if name in ("table", "tr"):
                return

    def handle_starttag(self, tag, attrs):
        self._end_earlier(tag)
        node = [tag, {k: ("" if v is None else v) for k, v in attrs}, []]
        self.stack[-1][CHILDREN].append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = [tag, {k: ("" if v is None else v) for k, v in attrs}, []]
        self.stack[-1][CHILDREN].append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][TAG] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1][CHILDREN].append(data)


def parse_tree(html: str) -> list:
    """The element tree of ``html``; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(node: list, tag: str):
    """Descendant elements named ``tag``, in document order."""
    stack = [iter(node[CHILDREN])]
    while stack:
        for child in stack[-1]:
            if not isinstance(child, str):
                if child[TAG] == tag:
                    yield child
                stack.append(iter(child[CHILDREN]))
                break
        else:
            stack.pop()


def first_element(node: list, tag: str, cls: str | None = None):
    """The first descendant ``tag`` (whose class attribute equals ``cls``, if given)."""
    for el in iter_elements(node, tag):
        if cls is None or el[ATTRS].get("class") == cls:
            return el
    return None


def text_of(node: list) -> str:
    """All descendant text of ``node`` joined, untrimmed."""
    parts: list[str] = []
    stack = [iter(node[CHILDREN])]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                parts.append(child)
            else:
                stack.append(iter(child[CHILDREN]))
                break
        else:
            stack.pop()
    return "".join(parts)


def cell_of(td: list) -> tuple[str, str | None, str | None]:
    """``(text, span_text, href)`` of one table cell."""
    span = first_element(td, "span")
    link = first_element(td, "a")
    return (
        text_of(td),
        None if span is None else text_of(span),
        None if link is None else link[ATTRS].get("href"),
    )


def table_rows(html: str, table_class: str | None = None):
    """Rows of cells of one page.

    Without ``table_class``: every ``<tr>`` of the page that has a ``<td>``. With it: the
    ``<tr>`` rows of the ``<tbody>`` of the first ``<table>`` whose class attribute equals
    ``table_class`` exactly. Returns ``(state, rows)`` where state is ``'ok'``, ``'no_table'``
    or ``'no_tbody'`` and rows is a list of cell lists; ``<th>`` cells are not cells.
    """
    root = parse_tree(html)
    scope = root
    if table_class is not None:
        table = first_element(root, "table", table_class)
        if table is None:
            return "no_table", []
        scope = first_element(table, "tbody")
        if scope is None:
            return "no_tbody", []
    rows = []
    for tr in iter_elements(scope, "tr"):
        tds = list(iter_elements(tr, "td"))
        if tds:
            rows.append([cell_of(td) for td in tds])
    return "ok", rows
