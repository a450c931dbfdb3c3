"""Per-page HTML helper used inside executor tasks.

Pages are tokenised with regular expressions and built into a light tree
that remembers the source offsets of every element, so that an element's
HTML is the exact slice of the page. The tree follows the forgiving rules
of an HTML parser where they matter for extraction: void elements, implied
end tags of ``p``/``li``/``dt``/``dd``/``option``/table cells, unmatched end
tags ignored, and ``script``/``style`` content kept as text, not markup.

Selectors cover the CSS forms the extractors need: tag, ``*``, ``#id``,
``.class``, ``[attr]``, ``[attr=v]``, ``[attr*=v]``, ``[attr^=v]``,
``[attr$=v]``, ``[attr~=v]``, ``:first-child``, ``:last-child``,
``:not(simple)`` and the descendant and child combinators.
"""

from __future__ import annotations

import html as _html
import re
from html.entities import html5 as _HTML5

# Elements that never have content or an end tag.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is text up to their own end tag.
RAW_TEXT = frozenset(("script", "style"))
ESCAPABLE_RAW_TEXT = frozenset(("title", "textarea"))
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt "
    "main menu nav ol p pre section table ul".split()
)
SCOPE_LIMIT = frozenset("applet button caption html marquee object table td template th".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Open elements that the end tag of an ordinary inline element can't close.
SPECIAL = CLOSES_P | SCOPE_LIMIT | TABLE_PARTS | frozenset("body head iframe noscript select summary".split())
_TABLE_LIMIT = frozenset(("html", "table", "template"))
_LIST_LIMIT = SCOPE_LIMIT | {"ul", "ol"}
# Start tags that may close open elements.
_IMPLIES_END = CLOSES_P | frozenset("li dt dd option td th tr a".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<![^>]*>?"
    r"|<\?[^>]*>?"
    r"|</([A-Za-z][^\s/>]*)[^>]*>"
    r"|<([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)|[^>])*+)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s"'>/=][^\s"'>/=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_ENTITY = re.compile(r"&(?:#[0-9]+;|#[xX][0-9a-fA-F]+;|([A-Za-z][A-Za-z0-9]*;))")
_RAW_END: dict[str, re.Pattern] = {
    t: re.compile(r"</%s[\s/>]" % t, re.I) for t in RAW_TEXT | ESCAPABLE_RAW_TEXT
}


def _end_limits(tag: str) -> frozenset:
    """Open elements beyond which an end tag finds nothing to close."""
    if tag in TABLE_PARTS:
        return _TABLE_LIMIT
    if tag == "li":
        return _LIST_LIMIT
    return SCOPE_LIMIT if tag in SPECIAL or tag in FORMATTING else SPECIAL


def _entity(m: re.Match) -> str:
    name = m.group(1)
    if name is None:
        return _html.unescape(m.group(0))
    return _HTML5.get(name, m.group(0))


def decode_entities(s: str | None) -> str | None:
    """Decode character references that end with ';'; other '&' stay as written."""
    if s is None or "&" not in s:
        return s
    return _ENTITY.sub(_entity, s)


def _attributes(text: str) -> dict[str, str]:
    """The attributes of a start tag; of repeated names the first counts."""
    attrs: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name not in attrs:
            v = m.group(2) or ""
            if v[:1] in ("'", '"'):
                v = v[1:-1]
            attrs[name] = decode_entities(v)
    return attrs


class Node:
    __slots__ = ("tag", "attr_text", "_attrs", "start", "end", "parent", "kids", "idx", "last")

    def __init__(self, tag, attr_text, start, parent, idx):
        self.tag = tag
        self.attr_text = attr_text
        self._attrs = None
        self.start = start
        self.end = -1
        self.parent = parent
        self.kids = []
        self.idx = idx
        self.last = idx + 1

    @property
    def attrs(self) -> dict[str, str]:
        """Read when first asked for: most elements of a page are never asked."""
        if self._attrs is None:
            self._attrs = _attributes(self.attr_text)
        return self._attrs

    def may_hold(self, value: str) -> bool:
        """Whether an attribute can have ``value`` in it, told from the tag as written."""
        return value in self.attr_text or "&" in self.attr_text

    def element_kids(self):
        return [k for k in self.kids if isinstance(k, Node)]

    def direct_texts(self):
        return [k for k in self.kids if isinstance(k, str)]


_COMMENT = object()  # splits adjacent text into separate text nodes


class Document:
    """A parsed page: ``elements`` in document order, ``root`` holding the top level."""

    __slots__ = ("source", "root", "elements")

    def __init__(self, source: str):
        self.source = source
        self.elements: list[Node] = []
        self.root = Node(None, "", 0, None, -1)
        self._parse(source)

    # -- tree building -------------------------------------------------
    def _text(self, parent: Node, text: str) -> None:
        if not text:
            return
        kids = parent.kids
        if kids and isinstance(kids[-1], str):
            kids[-1] += text
        else:
            kids.append(text)

    def _close_through(self, stack: list[Node], i: int, at: int, end_of_tag: int | None) -> None:
        """Pop stack[i:] ; the element at i ends at end_of_tag (or at), the others at ``at``."""
        n = len(self.elements)
        for j in range(len(stack) - 1, i - 1, -1):
            node = stack[j]
            node.end = end_of_tag if (j == i and end_of_tag is not None) else at
            node.last = n
        del stack[i:]

    def _close_formatting(self, stack: list[Node], i: int, at: int, end_of_tag: int | None) -> None:
        """Close the formatting element at i; a block opened inside it stays open and moves behind it."""
        j = next((j for j in range(i + 1, len(stack)) if stack[j].tag in SPECIAL), None)
        if j is None:
            return self._close_through(stack, i, at, end_of_tag)
        block = stack[j]
        stack[j - 1].kids.pop()
        block.parent = stack[i].parent
        block.parent.kids.append(block)
        for node in stack[i:j]:
            node.end, node.last = at, block.idx
        if end_of_tag is not None:
            stack[i].end = end_of_tag
        del stack[i:j]

    def _find_open(self, stack, names, limits=SCOPE_LIMIT):
        for i in range(len(stack) - 1, 0, -1):
            t = stack[i].tag
            if t in names:
                return i
            if t in limits:
                return -1
        return -1

    def _parse(self, src: str) -> None:
        stack = [self.root]
        elements = self.elements
        pos = 0
        n = len(src)
        search = _TOKEN.search
        entity_sub = _ENTITY.sub
        void, raw_end, implies = VOID, _RAW_END, _IMPLIES_END
        while pos < n:
            m = search(src, pos)
            s = m.start() if m is not None else n
            if s > pos:
                text = src[pos:s]
                if "&" in text:
                    text = entity_sub(_entity, text)
                kids = stack[-1].kids
                if kids and type(kids[-1]) is str:
                    kids[-1] += text
                else:
                    kids.append(text)
            if m is None:
                break
            pos = m.end()
            end_name, start_name, attr_text = m.groups()
            if start_name is not None:
                tag = start_name.lower()
                if tag in implies:
                    self._implied_end(stack, tag, s)
                parent = stack[-1]
                node = Node(tag, attr_text, s, parent, len(elements))
                elements.append(node)
                parent.kids.append(node)
                if tag in void:
                    node.end = pos
                    continue
                stack.append(node)
                if tag in raw_end:
                    em = raw_end[tag].search(src, pos)
                    stop = em.start() if em else n
                    body = src[pos:stop]
                    self._text(node, body if tag in RAW_TEXT else decode_entities(body))
                    pos = stop
            elif end_name is not None:
                tag = end_name.lower()
                i = self._find_open(stack, (tag,), _end_limits(tag))
                if i > 0:
                    close = self._close_formatting if tag in FORMATTING else self._close_through
                    close(stack, i, s, pos)
            else:
                stack[-1].kids.append(_COMMENT)
        self._close_through(stack, 1, n, None)
        self.root.end = n
        self.root.last = len(elements)

    def _implied_end(self, stack, tag, at):
        if tag in CLOSES_P:
            i = self._find_open(stack, ("p",))
            if i > 0:
                self._close_through(stack, i, at, None)
        if tag == "li":
            i = self._find_open(stack, ("li",), SCOPE_LIMIT | {"ul", "ol", "menu"})
        elif tag in ("dt", "dd"):
            i = self._find_open(stack, ("dt", "dd"), SCOPE_LIMIT | {"dl"})
        elif tag == "option":
            i = len(stack) - 1 if stack[-1].tag == "option" else -1
        elif tag in ("td", "th"):
            i = self._find_open(stack, ("td", "th"), {"tr", "table", "html"})
        elif tag == "tr":
            i = self._find_open(stack, ("tr", "td", "th"), {"table", "html"})
        elif tag == "a":
            i = self._find_open(stack, ("a",))
            if i > 0:
                self._close_formatting(stack, i, at, None)
            return
        else:
            return
        if i > 0:
            self._close_through(stack, i, at, None)

    # -- queries ---------------------------------------------------------
    def html(self, node: Node) -> str:
        return self.source[node.start:node.end]

    def select(self, selector: "Selector", scopes=None, first=False) -> list[Node]:
        scopes = [self.root] if scopes is None else scopes
        out: list[Node] = []
        els = self.elements
        last_fn = selector.steps[-1][1]
        for scope in scopes:
            lo = scope.idx if scope.idx >= 0 else 0
            for i in range(lo, scope.last):
                node = els[i]
                if last_fn(node) and selector.ancestors_match(node, scope):
                    out.append(node)
                    if first:
                        return out
        return out


def all_text(node: Node, skip=None, br: str | None = None) -> str:
    """Concatenated text of every descendant text node in order.

    ``skip`` is a predicate on elements whose subtree is left out; ``br``
    replaces each ``br`` element when given.
    """
    parts: list[str] = []
    todo = [iter(node.kids)]
    while todo:
        for k in todo[-1]:
            if isinstance(k, str):
                parts.append(k)
            elif isinstance(k, Node):
                if k.tag == "br" and br is not None:
                    parts.append(br)
                elif k.tag in ("script", "style") or (skip is not None and skip(k)):
                    continue
                else:
                    todo.append(iter(k.kids))
                    break
        else:
            todo.pop()
    return "".join(parts)


# -- selectors -------------------------------------------------------------
_SIMPLE = re.compile(
    r"""(?P<tag>\*|[A-Za-z][\w-]*)"""
    r"""|\#(?P<id>[\w-]+)"""
    r"""|\.(?P<cls>[\w-]+)"""
    r"""|\[\s*(?P<attr>[\w:-]+)\s*(?:(?P<op>[*^$~]?=)\s*(?P<val>"[^"]*"|'[^']*'|[^\]\s]+)\s*)?\]"""
    r"""|:(?P<pseudo>last-child|first-child)"""
    r"""|:not\((?P<neg>[^()]*)\)"""
)


def _attr_test(name, op, val):
    if op is None:
        return lambda n: name in n.attrs
    if val[:1] in ("'", '"'):
        val = val[1:-1]
    if op == "=":
        return lambda n: n.attrs.get(name) == val
    if val == "":
        return lambda n: False
    if op == "*=":
        return lambda n: val in n.attrs.get(name, "")
    if op == "^=":
        return lambda n: n.attrs.get(name, "").startswith(val)
    if op == "$=":
        return lambda n: n.attrs.get(name, "").endswith(val)
    return lambda n: val in n.attrs.get(name, "").split()


def _last_child(n: Node) -> bool:
    p = n.parent
    if p is None:
        return False
    for k in reversed(p.kids):
        if isinstance(k, Node):
            return k is n
    return False


def _first_child(n: Node) -> bool:
    p = n.parent
    if p is None:
        return False
    for k in p.kids:
        if isinstance(k, Node):
            return k is n
    return False


def _compound(text: str):
    tests = []
    pos = 0
    while pos < len(text):
        m = _SIMPLE.match(text, pos)
        if m is None or m.end() == pos:
            raise ValueError(f"unsupported selector part {text[pos:]!r}")
        pos = m.end()
        g = m.groupdict()
        if g["tag"] is not None:
            if m.start() != 0:
                raise ValueError(f"type selector must come first in {text!r}")
            if g["tag"] != "*":
                t = g["tag"].lower()
                tests.append(lambda n, t=t: n.tag == t)
        elif g["id"] is not None:
            v = g["id"]
            tests.append(lambda n, v=v: n.may_hold(v) and n.attrs.get("id") == v)
        elif g["cls"] is not None:
            v = g["cls"]
            tests.append(lambda n, v=v: n.may_hold(v) and v in n.attrs.get("class", "").split())
        elif g["attr"] is not None:
            tests.append(_attr_test(g["attr"].lower(), g["op"], g["val"]))
        elif g["pseudo"] is not None:
            tests.append(_last_child if g["pseudo"] == "last-child" else _first_child)
        else:
            inner = _compound(g["neg"].strip())
            tests.append(lambda n, f=inner: not f(n))
    if not tests:
        return lambda n: n.tag is not None
    if len(tests) == 1:
        t0 = tests[0]
        return lambda n: n.tag is not None and t0(n)
    if len(tests) == 2:
        first, second = tests
        return lambda n: n.tag is not None and first(n) and second(n)
    return lambda n: n.tag is not None and all(t(n) for t in tests)


class Selector:
    """A compiled selector: compounds joined by descendant (' ') or child ('>')."""

    __slots__ = ("text", "steps")

    def __init__(self, text: str):
        self.text = text
        steps = []
        comb = " "
        buf = ""
        depth = 0
        for ch in text.strip() + " ":
            if depth == 0 and ch in " \t\n>":
                if buf:
                    steps.append((comb, _compound(buf)))
                    buf = ""
                    comb = " "
                if ch == ">":
                    comb = ">"
                continue
            if depth == 0 and ch in ",+~":
                raise ValueError(f"unsupported combinator in selector {text!r}")
            if ch in "[(":
                depth += 1
            elif ch in "])":
                depth -= 1
            buf += ch
        if not steps or comb == ">":
            raise ValueError(f"incomplete selector {text!r}")
        self.steps = steps

    def ancestors_match(self, node: Node, scope: Node) -> bool:
        return self._match_from(node, len(self.steps) - 1, scope)

    def _match_from(self, node: Node, j: int, scope: Node) -> bool:
        # node already matches step j; check steps 0..j-1 against its ancestors
        if j == 0:
            return scope.tag is None or node.idx >= scope.idx
        comb = self.steps[j][0]
        fn = self.steps[j - 1][1]
        anc = node.parent
        while anc is not None and anc.tag is not None:
            if scope.tag is not None and anc.idx < scope.idx:
                return False
            if fn(anc) and self._match_from(anc, j - 1, scope):
                return True
            if comb == ">":
                return False
            anc = anc.parent
        return False


_SELECTORS: dict[str, Selector] = {}


def compile_selector(text: str) -> Selector:
    sel = _SELECTORS.get(text)
    if sel is None:
        sel = _SELECTORS[text] = Selector(text)
    return sel


# -- field specifications ----------------------------------------------------
VALUE_KINDS = ("text", "texts", "html", "attr", "attrs", "alltext")


class Field:
    """How to read one value from a page (or from a record element).

    kind: ``text`` first direct text node of the first match; ``texts`` every
    direct text node of every match; ``html`` source slice of the first match;
    ``attr`` attribute ``attr`` of the first match; ``attrs`` that attribute
    of every match having it; ``alltext`` all descendant text of the first
    match. ``within`` scopes the selector to the elements matching it (the
    scope element itself included).
    """

    __slots__ = ("selector", "kind", "attr", "within")

    def __init__(self, selector: str, kind: str = "text", attr: str | None = None,
                 within: str | None = None):
        if kind not in VALUE_KINDS:
            raise ValueError(f"unknown value kind {kind!r}")
        if kind in ("attr", "attrs") and not attr:
            raise ValueError("attribute fields need an attribute name")
        self.selector = compile_selector(selector)
        self.kind = kind
        self.attr = attr.lower() if attr else None
        self.within = compile_selector(within) if within else None

    @property
    def many(self) -> bool:
        return self.kind in ("texts", "attrs")

    def __reduce__(self):
        return (Field, (self.selector.text, self.kind, self.attr,
                        self.within.text if self.within else None))

    def evaluate(self, doc: Document, scope: Node | None = None):
        scopes = None if scope is None else [scope]
        if self.within is not None:
            scopes = doc.select(self.within, scopes)
            if not scopes:
                return [] if self.many else None
        kind = self.kind
        if kind == "texts":
            return [t for n in doc.select(self.selector, scopes) for t in n.direct_texts()]
        if kind == "attrs":
            return [n.attrs[self.attr] for n in doc.select(self.selector, scopes)
                    if self.attr in n.attrs]
        found = doc.select(self.selector, scopes, first=True)
        if not found:
            return None
        node = found[0]
        if kind == "text":
            for k in node.kids:
                if isinstance(k, str):
                    return k
            return None
        if kind == "html":
            return doc.html(node)
        if kind == "attr":
            return node.attrs.get(self.attr)
        return all_text(node)


class Records:
    """One record per element matching ``row``, with fields relative to it."""

    __slots__ = ("row", "fields")

    def __init__(self, row: str, fields: dict[str, Field]):
        self.row = compile_selector(row)
        self.fields = dict(fields)

    def __reduce__(self):
        return (Records, (self.row.text, self.fields))

    def evaluate(self, doc: Document):
        rows = doc.select(self.row)
        return [
            {"pos": i, **{k: f.evaluate(doc, node) for k, f in self.fields.items()}}
            for i, node in enumerate(rows)
        ]
