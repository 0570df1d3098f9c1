"""Reading posting fields out of one HTML page, for use inside a Spark task.

Spark has no HTML reader (``xpath`` needs well-formed XML), so pages are parsed with the
standard library's ``html.parser`` into a small element tree, and fields are located with the
subset of CSS selectors the field map uses: tag, ``.class``, ``#id``, ``[a='v']``,
``[a*='v']``, the descendant and ``>`` combinators, ``:first-child``, ``:nth-child(n)``,
``:first-of-type`` and ``:nth-of-type(n)``. Script, style and comment content holds no text;
void elements never take children; an unclosed ``li`` or ``p`` closes when a sibling opens.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
RAW_TEXT = {"script", "style", "template"}
# An open element of the key's tag closes when one of the listed tags starts.
IMPLIED_END = {
    "li": {"li"},
    "p": {"p", "div", "ul", "ol", "li", "table", "h1", "h2", "h3", "h4", "h5", "h6",
          "section", "article", "header", "footer", "pre", "blockquote", "form", "nav"},
    "option": {"option"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.stack = [self.root]
        self.skip = 0
        self.split = False  # whether the next text starts a node of its own

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        closes = [t for t, starters in IMPLIED_END.items() if tag in starters]
        if closes:
            for i in range(len(self.stack) - 1, 0, -1):
                open_tag = self.stack[i].tag
                if open_tag in closes:
                    del self.stack[i:]
                    break
                if open_tag in ("ul", "ol", "table", "div", "body"):
                    break
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag in RAW_TEXT:
            self.skip = 1
            self.stack.append(el)
        elif tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        if self.skip:
            return
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self.stack[-1].tag:
                self.skip = 0
                self.stack.pop()
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.skip:
            return
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.split:
            children[-1] += data
        else:
            children.append(data)
        self.split = False

    def handle_comment(self, data):
        self.split = True


def parse_html(text: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.root


# --- selectors ---------------------------------------------------------------------------

_TOKEN = re.compile(
    r"""\s*(>)\s*|(\s+)|([a-zA-Z][\w-]*)|\.([\w-]+)|\#([\w-]+)"""
    r"""|\[\s*([\w-]+)\s*(\*?=)\s*(?:'([^']*)'|"([^"]*)"|([^\]\s]*))\s*\]"""
    r"""|:(first-child|first-of-type|nth-child|nth-of-type)(?:\(\s*(\d+)\s*\))?"""
)


class Compound:
    __slots__ = ("tag", "classes", "ids", "attrs", "pseudo")

    def __init__(self):
        self.tag = None
        self.classes = []
        self.ids = []
        self.attrs = []
        self.pseudo = []


def parse_selector(selector: str):
    """[(combinator, Compound)], the first combinator being None."""
    steps = []
    current = Compound()
    combinator = None
    pos = 0
    text = selector.strip()
    empty = True
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {selector!r}")
        pos = m.end()
        child, space, tag, cls, ident, attr, op, v1, v2, v3, pseudo, num = m.groups()
        if child or space:
            if not empty:
                steps.append((combinator, current))
                current, empty = Compound(), True
            combinator = ">" if child else " "
            continue
        empty = False
        if tag:
            current.tag = tag.lower()
        elif cls:
            current.classes.append(cls)
        elif ident:
            current.ids.append(ident)
        elif attr:
            value = v1 if v1 is not None else (v2 if v2 is not None else v3)
            current.attrs.append((attr.lower(), op, value))
        elif pseudo:
            n = 1 if pseudo.startswith("first") else int(num or 0)
            current.pseudo.append(("type" if "type" in pseudo else "child", n))
    if not empty:
        steps.append((combinator, current))
    if not steps:
        raise ValueError(f"empty selector: {selector!r}")
    steps[0] = (None, steps[0][1])
    return steps


def _matches(el: Element, c: Compound) -> bool:
    if c.tag and el.tag != c.tag:
        return False
    if c.classes:
        have = el.classes()
        if any(k not in have for k in c.classes):
            return False
    if any(el.attrs.get("id") != i for i in c.ids):
        return False
    for name, op, value in c.attrs:
        got = el.attrs.get(name)
        if got is None:
            return False
        if op == "=" and got != value:
            return False
        if op == "*=" and (not value or value not in got):
            return False
    for kind, n in c.pseudo:
        siblings = el.parent.elements() if el.parent is not None else [el]
        if kind == "type":
            siblings = [s for s in siblings if s.tag == el.tag]
        if n < 1 or n > len(siblings) or siblings[n - 1] is not el:
            return False
    return True


def _match_steps(el: Element, steps, i: int) -> bool:
    combinator, compound = steps[i]
    if not _matches(el, compound):
        return False
    if i == 0:
        return True
    parent = el.parent
    if combinator == ">":
        return parent is not None and parent.tag != "#root" and _match_steps(parent, steps, i - 1)
    while parent is not None and parent.tag != "#root":
        if _match_steps(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def iter_elements(root: Element):
    stack = list(reversed(root.elements()))
    while stack:
        el = stack.pop()
        yield el
        stack.extend(reversed(el.elements()))


def select_first(root: Element, steps):
    last = len(steps) - 1
    for el in iter_elements(root):
        if _match_steps(el, steps, last):
            return el
    return None


def text_nodes(el: Element):
    """Text below an element in document order, however deep the elements nest."""
    todo = list(reversed(el.children))
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            yield child
        elif child.tag not in RAW_TEXT:
            todo.extend(reversed(child.children))


def element_text(el: Element, separator: str) -> str:
    """Text nodes stripped of surrounding white space, empty ones left out, joined."""
    parts = (t.strip() for t in text_nodes(el))
    return separator.join(p for p in parts if p)


# --- field extraction --------------------------------------------------------------------

# How each field is read from its element: inline text, multi-line text or an attribute.
TEXT = "text"
LINES = "lines"


def compile_fields(fields: dict):
    """{name: (steps, how)} from {name: (selector, how)}; ``how`` is TEXT, LINES or an
    attribute name."""
    return {name: (parse_selector(sel), how) for name, (sel, how) in fields.items()}


def extract_fields(html: str, compiled: dict) -> dict:
    """{field: value}: the first matching element's text or attribute; None when nothing
    matches or the attribute is absent; '' for a matched empty element."""
    root = parse_html(html)
    out = {}
    for name, (steps, how) in compiled.items():
        el = select_first(root, steps)
        if el is None:
            out[name] = None
        elif how == TEXT:
            out[name] = element_text(el, "")
        elif how == LINES:
            out[name] = element_text(el, "\n")
        else:
            out[name] = el.attrs.get(how)
    for el in iter_elements(root):
        el.parent = None  # without cycles the tree is freed at once
    return out
