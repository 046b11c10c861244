"""An independent reading of listing pages with Python's html.parser, for tests."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_WS = re.compile(r"[ \t\n\r\f\v]+")


def _text(parts):
    return _WS.sub(" ", "".join(parts)).strip(" ")


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # div depth inside d_list (0 = outside)
        self.items = []
        self.item = None
        self.cell = None        # (kind, parts) while inside a wanted span/anchor
        self.span = None
        self.anchors = []       # complete pager anchors (href)
        self.pager = False
        self.pager_a = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = (a.get("class") or "").split()
        if tag == "div":
            if self.depth:
                self.depth += 1
            elif a.get("id") == "d_list":
                self.depth = 1
            return
        if not self.depth:
            return
        if tag == "li":
            self.item = {"label": None, "title": None, "url": None, "time": None, "seen": set()}
            self.span = None
            return
        if tag == "span":
            if "pagebox_pre" in cls:
                self.pager = True
            if self.item is not None:
                for k in ("c_chl", "c_tit", "c_time"):
                    if k in cls:
                        self.span = k
                        if k == "c_time" and k not in self.item["seen"]:
                            self.cell = ("time", [])
            return
        if tag == "a":
            if self.pager:
                self.pager_a = a.get("href")
            if self.item is not None and self.span in ("c_chl", "c_tit") and self.span not in self.item["seen"]:
                self.cell = (self.span, [])
                if self.span == "c_tit":
                    self.item["_href"] = a.get("href")

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1
            return
        if not self.depth:
            return
        if tag == "a":
            if self.pager:
                self.anchors.append(self.pager_a)
                self.pager_a = None
            if self.cell and self.cell[0] in ("c_chl", "c_tit") and self.item is not None:
                kind, parts = self.cell
                if kind == "c_chl":
                    self.item["label"] = _text(parts)
                else:
                    self.item["title"] = _text(parts)
                    href = self.item.pop("_href", None)
                    self.item["url"] = href.strip() if href is not None else None
                self.item["seen"].add(kind)
                self.cell = None
        elif tag == "span":
            if self.cell and self.cell[0] == "time" and self.item is not None:
                self.item["time"] = _text(self.cell[1])
                self.item["seen"].add("c_time")
                self.cell = None
            self.span = None
            self.pager = False
        elif tag == "li" and self.item is not None:
            self.items.append(self.item)
            self.item = None
        elif tag == "ul":
            self.item = None

    def handle_data(self, data):
        if self.cell:
            self.cell[1].append(data)


def read_page(html):
    """(items, pager hrefs) as the oracle sees them."""
    if not html:
        return [], []
    p = _Page()
    p.feed(html)
    return p.items, p.anchors
