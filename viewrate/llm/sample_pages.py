"""Labelled pages to train the block labeller on, put together from common page parts.

All text is made up: article words are random syllables, so the labeller learns structure and the
few words that belong to page furniture, not a language or a topic.
"""

from __future__ import annotations

import random
from itertools import accumulate

from viewrate.llm.markup import Block, leaf_blocks

#: Names that sites give to parts of a page, and words found in them.
FURNITURE = {
    "nav": ("nav navbar menu breadcrumb topnav navigation toc pagination", "home about contact news sports archive login search next previous page"),
    "header": ("header masthead banner logo topbar branding", "welcome sign in subscribe menu site daily"),
    "footer": ("footer bottom copyright legal colophon", "copyright © all rights reserved privacy terms imprint contact ·"),
    "aside": ("sidebar aside widget related recommended popular trending rail", "related stories most read popular more from tags recent posts"),
    "ad": ("ad ads advert advertisement sponsor sponsored promo banner", "advertisement buy now offer sale sponsored free shipping deal"),
    "notice": ("cookie notice consent gdpr alert modal popup overlay", "we use cookies accept by continuing you agree notice settings"),
    "form": ("form newsletter signup subscribe search login", "email name submit subscribe your address send password"),
    "comments": ("comments comment discussion replies respond disqus reader", "reply says comment posted by ago thanks great post i agree report like"),
    "share": ("share social follow buttons tools meta", "share tweet print email facebook follow us"),
}
ARTICLE = "article main content post entry story body text page blog news".split()
TAGS = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"], "form": ["form"], "comments": ["section", "div", "ol"]}
MARK = "\x02"


class Draw(random.Random):
    """Random choices with a made-up vocabulary that each page draws anew; a few words make up most text."""

    def new_page(self) -> None:
        self.vocabulary = ["".join(self.choices("aeioubcdfgklmnprstvzéäöñ", k=self.randint(1, 10))) for _ in range(120)]
        self.ending = self.choices(["", "", "", " ###", "!!", "%%%"], k=1)[0]
        self.weights = list(accumulate(1 / (k + 1) for k in range(120)))


def _words(draw: Draw, least: int, most: int) -> str:
    text = f"{draw.ending} ".join(draw.choices(draw.vocabulary, cum_weights=draw.weights, k=draw.randint(least, most)))
    return text.capitalize() + draw.choice([".", ".", ".", "", "!", "?"])


def _part(kind: str, draw: Draw) -> str:
    names, words = FURNITURE[kind]
    tag, name = draw.choice(TAGS.get(kind, ["div"])), draw.choice(names.split())
    named = f' {draw.choice(["class", "class", "id"])}="{name}{draw.choice(["", "-box", " wide", "_1"])}"'
    if tag == kind and draw.random() < 0.6:
        named = ""

    def text(least: int, most: int) -> str:
        own = draw.sample(words.split(), draw.randint(0, 4))
        return " ".join([*own, _words(draw, least, most)])

    if kind in ("nav", "share"):
        inner = "".join(f'<li><a href="/">{text(0, 2)}</a></li>' for _ in range(draw.randint(2, 8)))
        inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
    elif kind == "form":
        inner = f"<p>{text(1, 8)}</p><label>{text(1, 2)}</label><input><button>{text(1, 2)}</button>"
    elif kind == "comments":
        inner = f"<h3>{text(1, 2)}</h3>" + "".join(f"<{t}>{text(1, 3)}<p>{text(4, 60)}</p></{t}>" for t in [draw.choice(["div", "li", "article"])] * draw.randint(1, 5))
    elif kind == "aside":
        inner = f"<h3>{text(1, 3)}</h3>" + "".join(draw.choice(['<p><a href="/">{}</a></p>', "<p>{}</p>", "<li>{}</li>"]).format(text(2, 20)) for _ in range(draw.randint(1, 5)))
    else:
        inner = draw.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(text(2, 25))
    return f"<{tag}{named}>{inner}</{tag}>"


def labelled_page(draw: Draw) -> tuple[list[Block], list[bool]]:
    """The blocks of one page, and which belong to its article."""
    draw.new_page()
    longest = draw.choice([3, 12, 90, 90])
    body = [f"<h1>{MARK}{_words(draw, 1, 12)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 12)):
        tag = draw.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [14, 2, 2, 1, 1, 1, 1])[0]
        body.append(f"<{tag}>{draw.choice(['', '', '<b>', '<a href=x>link</a> '])}{MARK}{_words(draw, 1, longest)}" + draw.choice([f"</{tag}>", f"</{tag}>", "<br>"]))
        if draw.random() < 0.08:
            body.append(_part(draw.choice(["ad", "share", "aside", "form", "notice"]), draw))
    inside = _part("comments", draw) if draw.random() < 0.15 else ""
    tag = draw.choice(["article", "article", "main", "div", "div", "section"])
    named = f' class="{draw.choice(ARTICLE)}{draw.choice(["", "-body", " main"])}"' if tag in ("div", "section") or draw.random() < 0.3 else ""
    article = f"<{tag}{named}>{''.join(body)}{inside}</{tag}>"
    if draw.random() < 0.3:
        article = f'<div class="{draw.choice(["wrapper", "container", "row", "page", "layout"])}">{article}</div>'
    above = [_part(k, draw) for k in ("header", "nav", "notice", "ad", "form", "aside") if draw.random() < 0.5]
    below = [_part(k, draw) for k in ("comments", "aside", "share", "ad", "form", "notice", "footer") if draw.random() < 0.45]
    draw.shuffle(above)
    blocks = leaf_blocks(f"<html><head><title>x</title></head><body>{''.join(above)}{article}{''.join(below)}</body></html>")
    return [b._replace(text=b.text.replace(MARK, "")) for b in blocks], [MARK in b.text for b in blocks]
