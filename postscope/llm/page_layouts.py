"""Made-up web pages with known main text, in many layouts, for training the main-text classifier.

The pages take their words from real ones. Elements of the main text carry the attribute ``data-main``,
which the classifier never sees.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

MAIN = "data-main"
_WRAPPERS = ["wrapper", "page", "container", "site", "row", "col-8", "layout", ""]
_MAIN_NAMES = ["content", "post", "entry-content", "article-body", "story", "post-body", "main", "text", "article", ""]
_OTHERS = {
    "header": ["header", "site-header", "masthead", "topbar", "branding", "logo"],
    "nav": ["nav", "menu", "navbar", "navigation", "breadcrumbs", "main-menu", "tabs", "pagination"],
    "ad": ["ad", "ads", "advert", "advertisement", "promo", "sponsored", "banner", "ad-slot"],
    "notice": ["cookie-notice", "consent", "notice", "alert", "gdpr", "cookie-banner", "popup", "modal"],
    "aside": ["sidebar", "widget", "related", "recommended", "trending", "teaser", "share", "social", "newsletter"],
    "comments": ["comments", "comment-list", "responses", "discussion", "replies", "disqus"],
    "form": ["search", "newsletter-form", "login", "subscribe", "contact-form", "signup"],
    "footer": ["footer", "site-footer", "copyright", "site-info", "legal", "colophon", "bottom"],
}
_OWN_TAGS = {"header": "header", "nav": "nav", "aside": "aside", "form": "form", "footer": "footer"}


def training_page(words: Sequence[str], seed: int) -> str:
    """One page, the same for the same words and seed."""
    rng = random.Random(seed)
    pick = rng.choice

    def text(low: int, high: int) -> str:
        return " ".join(pick(words) for _ in range(rng.randint(low, high)))

    def named(names: Sequence[str]) -> str:
        name = pick(names)
        return f' {pick(["class", "class", "id"])}="{name}"' if name else ""

    def links(low: int, high: int) -> str:
        items = [f'<li><a href="/{pick(words)}">{text(1, 4)}</a></li>' for _ in range(rng.randint(low, high))]
        return f"<ul>{''.join(items)}</ul>"

    def paragraphs(low: int, high: int, mark: str = "") -> str:
        end = pick(["</p>", "</p>", ""])
        return "".join(f"<p{mark}>{pick(['', '', '<b>'])}{text(1, pick([12, 60, 150]))}{end}" for _ in range(rng.randint(low, high)))

    def other(kind: str) -> str:
        inner = {
            "header": lambda: pick([f"<h1>{text(1, 4)}</h1>", f"<a href='/'>{text(1, 3)}</a>", f"<p>{text(2, 9)}</p>"]),
            "nav": lambda: links(2, 12),
            "ad": lambda: pick([text(3, 40), f"<p>{text(3, 40)}</p>", f"<a href='/x'>{text(3, 20)}</a>"]),
            "notice": lambda: f"<p>{text(5, 60)}</p><button>{text(1, 2)}</button>",
            "aside": lambda: pick([f"<h3>{text(1, 4)}</h3>{links(2, 8)}", paragraphs(1, 3)]),
            "comments": lambda: f"<h3>{text(1, 3)}</h3>" + "".join(f'<div class="comment"><p>{text(3, 70)}</p></div>' for _ in range(rng.randint(1, 8))),
            "form": lambda: f"<label>{text(1, 4)}</label><input name=q><button>{text(1, 2)}</button>",
            "footer": lambda: pick([f"&copy; {text(2, 15)}", f"<p>{text(3, 25)}</p>{links(1, 6)}"]),
        }[kind]()
        if kind in _OWN_TAGS and rng.random() < 0.6:
            return f"<{_OWN_TAGS[kind]}{named([*_OTHERS[kind], '', ''])}>{inner}</{_OWN_TAGS[kind]}>"
        return f"<{(tag := pick(['div', 'div', 'section']))}{named(_OTHERS[kind])}>{inner}</{tag}>"

    mark = f" {MAIN}"
    body = [f"<h1{mark}>{text(2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(pick([1, 1, 2, 4, 8])):
        body.append(paragraphs(1, 4, mark))
        if rng.random() < 0.3:
            tag, inner = pick([("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("table", "td"), ("div", "p")])
            body.append(f"<{tag}{mark}>" + "".join(f"<{inner}{mark}>{text(1, 25)}</{inner}>" for _ in range(rng.randint(1, 5))) + f"</{tag}>")
        if rng.random() < 0.25:
            body.append(f"<h2{mark}>{text(1, 8)}</h2>")
        if rng.random() < 0.2:
            body.append(other(pick(["ad", "aside", "form", "nav"])))
    if rng.random() < 0.15:
        body.append(other("comments"))
    if rng.random() < 0.5:
        tag = pick(["article", "article", "main"])
        main = f"<{tag}{mark}{named([*_MAIN_NAMES, '', '', ''])}>{''.join(body)}</{tag}>"
    else:
        main = f"<div{mark}{named(_MAIN_NAMES[:-1])}>{''.join(body)}</div>"
    before = [other(k) for k in ("notice", "header", "form", "nav", "ad") if rng.random() < 0.5]
    after = [other(k) for k in ("ad", "aside", "comments", "form", "notice") if rng.random() < 0.4]
    middle = "".join([*before, main, *after])
    if rng.random() < 0.5:
        middle = f"<div{mark}{named(_WRAPPERS)}>{middle}</div>"
    return f"<html><head><title>{text(2, 8)}</title></head><body{mark}>{middle}{other('footer') if rng.random() < 0.9 else ''}</body></html>"
