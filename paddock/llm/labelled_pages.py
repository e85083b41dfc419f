"""Labelled web pages to train the text extractor on.

The pages are put together at random, the same each time, from the elements below, with invented text. The
attribute ``data-main`` says whether an element belongs to the main text; what
is inside an element belongs with it, unless it says otherwise.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Elements that hold the article on common sites; nothing where it stands in the body.
MAIN = [
    "article", "article", "article", "main", 'div class="content"', 'div class="post"', 'div id="article-body"', 'div class="entry-content"',
    'section class="story"', 'div role="main"', 'div class="text"', "div", "div", "div", "section", "section", "", "", "",
]
#: Elements around or inside the article that are not part of it.
OTHER = [
    *("nav", "header", "footer", "aside", "form", 'div role="navigation"', 'div role="banner"', 'section id="comments"', 'ol class="comment-list"', 'section class="comments"', 'ul class="comments"', 'div class="comment-thread"'),
    *(
        f'div class="{name}"'
        for name in (
            "ad ads advert advertisement alert author-bio banner breadcrumbs comment comments consent cookie copyright disclaimer footer gdpr header "
            "legal links login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo recommended related "
            "reply respond search share sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget"
        ).split()
    ),
]
_SHORT, _LINE = "Read more", "Our readers walked along the river and counted the boats that passed."
_LONG = " ".join([_LINE, "Most of them were old, and a few carried timber to the mill.", "By noon the rain had stopped, so they went on to the bridge."])
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("home", "news", "about"))
#: What stands in an element beside the article.
_FILLINGS = [
    f"<h2>{_SHORT}</h2><p>{_LINE}</p><p>{_LONG}</p><p>{_LINE}</p>", f"<div><h3>{_SHORT}</h3><p>{_LINE}</p><p>{_LONG}</p></div>", f"<h1>{_SHORT}</h1><p>{_LINE}</p>",
    f"<h3>{_SHORT}</h3><ul>{_LINKS}</ul>", f"<ul>{_LINKS}</ul>", f"<ul><li><b>Ann</b><p>{_LINE}</p></li><li><b>Ben</b><p>{_SHORT}</p></li></ul>", f"<p>{_LINE}</p>", f"<p>{_LONG}</p><p>{_SHORT}</p>", _LINE, f'<a href="/more">{_SHORT}</a>', f"<span>{_SHORT}</span>",
    f'<h2><a href="/">{_SHORT}</a></h2>',
]
#: Lists of links in elements that no name tells apart.
_PLAIN = [f"<ul>{_LINKS}</ul>", f'<a href="/more">{_SHORT}</a> <a href="/">home</a>', f"<h3>{_SHORT}</h3><ul>{_LINKS}</ul>"]
_COMMENTS = f"<h2>{_SHORT}</h2><article class='comment'><p>{_LINE}</p></article><article class='comment'><p>{_LONG}</p></article>"
#: What most sites have above and below every page.
_ABOVE = [("nav", f"<ul>{_LINKS}</ul>"), ("header", f"<h1>{_SHORT}</h1><p>{_LINE}</p>"), ("header", f'<h1><a href="/">{_SHORT}</a></h1>'), ("header", f"<nav><ul>{_LINKS}</ul></nav>")]
_BELOW = [("footer", f"&copy; Boats. {_SHORT}"), ("footer", f"<p>&copy; Boats</p><p>{_LINE}</p>"), ("footer", f"&copy; Boats. {_LONG}"), ("footer", f"<ul>{_LINKS}</ul><p>{_LINE}</p>")]
_FILED = f"Boats, <a href='/x'>{_SHORT}</a>"
_ARTICLES = [
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><p>{_LINE}</p><p>So.</p>",
    f"<h1>{_LINE}</h1><p><b>{_LINE}</b></p><h2>{_SHORT}</h2><p>{_LONG} <a href='/x'>{_SHORT}</a></p><ul><li>{_LINE}</li><li>Boats</li></ul>",
    f"<p>{_LONG}</p>", f"<p>{_LINE}</p>", f"<h1>{_SHORT}</h1><p>{_LINE}</p>", f"<h1>{_LINE}</h1><p>{_LONG}</p>", f"<h1>{_SHORT}</h1>" + f"<p>{_LINE}</p><p>So.</p>" * 4, f"<h1>Boats</h1><p>{_LINE}</p><p>{_LINE}</p>",
    f"<p>{_SHORT}</p><blockquote>{_LINE}</blockquote><table><tr><td>12</td><td>{_SHORT}</td></tr></table><pre>{_LINE}</pre><div><p>{_LONG}</p></div>",
    f"<header><h1>{_SHORT}</h1></header><p>{_LINE}</p><p>{_LONG}</p>", f"<h1>{_SHORT}</h1>{_LONG}<br>{_LINE}",
    f"<h1>{_LINE}</h1><section><p>{_LINE}</p></section><section><h2>{_SHORT}</h2><p>{_LONG}</p><p><a href='/x'>{_SHORT}</a></p></section>",
    f"<h1>{_LINE}</h1><div><p>{_LONG}</p><p>{_LINE}</p></div><figure><img src='x'><figcaption>{_SHORT}</figcaption></figure><p>So.</p>",
    f"<h1>{_SHORT}</h1><p>{_LINE}</p><table><tr><th>Boats</th><td>12</td></tr></table><dl><dt>Mill</dt><dd>{_SHORT}</dd></dl><ol><li>So.</li></ol>",
]


def _element(opening: str, inside: str, main: bool) -> str:
    return f'<{opening} data-main="{int(main)}">{inside}</{opening.split()[0]}>'


def labelled_pages(per_container: int = 50, seed: int = 1) -> Iterator[str]:
    """Pages for every article container, with other elements before, after and inside the article.

    An article without a container stands in the body itself.
    """
    pick = random.Random(seed)

    def others(most: int) -> str:
        named = [_element(pick.choice(OTHER), pick.choice(_FILLINGS), False) for _ in range(pick.randint(0, most))]
        return "".join(named) + (_element(pick.choice(["div", "section"]), pick.choice(_PLAIN), False) if pick.random() < 0.1 else "")

    for container in MAIN:
        for _ in range(per_container):
            text = pick.choice(_ARTICLES) + (others(2) if pick.random() < 0.5 else "") + (_element("footer", _FILED, False) if pick.random() < 0.15 else "")
            comments = _element('section class="comments"', _COMMENTS, False) if pick.random() < 0.3 else ""
            body = others(3) + (_element(container, text, True) if container else text) + others(2) + comments
            if container and pick.random() < 0.3:
                body = f"<div>{body}</div>"
            above, below = ("".join(_element(*pick.choice(kind), False) for _ in range(pick.randint(0, 2))) for kind in (_ABOVE, _BELOW))
            body = above + body + below
            yield f'<html><body data-main="{int(not container)}">{body}</body></html>'
