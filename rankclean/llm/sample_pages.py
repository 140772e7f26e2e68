"""Made-up web pages with known main text, to train the page extractor on.

Each page is assembled from parts in one of many layouts. An attribute marks
what belongs to the article (``data-main="1"``) and what does not ("0"); the
extractor reads it as the answer and never as a feature.
"""

from __future__ import annotations

import numpy as np

#: Names that page authors give to the parts of a page.
ARTICLE_NAMES = ["article", "post", "post-content", "entry-content", "article-body", "story", "main-content", "content", "text", "page-body"]
OTHER_NAMES = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "topmenu", "navigation", "tabs"],
    "header": ["header", "masthead", "site-header", "branding", "banner", "topbar"],
    "footer": ["footer", "site-footer", "copyright", "legal", "bottom"],
    "aside": ["sidebar", "aside", "widget", "related", "recommended", "trending", "popular", "tags", "author-box"],
    "notice": ["cookie-notice", "cookie", "consent", "notice", "alert", "popup", "modal", "gdpr", "newsletter", "subscribe"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"],
    "comments": ["comments", "comment", "comment-list", "discussion", "replies", "respond", "disqus"],
    "share": ["share", "social", "social-links", "share-buttons"],
    "form": ["search", "search-form", "login", "signup", "newsletter", "contact-form"],
}
OWN_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


_letters = np.random.default_rng(5)
WORDS = ["".join(_letters.choice(list("aeinorstlu"), _letters.integers(1, 11))) for _ in range(500)]


def sample_page(rng: np.random.Generator) -> str:
    """One page in a random layout."""

    def words(low: int, high: int) -> str:
        chosen = " ".join(WORDS[k] for k in rng.integers(0, len(WORDS), rng.integers(low, high)))
        return chosen.capitalize() + (".", ".", ", and.", "")[rng.integers(0, 4)]

    def named(kind_names: list[str]) -> str:
        return f'{rng.choice(["class", "class", "id"])}="{rng.choice(kind_names)}"' if rng.random() < 0.85 else ""

    def other(kind: str) -> str:
        tag = OWN_TAGS[kind] if kind in OWN_TAGS and rng.random() < 0.6 else "div"
        links = "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(rng.integers(2, 9)))
        texts = "".join(f"<p>{words(3, 40)}</p>" for _ in range(rng.integers(1, 5)))
        inner = {"nav": f"<ul>{links}</ul>", "share": f"<ul>{links}</ul>", "comments": f"<h3>{words(1, 3)}</h3>{texts}",
                 "notice": rng.choice([texts, f"{words(5, 20)}<button>{words(1, 3)}</button>", f"<form><input>{words(2, 9)}</form>"]),
                 "form": f"<label>{words(1, 4)}</label><input><button>{words(1, 3)}</button>{rng.choice(['', words(2, 15)])}",
                 "aside": rng.choice([f"<h3>{words(1, 4)}</h3><ul>{links}</ul>", texts])}.get(kind, rng.choice([words(3, 25), texts]))
        name = named(OTHER_NAMES[kind]) if tag != "div" else f'class="{rng.choice(OTHER_NAMES[kind])}"'
        return f'<{tag} {name} data-main="0">{inner}</{tag}>'

    def some(kinds: list[str], chance: float = 0.5) -> str:
        return "".join(other(kind) for kind in kinds if rng.random() < chance)

    blocks = [rng.choice([f"<p>{words(1, 120)}</p>"] * 8 + [
        f"<h2>{words(1, 9)}</h2>", f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>",
        f"<blockquote><p>{words(5, 40)}</p></blockquote>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
        f"<div>{words(5, 60)}</div>", f"{words(5, 60)}<br>{words(5, 60)}", f'<p><a href="#">{words(1, 12)}</a> {words(1, 30)}</p>'])
        for _ in range(rng.integers(1, 14))]
    if rng.random() < 0.4:
        blocks.insert(rng.integers(0, len(blocks) + 1), some(["advert", "share", "aside", "notice"], 0.4))
    title = f"<h1>{words(2, 12)}</h1>" if rng.random() < 0.8 else ""
    tag = rng.choice(["article", "div", "main", "section"])
    name = named(ARTICLE_NAMES) if tag != "div" else f'class="{rng.choice(ARTICLE_NAMES)}"'
    main = f'{title}{"".join(blocks)}{some(["comments", "share"], 0.25)}'
    # In some pages the article has no element of its own and stands straight in the body, or in the form around all of it.
    straight = rng.random() < 0.35
    if straight and rng.random() < 0.3:
        main = f"{title}{'<br>'.join(words(5, 80) for _ in range(rng.integers(1, 9)))}"
    if not straight:
        main = f'<{tag} {name} data-main="1">{main}</{tag}>'
        main = "".join(rng.choice(["", "", "", words(1, 12), f'<a href="#">{words(1, 4)}</a> ']) if part is None else part
                       for part in (None, main, None))
    chance = 0.2 if straight else 0.5
    body = (some(["notice", "header", "nav", "advert", "form"], chance) + main
            + some(["comments", "aside", "advert", "share", "notice", "form", "footer"], chance))
    form = rng.choice(["", 'id="form1"', 'id="aspnetForm"', 'name="form"']) if rng.random() < 0.2 else None
    if straight:
        return (f'<html><body data-main="1">{body}</body></html>' if form is None else
                f'<html><body><form {form} data-main="1">{body}</form></body></html>')
    for _ in range(rng.integers(0, 3)):
        body = f'<div class="{rng.choice(["wrapper", "container", "page", "row", "layout"])}">{body}</div>'
    if form is not None:
        body = f"<form {form}>{body}</form>"
    return f"<html><body>{body}</body></html>"
