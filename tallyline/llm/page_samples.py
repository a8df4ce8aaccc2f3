"""Made-up web pages whose main text is known, to learn from what sets it apart.

A page is laid out at random from the parts that real pages have, in semantic tags, in classes, in tables or in plain
boxes. Only structure matters, so the words are random syllables. Every run of main text carries the sign ``MAIN``.
"""

from __future__ import annotations

import random

# A private character; it stands in no real text and is taken out before anything is measured.
MAIN = "\ue000"

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ver den sch ent oui con tre los ing ed ly er".split()

# Classes and ids that pages use for each of their parts, and tags that say the same.
MAIN_NAMES = ["article", "content", "post-content", "entry-content", "story-body", "articleBody", "main-text", "post", "single-post", "prose", "text"]
PARTS = {
    "menu": (["nav", "ul"], ["menu", "navbar", "nav-links", "topnav", "main-menu", "navigation", "breadcrumbs", "tabs", "pagination"]),
    "head": (["header"], ["header", "site-header", "masthead", "banner", "logo", "topbar", "page-head"]),
    "foot": (["footer"], ["footer", "site-footer", "copyright", "legal", "bottom", "colophon", "imprint"]),
    "side": (["aside"], ["sidebar", "side", "widget", "related", "recommended", "popular", "rail", "read-more", "teasers", "trending"]),
    "advert": (["div", "section", "aside"], ["ad", "ads", "advert", "sponsored", "promo", "ad-slot", "advertisement", "promotion"]),
    "notice": (["div", "section", "dialog"], ["cookie-banner", "consent", "notice", "alert", "popup", "newsletter", "gdpr", "modal", "subscribe", "paywall"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "disqus", "replies", "responses", "discussion", "user-comments"]),
    "share": (["div", "ul"], ["share", "social", "share-buttons", "follow-us", "tags", "toolbar"]),
    "form": (["form"], ["search-form", "login", "signup", "contact-form", "subscribe-form"]),
}


def sample_page(seed: int) -> str:
    """A page for a seed; equal seeds give equal pages."""
    pick = random.Random(seed)
    chance = lambda p: pick.random() < p
    word = lambda: "".join(pick.choices(SYLLABLES, k=pick.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(pick.randint(low, high)))
    sentences = lambda n: " ".join(f"{words(3, 18).capitalize()}{pick.choice('...!?')}" for _ in range(pick.randint(1, n)))
    link = lambda text: f'<a href="/{word()}">{text}</a>'
    # How much this page tells by its tags and its classes.
    tagged, named = pick.choice([(1, 1), (1, 0.1), (0, 1), (0.5, 0.7), (0.9, 0.5), (0, 0.9), (0.2, 0.4)])

    def box(part: str, inside: str) -> str:
        tags, names = PARTS[part]
        tag = pick.choice(tags) if chance(tagged) else "div"
        # Adverts, notices and the like have no tags of their own, so pages name them.
        name = pick.choice(names) if chance(max(named, 0.97 if tag in ("div", "section", "ol", "ul", "aside") and part != "menu" else 0)) else ""
        return f"<{tag}{f' {pick.choice(["class", "class", "id"])}=\"{name}\"' if name else ''}>{inside}</{tag}>"

    def part(kind: str) -> str:
        links = [link(words(1, 4)) for _ in range(pick.randint(2, 12))]
        listed = "".join(f"<li>{x}</li>" for x in links)
        said = lambda: pick.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<span>{}</span>"]).format(sentences(3))
        inside = {
            "menu": lambda: pick.choice([f"<ul>{listed}</ul>", " ".join(links), " | ".join(links)]),
            "head": lambda: pick.choice([f"<h1>{link(words(1, 3))}</h1>", f"<div>{words(1, 3)}</div><p>{words(3, 8)}</p>", said(), f"<a href='/'>{words(1, 2)}</a>" + part("menu")]),
            "foot": lambda: pick.choice([f"&copy; {words(1, 4)} &middot; {sentences(2)}", said(), f"<p>{words(2, 6)}</p><ul>{listed}</ul>", " ".join(links)]),
            "side": lambda: pick.choice([f"<h3>{words(1, 4)}</h3><ul>{listed}</ul>", f"<h3>{words(1, 4)}</h3>{said()}", "".join(f"<div><h4>{x}</h4><p>{sentences(2)}</p></div>" for x in links[:4])]),
            "advert": lambda: pick.choice([said(), link(sentences(2)), f"<h4>{words(2, 5)}</h4>{said()}"]),
            "notice": lambda: said() + pick.choice(["", f"<button>{words(1, 2)}</button>", link(words(1, 2))]),
            "comments": lambda: f"<h3>{words(1, 3)}</h3>" * chance(0.6) + "".join(
                pick.choice(["<li><b>{}</b><p>{}</p></li>", "<div class='comment'><span>{}</span><p>{}</p></div>", "<div>{}</div><div>{}</div>", "<p>{}: {}</p>"]).format(word(), sentences(5))
                for _ in range(pick.randint(1, 8))
            ),
            "share": lambda: pick.choice([" ".join(links[:5]), f"<ul>{listed}</ul>", f"<span>{words(1, 2)}</span>{links[0]}"]),
            "form": lambda: f"<label>{words(1, 4)}</label><input name='q'><button>{words(1, 2)}</button>" + said() * chance(0.4),
        }[kind]()
        return box(kind, inside)

    def paragraph() -> str:
        text = MAIN + sentences(pick.choice([1, 2, 6, 12]))
        if chance(0.2):
            text += f" {link(words(1, 5))} {sentences(2)}"
        return f"<b>{text}</b>" if chance(0.1) else text

    def block() -> str:
        return pick.choices(
            [
                lambda: f"<p>{paragraph()}</p>",
                lambda: f"<p>{paragraph()}",
                lambda: f"<h{(n := pick.randint(2, 4))}>{MAIN}{words(1, 9)}</h{n}>",
                lambda: "<ul>" + "".join(f"<li>{MAIN}{words(1, 15)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>",
                lambda: f"<blockquote>{paragraph()}</blockquote>",
                lambda: f"<pre>{MAIN}{words(3, 20)}</pre>",
                lambda: f"<figure><img src='x'><figcaption>{MAIN}{words(2, 12)}</figcaption></figure>",
                lambda: "<table>" + "".join(f"<tr><td>{MAIN}{word()}</td><td>{MAIN}{pick.randint(1, 999)}</td></tr>" for _ in range(pick.randint(2, 5))) + "</table>",
                lambda: f"<div>{paragraph()}</div>",
                lambda: f"{paragraph()}<br><br>",
            ],
            [30, 6, 5, 4, 3, 1, 2, 1, 5, 2],
        )[0]()

    title = f"<h1>{MAIN}{words(2, 12)}</h1>"
    if chance(0.2):
        title = f"<header>{title}<p>{MAIN}{words(2, 6)}</p></header>"
    body = [title * chance(0.85), *(block() for _ in range(pick.choice([1, 1, 2, 4, 8, 20])))]
    for _ in range(pick.choice([0, 0, 0, 1, 2])):
        body.insert(pick.randint(1, len(body)), part(pick.choice(["advert", "share", "form", "side", "notice", "comments"])))
    tag = pick.choice(["article", "article", "main", "section"]) if chance(tagged) else pick.choice(["div", "div", "td"])
    name = f' {pick.choice(["class", "id"])}="{pick.choice(MAIN_NAMES)}"' if chance(named) else ""
    main = f"<{tag}{name}>{''.join(body)}</{tag}>"
    if tag == "td":
        main = f"<table><tr><td>{part('menu')}</td>{main}</tr></table>"
    if chance(0.05):
        main = ""  # a page that has no article
    before = [part(k) for k in ("notice", "head", "menu", "advert", "share", "form", "side") if chance(0.4)]
    after = [part(k) for k in ("side", "comments", "advert", "share", "menu", "form", "foot", "notice") if chance(0.4)]
    if chance(0.4):
        main = f"<div{pick.choice(['', ' class=\"wrapper\"', ' id=\"page\"', ' class=\"container\"'])}>{main}{after.pop(0) if after else ''}</div>"
    if main and chance(0.06):
        before, after = [], []
    return f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"
