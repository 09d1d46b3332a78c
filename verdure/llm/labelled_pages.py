"""Labelled web pages for training the main-text model.

Pages are put together from common layouts: the same parts of a page appear as
semantic elements, as plain ``div`` with telling names, or as ``div`` without
any. Their words are invented, so the model learns no vocabulary. ``data-main``
marks the article, ``data-other`` what is not part of it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_SYLLABLES = "an be co da el fi go ha in jo ka le mi no or pa qui ra se ti un ve wo xe ya zu".split()

#: Opening tags of the element that holds the article.
ARTICLES = (
    "<article>", "<main>", "<main><article>", '<article class="post">', '<div class="article-body">', '<div id="content">', '<div class="entry-content">',
    '<div role="main">', '<section class="story">', '<div class="post-content text">', '<div itemprop="body">', "<div>",
)
#: What surrounds or interrupts an article: opening tag and how it is filled.
MENUS = ("<nav>", '<nav class="main-nav">', '<div class="menu">', '<ul id="navigation">', '<div class="breadcrumbs">', '<div role="navigation">', '<div class="toc">')
HEADERS = ("<header>", '<div class="header">', '<div id="masthead">', '<div role="banner">', '<header class="site-header">', '<div class="top-bar">')
FOOTERS = ("<footer>", '<div class="footer">', '<div id="footer">', '<div role="contentinfo">', '<footer class="site-footer">', '<div class="copyright legal">')
SIDEBARS = (
    "<aside>", '<div class="sidebar">', '<div id="sidebar">', '<aside class="related">', '<div class="widget">', '<div role="complementary">',
    '<div class="related-posts recommended">', '<section class="trending popular">', '<div class="author-bio">', '<div class="tags">',
)
NOTICES = (
    '<div class="cookie-notice">', '<div id="cookie-banner">', '<div class="notice">', '<div role="alert">', '<div class="consent gdpr">', '<div class="popup modal">',
    '<div class="alert warning">', "<dialog>", '<div class="paywall subscribe">', '<p class="notice">', '<div role="dialog">', '<div class="disclaimer message">',
)
ADVERTS = (
    '<div class="ad">', '<div class="ads">', '<div id="ad-top">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<aside class="promo">',
    '<div class="banner">', '<div class="promoted sponsor">', '<p class="ad">', '<section class="advertising">',
)
FORMS = ("<form>", '<form class="search">', '<form id="newsletter">', '<div class="newsletter signup"><form>', '<form role="search">', '<form class="login">')
COMMENTS = (
    '<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div class="discussion replies">', '<section id="respond">',
    '<div class="user-comments">', '<article class="comment">', '<ul class="comments">', '<div id="disqus_thread">', '<div class="reader-comments feedback">',
)
SHARES = ('<div class="share">', '<div class="social-links">', '<ul class="share-buttons">', '<div class="follow social">')


def _closing(opening: str) -> str:
    tags = [part.split(">")[0].split()[0] for part in opening.split("<")[1:]]
    return "".join(f"</{t}>" for t in reversed(tags))


def labelled_pages(count: int = 600, seed: int = 5) -> Iterator[str]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        made = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(int(least * (most / least) ** rng.random()))]
        made[0] = made[0].capitalize()
        return " ".join(made) + rng.choice((".", ".", ".", "!", "", "?"))

    def links(opening: str) -> str:
        item = ("<li>{}</li>", "{}", "<div>{}</div>", "<span>{}</span> ")[rng.randrange(4)]
        made = "".join(item.format(f'<a href="/{i}">{words(1, 4)}</a>') for i in range(rng.randint(1, 9)))
        return f"{opening}{'<ul>' + made + '</ul>' if item[:3] == '<li' and '<ul' not in opening else made}{_closing(opening)}"

    def prose(opening: str) -> str:
        made = "".join(rng.choice(("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<li>{}</li>", "<h3>{}</h3>")).format(words(1, 80)) for _ in range(rng.randint(1, 4)))
        return f"{opening}{words(1, 60) if rng.random() < 0.5 else made}{_closing(opening)}"

    def form(opening: str) -> str:
        return f"{opening}<label>{words(1, 4)}</label><input name=q><p>{words(1, 20)}</p><button>{words(1, 2)}</button>{_closing(opening)}"

    def other(inside: bool) -> str:
        kinds = [(ADVERTS, prose), (SHARES, links), (FORMS, form), (NOTICES, prose), (COMMENTS, prose), (SIDEBARS, rng.choice((prose, links)))]
        if not inside:
            kinds += [(MENUS, links), (HEADERS, rng.choice((prose, links))), (FOOTERS, rng.choice((prose, links)))]
        openings, fill = rng.choice(kinds)
        made = fill(rng.choice(openings))
        return made.replace(">", " data-other=1>", 1) if inside else made

    def main() -> str:
        made = [f"<h1>{words(1, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            kind = 1.15 * rng.random()
            if kind < 0.7:
                made.append(f"<p>{words(1, 150)}</p>")
            elif kind < 0.78:
                made.append(f"<h2>{words(1, 8)}</h2>")
            elif kind < 0.84:
                made.append("<ul>" + "".join(f"<li>{words(1, 30)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
            elif kind < 0.88:
                made.append(f"<blockquote>{words(3, 60)}</blockquote>")
            elif kind < 0.91:
                made.append("<table>" + "".join(f"<tr><td>{words(1, 3)}</td><td>{words(1, 9)}</td></tr>" for _ in range(rng.randint(1, 5))) + "</table>")
            elif kind < 0.94:
                made.append(rng.choice(("<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>", "<section><p>{}</p></section>")).format(words(2, 40)))
            else:
                made.append(other(True))
        return "".join(made)

    for _ in range(count):
        opening = rng.choice(ARTICLES)
        marked = opening[: opening.index(">")] + " data-main=1" + opening[opening.index(">") :]
        before, after = ("".join(other(False) for _ in range(rng.randint(0, 4))) for _ in range(2))
        wrap = rng.choice(("{}", "{}", '<div class="wrapper page container">{}</div>', "<div>{}</div>"))
        body = wrap.format(f"{before}{marked}{main()}{_closing(opening)}{after}")
        yield f"<html><head><title>{words(1, 9)}</title></head><body>{body}</body></html>"
