"""Made-up labelled web pages that the page extractor learns from.

Pages are composed at random from invented words, in many layouts. An attribute
``data-main`` of 1 or 0 says whether an element's text belongs to the article.
"""

from __future__ import annotations

from random import Random

#: Elements, classes and ids around text that is not part of an article.
ASIDES = {
    "menu": (("nav", "div", "ul"), "nav navigation navbar menu topnav breadcrumb breadcrumbs pagination pager tabs toc sitemap"),
    "header": (("header", "div"), "header masthead banner topbar site-header page-header branding logo tagline"),
    "footer": (("footer", "div"), "footer site-footer page-footer bottom copyright colophon legal credits"),
    "sidebar": (("aside", "div", "section"), "sidebar side widget widgets rail secondary related recommended popular trending more-stories tags archive"),
    "notice": (("div", "section", "dialog", "p"), "notice cookie cookies consent gdpr alert message modal popup overlay newsletter subscribe paywall disclaimer warning"),
    "advert": (("div", "aside", "section", "ins"), "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted banner-ad adsense commercial"),
    "form": (("form", "div", "fieldset"), "form search login signup register contact-form subscribe-form survey poll"),
    "comments": (("section", "div", "ol", "ul"), "comments comment commentlist responses replies reply discussion disqus respond reviews feedback reader-comments"),
    "share": (("div", "ul"), "share sharing social follow print toolbar actions buttons meta-links"),
}
ARTICLES = (("article", "main", "div", "section", "td"), "content article post entry story main body text page article-body post-content entry-content story-body prose")
_SYLLABLES = "ka lo mi ten ar sou vel dri pon eck ü na é ist or wen tal qui ñe sha bur ging thi ros".split()


class PageMaker:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self.random
        words = ["".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(least, most))]
        odd = pick.choice(("|", "***", "!!", "$", ";", "-", "12")) if pick.random() < 0.1 else ""
        words = [w + "," if pick.random() < 0.08 else w + odd for w in words]
        return " ".join(words).upper() if pick.random() < 0.05 else " ".join(words).capitalize()

    def sentence(self, least: int = 1, most: int = 25) -> str:
        return self.words(least, most) + self.random.choice((*"......?!:", "", "", "%", "&amp;"))

    def paragraph(self) -> str:
        return " ".join(self.sentence() for _ in range(self.random.choice((1, 1, 2, 3, 5, 8))))

    def opening(self, tags: tuple[str, ...], names: str) -> tuple[str, str]:
        pick, tag, name = self.random, self.random.choice(tags), self.random.choice(names.split())
        how = pick.random()
        if how < (0.6 if tag == "aside" else 0.25) and tag not in ("div", "td", "ul", "ol", "p"):
            return tag, f"<{tag}>"
        return tag, f'<{tag} {pick.choice(("class", "class", "id"))}="{name}">'

    def aside(self, kind: str) -> str:
        pick, (tags, names) = self.random, ASIDES[kind]
        tag, start = self.opening(tags, names)
        start = start[:-1] + ' data-main="0">'
        link = lambda: f'<a href="#">{self.words(1, 4)}</a>'
        if kind in ("menu", "share") or kind == "sidebar" and pick.random() < 0.5:
            item = "<li>{}</li>" if tag in ("ul", "nav", "aside") or pick.random() < 0.5 else "{} "
            inner = "".join(item.format(link()) for _ in range(pick.randint(2, 9)))
        elif kind == "comments":
            one = pick.choice(("<li>{}</li>", "<article class='comment'>{}</article>", "<div class='comment'><p>{}</p></div>", "<p>{}</p>"))
            inner = "<h3>" + self.words(1, 3) + "</h3>" + "".join(one.format(self.paragraph()) for _ in range(pick.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input><select><option>{self.words(1, 2)}</option></select><button>{self.words(1, 2)}</button>"
        elif kind == "header":
            inner = pick.choice((f"<h1>{self.words(1, 5)}</h1>", f"<h1>{link()}</h1><p>{self.words(3, 9)}</p>", f"<div>{link()}</div>"))
        elif kind == "footer":
            inner = pick.choice(("&copy; ", "")) + self.words(1, 4) + " &middot; " + pick.choice((link(), self.paragraph(), self.sentence()))
        else:
            inner = pick.choice(("{}", "<p>{}</p>", "<h3>" + self.words(1, 4) + "</h3><p>{}</p>", "<div>{} " + link() + "</div>")).format(self.paragraph())
        return f"{start}{inner}</{tag}>"

    def article(self, wrapped: bool = True) -> str:
        pick, (tags, names) = self.random, ARTICLES
        tag, start = self.opening(tags, names) if wrapped else ("div", "<div>")
        title = f"<h1>{self.words(2, 10)}{pick.choice(('', '.'))}</h1>"
        parts = [pick.choice((title, f"<header>{title}</header>", ""))]
        for _ in range(pick.choice((0, 1, 2, 4, 8, 14))):
            kind = pick.random()
            if kind < 0.68:
                parts.append(f"<p>{self.paragraph()}" + pick.choice(("</p>", "</p>", "<br>")))
            elif kind < 0.76:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.82:
                items = "".join(f"<li>{self.sentence(2, 12)}</li>" for _ in range(pick.randint(2, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.86:
                parts.append(f"<blockquote>{self.paragraph()}</blockquote>")
            elif kind < 0.89:
                parts.append(f"<figure><img><figcaption>{self.sentence()}</figcaption></figure>")
            elif kind < 0.91:
                parts.append(f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>")
            elif kind < 0.93:
                parts.append(f'<p>{self.sentence()} <a href="#">{self.words(1, 5)}</a> {self.sentence()}</p>')
            else:
                parts.append(self.aside(pick.choice(("advert", "share", "sidebar", "sidebar", "notice"))))
        if len(parts) == 1 and not parts[0]:
            parts.append(f"<p>{self.paragraph()}</p>")
        if pick.random() < 0.15:
            parts.append(self.aside("comments"))
        return f'{start[:-1]} data-main="1">{"".join(parts)}</{tag}>'

    def page(self) -> str:
        pick = self.random
        before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar") if pick.random() < 0.45]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if pick.random() < 0.45]
        pick.shuffle(before)
        if pick.random() < 0.08:  # a page without any layout
            body = self.article(wrapped=False).removeprefix('<div data-main="1">').removesuffix("</div>")
            return f'<body data-main="1">{body}</body>'
        body = "".join(map(self.aside, before)) + self.article(pick.random() < 0.9) + "".join(map(self.aside, after))
        if pick.random() < 0.4:
            body = f'<div class="{pick.choice(("wrapper", "container", "page", "site", "layout", "row"))}">{body}</div>'
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{body}</body></html>"


def labelled_pages(number: int, seed: int = 1) -> list[str]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(number)]
