"""Pages of many layouts, written by rule, from which the block labeller learns.

Each page has main text and a choice of the things that surround it on the web, under the
names that sites give them. Words are random, but for a few that tell what a block is for,
so that layout and names are learned and no language is.
"""

import random

# Surroundings of main text: tags, names that sites use, words they tend to hold, and how long their blocks are.
SURROUNDINGS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb topnav links", "home about contact news login", (1, 3)),
    "header": ("header div", "header masthead banner logo top topbar brand", "welcome search menu home", (1, 6)),
    "footer": ("footer div", "footer copyright legal bottom colophon imprint", "© copyright rights reserved privacy terms ·", (2, 14)),
    "sidebar": ("aside div", "sidebar widget related popular recommended tags categories trending teaser", "more read also popular", (2, 25)),
    "notice": ("div section dialog", "notice cookie consent alert popup modal gdpr newsletter subscribe paywall", "cookies accept subscribe agree newsletter", (4, 30)),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo adsense promotion", "advertisement sponsored buy offer free", (2, 20)),
    "form": ("form div", "form search login signup contact register", "email name password submit search", (1, 8)),
    "comments": ("section div ol ul", "comments comment commentlist replies reply discussion respond disqus reader responses", "says reply said posted", (3, 60)),
    "share": ("div ul", "share social sharing follow buttons author-links", "share tweet follow", (1, 3)),
}
MAIN_TAGS = "article main div section td"
MAIN_NAMES = "content article post entry story text body main page articlebody postcontent"
NEUTRAL_NAMES = "wrap container row col inner outer block box clearfix section left right item"


class PageWriter:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)
        self.named = self.pick.random() < 0.92
        self.letters = self.pick.choice(["etaoinshrdlu", "enisratdhul", "eaosrnidlc", "aeiouкнтсрл", "的一是不了人我在有他"])
        self.html, self.main = [], []

    def words(self, n: int, cues: str = "") -> str:
        word = lambda: "".join(self.pick.choices(self.letters, k=self.pick.randint(1, 9)))
        cues = cues.split()
        text = " ".join(self.pick.choice(cues) if cues and self.pick.random() < 0.3 else word() for _ in range(n))
        return text[:1].upper() + text[1:] + self.pick.choice(["", ".", "."])

    def opened(self, tags: str, names: str) -> str:
        """Open one of the tags, mostly with one of the names; returns its end tag."""
        tag, pick = self.pick.choice(tags.split()), self.pick
        name = pick.choice(names.split()) if self.named and pick.random() < 0.95 else pick.choice(NEUTRAL_NAMES.split())
        name = pick.choice(["{}", "{}", "{}", "site-{}", "{}-wrap", "{} " + pick.choice(NEUTRAL_NAMES.split()), "{}-1"]).format(name)
        # Tags that already tell what they hold often go without a name.
        bare = 0.05 if tag in ("div", "section", "ul", "ol", "td") else 0.5
        self.html.append(f"<{tag}>" if pick.random() < bare else f"<{tag} {pick.choice(['class', 'class', 'id'])}=\"{name}\">")
        return f"</{tag}>"

    def block(self, tag: str, text: str, main: bool, link: bool = False) -> None:
        inner = f'<a href="/">{text}</a>' if link else text
        self.html.append(f"<{tag}>{inner}" + (f"</{tag}>" if self.pick.random() < 0.95 else ""))
        self.main.append(main)

    def surrounding(self, kind: str) -> None:
        tags, names, cues, (short, long) = SURROUNDINGS[kind]
        end = self.opened(tags, names)
        bare = self.pick.random() < 0.3
        linked = kind in ("menu", "sidebar", "share", "footer") and self.pick.random() < 0.7
        if bare and not end.startswith(("</ul", "</ol")):
            self.html.append(self.words(self.pick.randint(short, long), cues))
            self.main.append(False)
        else:
            tag = self.pick.choice({"menu": ["li"], "share": ["li", "div"], "comments": ["p", "li", "div"]}.get(kind, ["p", "li", "div", "h3"]))
            for _ in range(self.pick.randint(1, 8)):
                self.block(tag, self.words(self.pick.randint(short, long), cues), False, linked)
        self.html.append(end)

    def article(self) -> None:
        pick = self.pick
        end = self.opened(MAIN_TAGS, MAIN_NAMES) if pick.random() < 0.9 else ""
        if pick.random() < 0.85:
            inner = pick.random() < 0.2
            self.html.append("<header>" if inner else "")
            self.block(pick.choice(["h1", "h1", "h2"]), self.words(pick.randint(1, 14)), True)
            self.html.append("</header>" if inner else "")
        length = pick.choice([(1, 12), (5, 60), (20, 150)])
        for _ in range(pick.choice([1, 3, 8, 20, 40])):
            if pick.random() < 0.06:
                self.surrounding(pick.choice(["advert", "share", "sidebar", "notice", "form"]))
            tag = pick.choice(["p"] * 12 + ["h2", "h3", "li", "blockquote", "div", "pre"])
            self.block(tag, self.words(pick.randint(*length)), True, pick.random() < 0.02)
        if pick.random() < 0.15:
            self.surrounding("comments")
        self.html.append(end)

    def page(self) -> tuple[str, list[bool]]:
        some = lambda kinds, share: [k for k in kinds.split() if self.pick.random() < share]
        before = some("header menu notice advert sidebar form", 0.45)
        after = some("share advert comments sidebar notice form footer", 0.5)
        self.pick.shuffle(before)
        for kind in before:
            self.surrounding(kind)
        self.article()
        for kind in after:
            self.surrounding(kind)
        return f"<html><head><title>{self.words(5)}</title></head><body>{''.join(self.html)}</body></html>", self.main
