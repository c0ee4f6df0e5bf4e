"""The text blocks of an HTML page and the containers that hold them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

from xxhash import xxh3_64_intdigest

# Comments, elements whose content is no page text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold text rather than other blocks; a new block ends an open paragraph or heading.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr tbody thead table ul ol dl blockquote figcaption figure caption".split())
ENDED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
# What is never part of an article, by element and by the names in a class, id or role.
ASIDE_TAGS = frozenset("head nav footer aside form menu button select dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header login menu "
    "nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar social sponsor "
    "sponsored subscribe teaser teasers toolbar widget".split()
)
# Words that form the name of an aside together with those above, as in "site-footer". Others, as in "has-sidebar", do not.
ASIDE_COMPANY = frozenset(
    "area articles bar block bottom box button buttons consent container count form global google icons inner left links list main media "
    "page posts primary reply right secondary section signup site slot text thread top unit wrap wrapper".split()
)


@dataclass
class Container:
    """An element that starts a block, with its tag and generalised class names as one ``step`` of its path.

    ``key`` stands for the whole path. ``never`` and ``labelled`` say that it is
    an aside by its element or by its names; ``aside`` is the verdict once the
    whole page is read.
    """

    tag: str
    step: str
    parent: int
    key: int = 0
    in_article: bool = False
    never: bool = False
    labelled: bool = False
    aside: bool = False
    chars: int = 0


@dataclass
class Page:
    """``blocks`` holds (container number, text) in page order; container 0 is the page itself."""

    containers: list[Container] = field(default_factory=lambda: [Container("", "", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def main_container(self) -> int:
        """The innermost container with all text outside asides that is no block of text itself; 0 if there is none."""
        found = 0
        for number, node in enumerate(self.containers):
            if node.parent == found and node.chars and node.chars == self.containers[0].chars and node.tag not in LEAVES:
                found = number
        return found

    def path(self, number: int) -> str:
        steps = []
        while number > 0:
            steps.append(self.containers[number].step)
            number = self.containers[number].parent
        return "/".join(reversed(steps))

    def settle(self, by_names: bool = True) -> None:
        """Decide which containers are asides, and count the text outside them.

        An element with most of the text and the page's heading or ``main`` is
        no aside, whatever its names. If names leave no text, they don't count.
        """
        held, titled = [0] * len(self.containers), [node.tag in ("h1", "main") for node in self.containers]
        for number, text in self.blocks:
            held[number] += 0 if self.containers[number].never else len(text)
        own = held.copy()
        for number in range(len(held) - 1, 0, -1):
            parent = self.containers[number].parent
            held[parent] += held[number]
            titled[parent] |= titled[number]
        for number, node in enumerate(self.containers[1:], 1):
            wraps = titled[number] and 2 * held[number] > held[0]
            node.aside = node.never or self.containers[node.parent].aside or (by_names and node.labelled and not wraps)
        for node, size in zip(self.containers, own):
            node.chars = 0 if node.aside else size
        for node in reversed(self.containers[1:]):
            self.containers[node.parent].chars += node.chars
        if by_names and held[0] and not self.containers[0].chars:
            self.settle(by_names=False)

    def text(self, chosen: set[int]) -> str:
        """The blocks inside the chosen containers, without asides."""
        inside = [False] * len(self.containers)
        for number, node in enumerate(self.containers):
            inside[number] = not node.aside and (number in chosen or (node.parent >= 0 and inside[node.parent]))
        return "\n\n".join(text for number, text in self.blocks if inside[number])


def read_page(source: str) -> Page:
    """Split a page into blocks. Missing end tags and cut-off pages are tolerated."""
    page = Page()
    opened, open_tags, words = [0], Counter(), []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            page.blocks.append((opened[-1], text))

    for found in MARKUP.finditer(source):
        words.append(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        end_block()
        if found["close"]:
            while open_tags[tag]:
                closed = page.containers[opened.pop()].tag
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in EMPTY:
            while page.containers[opened[-1]].tag in ENDED_BY_BLOCK or (tag == "li" and page.containers[opened[-1]].tag == "li"):
                open_tags[page.containers[opened.pop()].tag] -= 1
            open_tags[tag] += 1
            opened.append(_open(page, opened[-1], tag, found["attributes"]))
    words.append(source[at:])
    end_block()
    page.settle()
    return page


def _names_aside(name: str, in_article: bool) -> bool:
    """True for a whole class name, id or role that names an aside; an article may have a header."""
    parts = {*filter(None, re.split(r"[^a-z]+", name))}
    return not parts.isdisjoint(ASIDE_WORDS) and parts <= ASIDE_WORDS | ASIDE_COMPANY and not (in_article and "header" in parts)


def _open(page: Page, parent: int, tag: str, attributes: str) -> int:
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    classes = sorted(re.sub(r"\d+", "#", names.get("class", "")).split())
    above = page.containers[parent]
    in_article = above.in_article or above.tag in ("article", "main")
    never = above.never or tag in ASIDE_TAGS or (tag == "header" and not in_article)
    labelled = tag not in ("html", "body", "main") and any(_names_aside(n, in_article) for n in " ".join(names.values()).split())
    step = ".".join([tag, *classes])
    page.containers.append(Container(tag, step, parent, next_key(above.key, step), in_article, never, labelled))
    return len(page.containers) - 1


def next_key(above: int, step: str) -> int:
    """The key of the path that adds ``step`` to the one with the key ``above``."""
    return xxh3_64_intdigest(step.encode(errors="replace"), above)


def path_key(path: str) -> int:
    """The key that containers on ``path`` have."""
    return reduce(next_key, path.split("/"), 0) if path else 0
