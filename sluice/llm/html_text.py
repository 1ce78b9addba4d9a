"""The main text of web pages, by two passes of block rules.

The first pass looks at each block alone. Blocks in menus, forms, adverts and the like, and blocks of links, are
boilerplate. Longer blocks with the stop-word density of prose are text. What is left is too short to tell, or
holds few stop words; in the second pass it takes the label of the nearest decided neighbours in its section.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this
    to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für ich im in ist mit nach nicht sich sie sind und
    von war wie wir zu zum
    au aux avec ce dans de des du elle en est et il la le les leur mais ne nous ou par pas plus pour que qui se son sur
    un une vous
    al como con de del el en es esta fue ha la las lo los más no para pero por que se su sus un una y
    """.split()
)
LEAST_CHARS = 70
STOP_DENSITY = 0.2
LINK_DENSITY = 0.35

#: Elements whose content is never shown as text.
RAW = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title"
BOILERPLATE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
#: Class names, ids and roles that mark boilerplate: these words alone, together, or with a word for a place or a kind of box.
#: Names with other parts, such as ``with-sidebar`` or ``no-comments``, say something of the page around.
_MARKS = r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|legal|masthead|menu|modal|nav
    |navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe
    |toolbar|widget)"""
_PLACES = "(?:site|main|page|top|bottom|primary|secondary|list|links|box|bar|buttons?|block|item|area|section)"
BOILERPLATE_NAME = re.compile(rf"(?:{_PLACES}-)*{_MARKS}(?:-(?:{_MARKS}|{_PLACES}))*", re.I | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MAIN_TAGS = frozenset(["article", "main"])
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>""",
    re.I | re.S,
)
WORD = re.compile(r"\w+")


@dataclass
class Block:
    section: int
    in_main: bool
    boilerplate: bool
    title: bool
    text: str
    link_chars: int
    #: Whether it has words outside links.
    own_words: bool


def marked(attributes: str) -> bool:
    """Whether a class name, id or role among the attributes of an element marks boilerplate."""
    return any(BOILERPLATE_NAME.fullmatch(name) for values in NAMES.findall(attributes) for name in "".join(values).split())


def blocks(html: str, in_form: bool = False) -> list[Block]:
    """The text blocks of a page in order. Unclosed and misplaced tags are taken as browsers do, roughly.

    Forms are boilerplate, but for an ``article`` or ``main`` in them; ``in_form`` says that one surrounds the whole page.
    """
    boilerplate_tags = BOILERPLATE_TAGS - {"form"} if in_form else BOILERPLATE_TAGS
    found: list[Block] = []
    parts: list[str] = []
    link_chars = at = sections = 0
    own_words = False
    #: The first block that lies wholly in the open link, if there is one.
    linked_from: int | None = None
    # Open elements other than inline ones: name, section, in main, boilerplate.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    in_link = False

    def add(text: str) -> None:
        nonlocal link_chars, own_words
        if text:
            parts.append(text)
            if in_link:
                link_chars += len(text.strip())
            else:
                own_words = own_words or WORD.search(text) is not None

    def close() -> None:
        nonlocal link_chars, own_words
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(*stack[-1][1:], stack[-1][0] == "h1", text, link_chars, own_words))
        parts.clear()
        link_chars, own_words = 0, False

    for token in TOKEN.finditer(html):
        add(unescape(html[at : token.start()]))
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        ends = token[2] or token[5]
        if name == "br":
            parts.append(" ")
        elif name == "a" and ends:
            # Only a closed link holds the blocks since its start: a forgotten end tag must not hide the rest of the page.
            if linked_from is not None:
                for block in found[linked_from:]:
                    block.link_chars, block.own_words = len(block.text), False
            in_link, linked_from = False, None
        elif name == "a":
            in_link = "href" in (token[4] or token[7] or "").lower()
            linked_from = len(found) + any(map(str.strip, parts)) if in_link else None
        elif name in BLOCK_TAGS:
            close()
            in_link = False
            if not ends and name not in VOID_TAGS:
                if name == "p" and stack[-1][0] == "p":
                    stack.pop()
                _, section, in_main, boilerplate = stack[-1]
                own_header = name == "header" and in_main
                starts_boilerplate = name in boilerplate_tags and not own_header
                if name in MAIN_TAGS or starts_boilerplate:
                    sections += 1
                    section, in_main = sections, in_main or name in MAIN_TAGS
                if name in MAIN_TAGS and not stack[-1][2]:  # the name of a wrapper does not tell of the article in it
                    boilerplate = any(element[0] in BOILERPLATE_TAGS - {"form"} for element in stack)
                outer = name in ("html", "body") or name in MAIN_TAGS
                boilerplate = boilerplate or starts_boilerplate or not outer and marked(token[4] or token[7] or "")
                stack.append((name, section, in_main, boilerplate))
            elif ends:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
    add(unescape(html[at:]))
    close()
    return found


def first_pass(block: Block) -> bool | None:
    """True for text, False for boilerplate, None if the block alone does not tell."""
    if block.boilerplate:
        return False
    if block.link_chars > LINK_DENSITY * len(block.text):  # sentences and titles of an article may be links for the most part
        return None if block.in_main and (block.own_words or block.title) else False
    if len(block.text) < LEAST_CHARS:
        return None
    words = WORD.findall(block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words) else None


def main_text(html: str | None) -> str:
    """The main text, one line per block; empty for null, empty and textless pages.

    Neighbours count within a section, and marked boilerplate between them does not. A block whose neighbours
    disagree, or that has none, is kept inside ``article`` and ``main``, and elsewhere only if nothing on the page
    was recognised as text. Where the only prose of a page is in a form, the form is taken as a wrapper of the page.
    """
    found = blocks(html or "")
    labels = [first_pass(b) for b in found]
    if not any(labels):
        in_form = blocks(html or "", in_form=True)
        if any(wrapped := [first_pass(b) for b in in_form]):
            found, labels = in_form, wrapped
    before, after = _last_decided(found, labels), _last_decided(found[::-1], labels[::-1])[::-1]
    kept = []
    for block, label, *sides in zip(found, labels, before, after, strict=True):
        if label is None:
            decided = set(sides) - {None}
            label = decided.pop() if len(decided) == 1 else block.in_main or not any(labels)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _last_decided(found: list[Block], labels: list[bool | None]) -> list[bool | None]:
    last: dict[int, bool | None] = {}
    out = []
    for block, label in zip(found, labels, strict=True):
        out.append(last.get(block.section))
        if label is not None and not block.boilerplate:
            last[block.section] = label
    return out


def extract(html: Column | str) -> Column:
    """:func:`main_text` of each page."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
