"""Main text of web pages, found through the template that the pages of a host share.

Every container of a page is a token, named by its path. Its occurrence vector tells how
often it occurs on each of the host's pages. Tokens with equal vectors form an equivalence
class. The class of the page itself, and other classes of several tokens on most pages that nest in
it, are the host's template. What lies between template tokens are slots. The slot that holds
the article is cut out of each page. Comments, notices and adverts inside it differ from page
to page as articles do, so they are told by their elements and class names, whatever their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.words import text_slices

#: A comment, a drawing or formula without content, an element whose content is not markup, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"""|<(?:svg|math)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|title|select|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/][^>]*+>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same row closes, unless a container lies between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",), "p": ("p",)}
CONTAINERS = frozenset("article aside blockquote body div dl fieldset figure footer form header html main nav ol section "
                       "table ul".split())
ARTICLE = frozenset(("article", "main"))
#: Elements and class names that mark menus, footers, sidebars, notices, adverts, forms and comments. Names count as
#: a whole. They and forms only raise a doubt, since what wraps the article may have them too.
ASIDE = frozenset("aside button dialog footer menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads ad-container advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "comment-form comment-list comment-section comments-area comments-section consent cookie cookies cookie-banner "
    "cookie-consent cookie-notice disqus disqus_thread footer menu modal nav navbar navigation newsletter newsletter-signup "
    "notice pagination popup promo related related-articles related-posts replies respond share share-buttons sharing sidebar "
    "signup site-footer site-header site-nav social social-links social-share sponsor sponsored subscribe toolbar widget "
    "widget-area".split())
NUMBER = re.compile(r"[-_]?\d+$")
NAME_PARTS = re.compile(r"[a-z]+")


class Element(NamedTuple):
    name: str
    path: str
    inside: bool
    aside: bool
    #: Where each doubtful element around it begins in the page, and whether any is doubtful by its name.
    doubts: tuple[int, ...] = ()
    named: bool = False
    #: The doubtful elements around the innermost article that holds it.
    article: tuple[int, ...] | None = None


class Block(NamedTuple):
    path: str
    inside: bool
    text: str
    doubts: tuple[int, ...]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks of text are joined
    in page order by line feeds; white space inside a block becomes one space. A page without
    text, or whose ``html`` is NULL or empty, has an empty ``text``. Pages without a host in their
    ``url`` share one template. A page that lacks its host's article slot is judged by its own
    markup. Repeated rows give repeated results; an empty table gives an empty result.
    """
    own = pages.select("page_id", "url", "html",
                       F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    slots = (own.select("host", "html").mapInArrow(
                _count_tokens, "host string, token string, pages long, vector long, characters long, low long, high long")
             .groupBy("host", "token").agg(*(F.sum(c).alias(c) for c in ("pages", "vector", "characters")),
                                           F.min("low").alias("low"), F.max("high").alias("high"))
             .groupBy("host").applyInArrow(_article_slot, "host string, slot string"))
    kinds = {f.name: f.dataType.simpleString() for f in own.schema}
    return (own.join(slots, "host", "left").select("page_id", "url", "html", "slot")
            .mapInArrow(_extract, f"page_id {kinds['page_id']}, url string, text string"))


def read_blocks(page: str, slot: str | None = None, opened: Counter | None = None) -> list[Block]:
    """Text blocks outside of menus and the like, with their container; ``inside`` tells if they lie in ``slot``.

    Without a ``slot``, ``inside`` means inside of an article or main element. ``opened`` counts the
    page's containers by path. An element that only its name or a form makes look like an aside is none if it
    holds the page's article: the article or main element with the main heading, or else the first one, at best outside
    of such elements. Without one, it is none if it holds the main heading; without that, if it is a form with a paragraph.
    """
    marks: dict[str, tuple[int, ...]] = {}
    blocks = list(_all_blocks(page, slot, opened, marks))
    wrappers = next((marks[kind] for kind in ("titled article", "article", "doubtful article", "heading", "paragraph") if kind in marks), ())
    return [block for block in blocks if block.doubts == wrappers[:len(block.doubts)]]


def _all_blocks(page: str, slot: str | None, opened: Counter | None, marks: dict[str, tuple[int, ...]]) -> Iterator[Block]:
    """All blocks of text outside of asides; ``marks`` takes the doubts around the first article, heading and paragraph."""
    stack = [Element("", "", inside=False, aside=False)]
    text: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words and not stack[-1].aside:
            yield Block(stack[-1].path, stack[-1].inside, " ".join(words), stack[-1].doubts)

    for tag in MARKUP.finditer(page):
        text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE and not _marks_aside(stack[-1], tag):
            continue
        yield from block()
        if tag["close"]:
            _close(stack, name)
        elif name not in EMPTY:
            _close_siblings(stack, name)
            stack.append(_open(stack[-1], name, tag["attributes"], slot, tag.end()))
            if opened is not None and name in CONTAINERS:
                opened[stack[-1].path] += 1
            if not stack[-1].aside:
                _mark(stack[-1], marks)
    text.append(page[at:])
    yield from block()


def _mark(element: Element, marks: dict[str, tuple[int, ...]]) -> None:
    if element.name in ARTICLE:
        marks.setdefault("doubtful article" if element.named else "article", element.doubts)
    elif element.name == "h1":
        kind, doubts = ("heading", element.doubts) if element.article is None else ("titled article", element.article)
        marks.setdefault(kind, doubts)
    elif element.name == "p" and not element.named:
        marks.setdefault("paragraph", element.doubts)


def _marks_aside(parent: Element, tag: re.Match) -> bool:
    """Whether an inline tag opens or closes something like an advert within a text."""
    name = tag["name"].lower()
    if tag["close"]:
        return parent.name == name
    return name not in EMPTY and _named_aside(tag["attributes"])


def _close(stack: list[Element], name: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].name == name:
            del stack[depth:]
            return
        if stack[depth].name in CONTAINERS and name not in CONTAINERS:
            return


def _close_siblings(stack: list[Element], name: str) -> None:
    """Closes what an opening tag ends by itself: a paragraph at any block, an item at the next one."""
    closed = CLOSES.get(name, ()) + ("p",)
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].name in closed:
            del stack[depth:]
        elif stack[depth].name in CONTAINERS:
            break


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {part for m in ATTRIBUTE.finditer(attributes) for part in NAME_PARTS.findall((m[2] or m[3] or m[4] or "").lower())}


def _named_aside(attributes: str) -> bool:
    """Whether a whole class name, id or role, but for a number at its end, is that of an aside."""
    return any(NUMBER.sub("", name) in ASIDE_NAMES
               for m in ATTRIBUTE.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split())


def _open(parent: Element, name: str, attributes: str, slot: str | None, at: int) -> Element:
    names = _names(attributes) if attributes else set()
    aside = parent.aside or name in ASIDE or name == "header" and not parent.inside
    named = bool(names) and name not in ("html", "body", "main") and _named_aside(attributes)
    path = f"{parent.path}/{'.'.join([name, *sorted(names)])}" if name in CONTAINERS else parent.path
    inside = parent.inside or (path == slot if slot else name in ARTICLE)
    doubts = (*parent.doubts, at) if named or name == "form" else parent.doubts
    return Element(name, path, inside, aside, doubts, parent.named or named, doubts if name in ARTICLE else parent.article)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and container token: pages, a hash of the occurrence vector, characters of text, and its pages' extreme checksums."""
    for batch in batches:
        for part in text_slices(batch, "html"):
            totals: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 1 << 32, 0])
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                opened, characters, checksums = Counter({"": 1}), Counter(), Counter()
                for block in read_blocks(page or "", opened=opened):
                    characters[block.path] += len(block.text)
                    checksums[block.path] = crc32(block.text.encode(), checksums[block.path])
                number = crc32((page or "").encode())
                for token, times in opened.items():
                    total = totals[host, token]
                    total[0] += 1
                    total[1] += crc32(str(times).encode(), number)
                    total[2] += characters[token]
                    total[3] = min(total[3], checksums[token])
                    total[4] = max(total[4], checksums[token])
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in totals], pa.string()), pa.array([t for _, t in totals], pa.string()),
                 *(pa.array([t[i] for t in totals.values()], pa.int64()) for i in range(5))],
                ["host", "token", "pages", "vector", "characters", "low", "high"])


def _article_slot(tokens: pa.Table) -> pa.Table:
    """Deduces the host's template and returns the path of the slot with the article, NULL if none stands out.

    It is the outermost article or main element of the template. Without one, it is the smallest slot that
    holds all text that differs between pages. A host with a single page has no template.
    """
    rows = tokens.to_pylist()
    most = max(row["pages"] for row in rows)
    classes = defaultdict(list)
    for row in rows:
        classes[row["vector"], row["pages"]].append(row["token"])
    valid = {token for (_, pages), own in classes.items() if 2 * pages >= most > 1 and ("" in own or len(own) > 1) for token in own}
    template: set[str] = {""}
    for token in sorted(valid, key=len):
        if token.rpartition("/")[0] in template:
            template.add(token)
    with_text = [row for row in rows if row["characters"]]
    articles = [t for t in template if re.split(r"[/.]", t.rpartition("/")[2])[0] in ARTICLE
                and any(f"{row['token']}/".startswith(f"{t}/") for row in with_text)]
    if articles:
        slot = min(articles, key=lambda t: (len(t), t))
    else:
        varying = [r["token"] for r in with_text if r["low"] != r["high"] or r["pages"] < most] or [r["token"] for r in with_text]
        slot = max((t for t in template if t and varying and all(f"{v}/".startswith(f"{t}/") for v in varying)), key=len, default=None)
    return pa.table({"host": pa.array([rows[0]["host"]], pa.string()), "slot": pa.array([slot], pa.string())})


def page_text(page: str, slot: str | None) -> str:
    """The text of a page's ``slot``; of its article or main element, or else of all its body, if it has no such slot."""
    for wanted in dict.fromkeys((slot, None)):
        opened: Counter = Counter()
        blocks = list(read_blocks(page, wanted, opened))
        if wanted in opened or not wanted and any(re.split(r"[/.]", p.rpartition("/")[2])[0] in ARTICLE for p in opened):
            return "\n".join(b.text for b in blocks if b.inside)
    return "\n".join(b.text for b in blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "html"):
            texts = [page_text(page or "", slot) for page, slot in
                     zip(part.column("html").to_pylist(), part.column("slot").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
