"""Main text of web pages by consensus on where a host keeps its articles.

Every page names the container of its running text, as a path of tags and classes
in which numbers are generalised.  The pages of a host vote,
and all of them are then extracted at the winning path.  A page that has less than
most of its text there, as it has another layout, falls back on its own choice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no markup, and single tags.  A quote opens a value only
# behind "=", and closes it only where the tag may go on; so a stray or missing quote costs no text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')(?=[\s/>])|[^>])*+)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
# Parts of a page that are never its article, by tag, and such that seldom are, by class, id or role.
ASIDE_TAGS = frozenset("aside button dialog footer head header menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter "
    "notice notices pagination popup promo related share sidebar social sponsor sponsored subscribe "
    "widget".split())
# Words that such a name may add; others, as in "with-sidebar", give it another meaning.
PLACES = frozenset("area bar block body bottom box buttons container content inner item left links list "
                   "main outer right section site slot top unit wrap wrapper".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 "
                     "h6 header hr main nav ol p pre section table ul".split())

# Elements that end with the next one of their kind, and what bounds the search for them.
_CELLS = frozenset(("td", "th"))
ENDED_BY = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}, "li": frozenset(("li",))}
LISTS = frozenset("table ul ol menu".split())


def names_aside(attributes: str) -> bool:
    """Whether a whole class, id or role names an aside, such as ``comments`` or ``site-footer``."""
    for name in " ".join(map("".join, _NAMES.findall(attributes))).lower().split():
        found = set(_WORD.findall(name))
        if not ASIDE_NAMES.isdisjoint(found) and found <= ASIDE_NAMES | PLACES:
            return True
    return False


def text_parts(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Pieces of text outside asides, each with the containers around it.

    A container is named by the path from the page's root, ``body/div.postN``.
    Block boundaries and line breaks come out as a space.  Forms and elements with
    the name of an aside are none if they hold the main element, all articles of
    the page or nearly all of its text.
    """
    parts: list[tuple[tuple[str, ...], str, tuple[int, ...]]] = []
    held: Counter[int] = Counter()
    articles: Counter[int] = Counter()      # under 0 those of the whole page
    wraps: set[int] = set()
    for around, text, doubtful, opened in _all_parts(html):
        parts.append((around, text, doubtful))
        for number in (0, *doubtful):
            held[number] += len(text.strip())
            articles[number] += opened == "article"
            if opened == "main":
                wraps.add(number)
    asides = {number for number in held if number and number not in wraps
              and not 0 < articles[0] == articles[number] and held[number] < 0.9 * held[0]}
    return [(around, text) for around, text, doubtful in parts if asides.isdisjoint(doubtful)]


def _all_parts(html: str) -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...], str]]:
    """Text outside the tags of asides: containers, text, numbers of the possible asides
    around it, and the tag if an article or main element opens here."""
    # Open elements: tag, containers around the content, whether it is an aside, possible asides.
    stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...]]] = [("", (), False, ())]
    count = 0
    at = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > at and not stack[-1][2]:
            yield stack[-1][1], unescape(html[at:tag.start()]), stack[-1][3], ""
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE and not stack[-1][2]:
            yield stack[-1][1], " ", stack[-1][3], ""
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth][0] in CONTAINERS:
                    break
        elif name not in VOID:
            if name in CLOSES_P:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == "p":
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE:
                        break
            if name in ENDED_BY:
                last = len(stack)
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in LISTS:
                        break
                    if stack[depth][0] in ENDED_BY[name]:
                        last = depth
                del stack[last:]
            _, around, aside, doubtful = stack[-1]
            attributes = tag[4]
            aside = aside or name in ASIDE_TAGS
            if not aside and name in ("article", "main"):
                if name == "main" or not names_aside(attributes):
                    yield around, "", doubtful, name
            elif not aside and name not in ("html", "body") and (
                    name == "form" or attributes and names_aside(attributes)):
                count += 1
                doubtful = (*doubtful, count)
            if name in CONTAINERS and not aside:
                kind = _CLASS.search(attributes) if attributes else None
                label = name + "".join(f".{_NUMBER.sub('N', word)}" for word in
                                       sorted((kind[1] or kind[2] or kind[3] or "").split())
                                       ) if kind else name
                around = (*around, f"{around[-1]}/{label}" if around else label)
            stack.append((name, around, aside, doubtful))
    if at < len(html) and not stack[-1][2]:
        yield stack[-1][1], unescape(html[at:]), stack[-1][3], ""


def best_container(parts: list[tuple[tuple[str, ...], str]], share: float = 0.7) -> str | None:
    """Path of the innermost article or main element that holds ``share`` of the page's text.

    Without one it is the outermost container that does: what it adds to those
    inside it, such as a heading or a lead, is no aside either.
    """
    held: Counter[str] = Counter()
    total = 0
    for around, text in parts:
        size = len(text.strip())
        total += size
        for path in dict.fromkeys(around):
            held[path] += size
    enough = [path for path, size in held.items() if size >= share * total]
    if not total or not enough:
        return None
    for path in sorted(enough, key=lambda path: (-path.count("/"), path)):
        if re.match(r"(article|main)\b", path.rpartition("/")[2]):
            return path
    return min(enough, key=lambda path: (path.count("/"), path))


def holds_most(parts: list[tuple[tuple[str, ...], str]], path: str, share: float = 0.7) -> bool:
    """Whether the containers at ``path`` hold ``share`` of the page's text."""
    inside = sum(len(text.strip()) for around, text in parts if path in around)
    return inside > 0 and inside >= share * sum(len(text.strip()) for _, text in parts)


def text_at(parts: list[tuple[tuple[str, ...], str]], path: str | None) -> str:
    """The text inside the containers at ``path``, or all of it without one."""
    return " ".join("".join(text for around, text in parts
                            if path is None or path in around).split())


def extract(pages: DataFrame, folder: str, url_col: str = "url", html_col: str = "html",
            text: str = "text") -> DataFrame:
    """Add column ``text``, the main text of each page, empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; character references are decoded, white
    space becomes single spaces.  Null pages are empty, pages with a null
    address count as one host.  The votes are written below ``folder``.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), "://([^/?#]*)", 1), F.lit("")))

    @F.arrow_udf("string")
    def choice(html: pa.Array) -> pa.Array:
        return pa.array([best_container(text_parts(page.as_py() or "")) for page in html],
                        pa.string())

    @F.arrow_udf("string")
    def extracted(html: pa.Array, winner: pa.Array) -> pa.Array:
        out = []
        for page, path in zip(html, winner):
            parts = text_parts(page.as_py() or "")
            agreed = path.as_py()
            out.append(text_at(parts, agreed if agreed and holds_most(parts, agreed)
                               else best_container(parts)))
        return pa.array(out, pa.string())

    votes = (pages.select(host.alias("site"), choice(F.col(html_col)).alias("path"))
             .where("path is not null").groupBy("site", "path").agg(F.count("*").alias("votes")))
    (votes.groupBy("site").agg(F.max_by("path", F.struct("votes", "path")).alias("winner"))
     .write.parquet(f"{folder}/winners"))
    winners = pages.sparkSession.read.parquet(f"{folder}/winners")
    named = pages.select(F.struct("*").alias("row"), host.alias("site")).join(winners, "site", "left")
    return (named.select("row", extracted(F.col(f"row.{html_col}"), F.col("winner")).alias("found"))
            .select(*[F.col("row")[name].alias(name) for name in pages.columns if name != text],
                    F.col("found").alias(text)))
