"""The main text of web pages, by a decision tree over flat text blocks.

Markup is dropped except for what separates blocks and what says where a block
stands.  Each block is described by its words and link density, by those of
its neighbours, and by its surroundings.  A tree grown on a small table of
labelled pages decides which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_UNSEEN = "script|style|title|noscript|template|textarea|select|svg|math|iframe|object|canvas|audio|video"
# An attribute's value may hold ">" between quotes.  What is never closed runs to the end of the page, so a page is read once.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+(?:>|\Z)"""
# Comments, unseen elements up to their end, and tags with their attributes.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSEEN})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})", re.I | re.S
)
# Elements that do not interrupt a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav aside footer form dialog menu button fieldset".split())
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*+|'[^']*+|[^\s>]++)""", re.I)
# Class names, ids and roles of what stands around an article.
_HINT = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|adsense|alert|banner|breadcrumbs?|captcha|comments?|complementary|consent|contentinfo|cookies?|copyright|dialog|
    disclaimer|disqus|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|pager|popup|promo\w*|
    related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|teasers?|toolbar|widgets?)(?![a-z])""",
    re.I | re.X,
)
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_NOWHERE, _ARTICLE, _AROUND = 0, 1, 2

# Pages made up as examples; a block that belongs to the article starts with "+".
EXAMPLES = (
    "<nav><a>Home</a> <a>News</a></nav><article><h1>+A new bridge</h1><p>+Short.<p>+The bridge over the river opened to walkers on a bright day in May, "
    "after two years of work.</article><footer>All rights reserved by the publisher of this page.</footer>",
    "<div class=ad>Buy two pairs of shoes now and get a third one for free, today only.</div><main><h2>+Rain</h2><p>+Yes.</p><p>+It rained.</p>"
    "<div class=share><a>Share</a></div><p>+See <a>the forecast</a>.</p></main><aside><p>Most read stories of the week in our region.</p></aside>",
    "<div><a>Home</a> | <a>About</a> | <a>Contact</a></div><div><h1>+How to bake bread</h1><p>+Mix flour, water, salt and yeast in a large bowl, and knead "
    "the dough for ten minutes until it is smooth.</p><p>+Let it rest for an hour in a warm place, then shape it and bake it until the crust is brown.</p></div>"
    "<div>Terms of use</div><div><a>Privacy</a></div>",
    "<article><p>+Only this.</p></article><section class=comments><p>I baked this yesterday with my children, and all of us liked it very much indeed, although "
    "the crust came out darker than the one in your picture, so next time I will take it out five minutes earlier.</p><p>Nice.</p></section>",
    "<form><p>Write to us with your name and your address, and we will answer within a week.</p></form><div id=content><p>+The museum shows ninety paintings "
    "that were thought lost, among them three by the founder of the school.</p></div><div><a>Next page of results</a></div><div><a>Imprint</a></div>",
    "<div class=cookie-notice>We use cookies to remember what you like and to count visits to these pages.</div><table><tr><td>+Boil the eggs for six minutes "
    "in salted water, then cool them under the tap so that they peel well.</td></tr></table><ul><li><a>Back to top</a></ul>",
    "<div><a>Ten walks along the coast that take less than an hour</a> <a>Why the old mill turns again after forty years</a> <a>What to plant in March</a></div>"
    "<div><p>+The council voted on Monday to keep the library open on Sundays, which readers had asked for since the spring.</p></div><footer>This page is run by "
    "volunteers who answer letters on weekdays between nine and noon, and who are grateful for every gift that helps to pay for the paper and the post.</footer>",
    "<main><ul><li>+Milk</li><li>+<a>Flour</a></li></ul><nav><a>1</a> <a>2</a></nav><h3>+Method</h3><p>+Stir.</p></main><div>Follow us</div><div><a>Feed</a></div>",
    "<div id=sidebar><p>Our shop sells maps, compasses and boots for walkers of every age, and sends them to your door within three days of your order.</p>"
    "<p>Open daily.</p></div><div><p>+The path climbs through beech woods to a hut, where walkers find soup, tea and a view over both valleys.</p>"
    "<p>+From there it follows the ridge to the summit, which takes an hour more and is worth every step on a clear day.</p></div><div>Printed on request</div>",
    "<aside class=promo>Subscribe today and read every story for a month at no cost, with the option to cancel at any time before the month is over.</aside>"
    "<div class=newsletter>Leave your address to get our letter each Friday, with the best stories of the week and a recipe from one of our readers.</div>"
    "<div><h2>+Choir sings again</h2><p>+After a year of silence the choir of the old town has met again to sing in the church, before two hundred guests.</p></div>"
    "<div class=notice>This page was moved from our old site, and some of its pictures may be missing until the archive has been copied in full.</div>",
    "<div>Weather: 12 degrees</div><div><a>Sign in</a></div><article><h1>+Late goal</h1><p>+<a>Full table</a></p><p>+One all.</p></article>",
    "<div>Edition of May 4</div><div>Loading</div><main><p>+The answer is no.</p><p>+<a>Read the ruling</a></p></main>",
    "<div>Skip to text</div><div><a>Contents</a> <a>Index</a></div><article><p>+Chapter one</p><p>+It was late.</p><p>+<a>A note on names</a></p></article>",
    "<div><p>+The ferry was late again this morning, and nobody on the quay could say why.</p><p>+A deckhand shrugged.</p><p>+Behind him the captain leaned on "
    "the rail with a cup of coffee, looked at the fog over the bay, and said that a ship which waits has never yet run aground, whatever the timetable wants.</p>"
    "<p>+We waited for two hours, played cards on a suitcase, and missed the train on the other side.</p></div><section id=comments><p>Same here last week, and "
    "the kiosk was closed as well.</p><p>Captain knows best!</p><p>I have taken this boat to work for eleven years, and I can count the days on which it left in "
    "time on my two hands, yet I would not trade it for the bridge that they keep promising us.</p><p>They should pay us back for each hour that we lose on the "
    "quay.</p><p>Take the bus.</p><p>The bus is no better, since it leaves from the far end of the harbour and stops at every farm on its way into the town.</p>"
    "</section>",
    "<p>+Notes on a walk through the hills above the lake, written down in the evening of the same day.</p>",
    "<h1>+Letter</h1><p>+I write to you from the train, which has stood still for an hour now between two stations.</p><p>+Nobody minds, since there is tea.</p>",
    "<p>+The first of the two mills was built in the year of the great flood.</p><p>+The second one followed when the river had found its new bed.</p>",
    "<article><header><h1>+Storm warning</h1><p>+By the weather desk</p></header><p>+Stay at home.</p><footer>Filed under weather</footer></article>",
)


@dataclass
class Block:
    """A stretch of text without a break, and where on the page it stands."""

    text: str
    words: int
    linked: int
    place: int
    heading: bool


def _place(outer: int, tag: str, attributes: str) -> int:
    """What surrounds the text of an element: an article, what stands around one, or neither."""
    if tag == "main":
        return _ARTICLE
    if outer == _AROUND or tag in _ASIDE or (tag == "header" and outer != _ARTICLE):
        return _AROUND
    if "=" in attributes and tag not in ("html", "body", "article", "header") and any(map(_HINT.search, _NAMED.findall(attributes))):
        return _AROUND
    return _ARTICLE if tag == "article" else outer


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    opened: list[tuple[str, int]] = [("", _NOWHERE)]
    depths: dict[str, list[int]] = {}
    in_link, at = False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, place = opened[-1]
            found.append(Block(text, text.count(" ") + 1, len(" ".join(links).split()), place, tag in _HEADINGS))
        parts.clear()
        links.clear()

    def leave(depth: int) -> None:
        for tag, _ in opened[depth:]:
            depths[tag].pop()
        del opened[depth:]

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                links.append(text)

    for match in _MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        if match[3] is None:
            continue
        tag, ends = match[3].lower(), bool(match[2])
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            add(" ")
        elif tag not in _INLINE:
            close()
            if ends:
                if depths.get(tag):
                    leave(depths[tag][-1])
            elif tag not in _EMPTY:
                if opened[-1][0] == "p" or (opened[-1][0] == tag and tag in ("li", "td", "tr", "dd", "dt", "option")):
                    leave(len(opened) - 1)
                depths.setdefault(tag, []).append(len(opened))
                opened.append((tag, _place(opened[-1][1], tag, match[4])))
    add(page[at:])
    close()
    return found


def described(found: Sequence[Block]) -> np.ndarray:
    """A row for each block: place, heading, and words and link density of it, the one before and the one after."""
    own = np.array([[b.words, min(1.0, b.linked / b.words)] for b in found], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([[b.place == _ARTICLE, b.place == _AROUND, b.heading] for b in found], float).reshape(-1, 3)
    return np.hstack([place, own, padded[:-2], padded[2:]])


@dataclass
class Tree:
    """A decision tree: a leaf has a value, any other node a column and the largest value that goes left."""

    value: float
    column: int = -1
    limit: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.left is None or self.right is None:
            return np.full(len(rows), self.value >= 0.5)
        low = rows[:, self.column] <= self.limit
        out = np.zeros(len(rows), bool)
        out[low], out[~low] = self.left.decide(rows[low]), self.right.decide(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 3) -> Tree:
    """The tree that splits each node where labels differ least within the two sides, each of ``least`` blocks or more."""
    node = Tree(float(labels.mean()) if len(labels) else 0.0)
    if depth == 0 or node.value in (0.0, 1.0):
        return node
    best = len(labels) * node.value * (1 - node.value) - 1e-9
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if mixed < best - 1e-9:
                best, node.column, node.limit = mixed, column, float(limit)
    if node.column >= 0:
        low = rows[:, node.column] <= node.limit
        node.left, node.right = grow(rows[low], labels[low], depth - 1, least), grow(rows[~low], labels[~low], depth - 1, least)
    return node


def trained(examples: Sequence[str] = EXAMPLES) -> Tree:
    """A tree for pages whose article blocks are marked by a leading "+"."""
    pages = [blocks(page) for page in examples]
    labels = np.array([b.text.startswith("+") for page in pages for b in page], float)
    return grow(np.vstack([described(page) for page in pages]), labels)


def main_text(page: str, tree: Tree) -> str:
    found = blocks(page)
    if not found:
        return ""
    return "\n".join(found[i].text for i in np.flatnonzero(tree.decide(described(found))).tolist())


def extract_text(pages: DataFrame, *, examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """page_id, url and ``text``, the article of every row of ``pages``.

    The text has one line for each block.  Pages that are null, empty or hold
    no article have an empty text.  Repeated rows stay, other columns are
    ignored, and pages are never cut.  ``examples`` are labelled pages to
    learn from (see ``trained``).
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained(examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html"), F.lit("")).alias("html"))
    return whole.mapInArrow(extract, "page_id long, url string, text string")
