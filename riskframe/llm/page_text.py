"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is in one of three states: it frames other parts, it
belongs to the article, or it is page furniture.  A state depends on the
parent's state and explains the element's tag, class names and share of link
text.  Messages up and down the tree give each element's exact marginals.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.words import blocks, exact_id, restored_id

FRAME, ARTICLE, FURNITURE = range(3)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template iframe svg textarea select title".split())
BLOCK = frozenset("""address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
#: An opening tag ends these elements if one is open inside the given limits.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_LABEL = re.compile(r"data-part=\"(\d)\"")
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Elements in page order with their parents, and text pieces with the element that holds them."""

    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page as browsers do in the common cases: unclosed, misplaced and broken tags included."""
    page, stack, at, size = Page(), [0], 0, len(source)
    opened, last_end = Counter(), source.rfind(">")

    def element(tag: str, attributes: str) -> int:
        page.tags.append(tag)
        page.attributes.append(attributes)
        page.parents.append(stack[-1] if page.parents else -1)
        page.depths.append(page.depths[stack[-1]] + 1 if page.depths else 0)
        return len(page.tags) - 1

    def close(names: tuple[str, ...], limits: tuple[str, ...]) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[i]]
            if tag in names:
                opened.subtract(page.tags[k] for k in stack[i:])
                del stack[i:]
                return
            if tag in limits:
                return

    element("#page", "")
    while at < size:
        start = source.find("<", at)
        start = size if start < 0 else start
        if start > at:
            page.texts.append((stack[-1], source[at:start]))
        if start == size:
            break
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        tag = _TAG.match(source, start) if start < last_end else None
        if not tag:
            if source[start + 1:start + 2] in ("!", "?", "/"):
                end = source.find(">", start)
                at = size if end < 0 else end + 1
            else:
                page.texts.append((stack[-1], "<"))
                at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.groups()[:3] if tag[2] else tag.groups()[3:]
        name = name.lower()
        if name in BLOCK:
            page.texts.append((-1, " "))
        if closing:
            close((name,), ())
            continue
        if name in ENDS:
            close(*ENDS[name])
        elif name in BLOCK and name != "br":
            close(("p",), ("div", "td", "li", "article", "section", "body", "button"))
        number = element(name, attributes)
        if name in RAW:
            end = re.compile(f"</{name}[\\s/>]", re.I).search(source, at)
            at = source.find(">", end.start()) + 1 or size if end else size
        elif name not in VOID and not attributes.endswith("/"):
            stack.append(number)
            opened[name] += 1
    return page


def evidence(page: Page) -> list[tuple[str, ...]]:
    """What the model sees of each element: tag, class and id words, and share of link text."""
    total, linked = [0] * len(page.tags), [0] * len(page.tags)
    for number, text in page.texts:
        if number >= 0:
            total[number] += len(text)
    for i in range(len(page.tags) - 1, 0, -1):
        if page.tags[i] == "a":
            linked[i] = total[i]
        total[page.parents[i]] += total[i]
        linked[page.parents[i]] += linked[i]
    return [(tag, names, "links" if 2 * some > every else "text" if every else "none")
            for tag, names, some, every in zip(page.tags, page.attributes, linked, total)]


class TreeModel:
    """Counts of a labelled set of pages, as log potentials with added counts."""

    def __init__(self, pages: list[str]):
        moves, seen, states = np.full((3, 3), 0.05), Counter(), np.zeros(3)
        for source in pages:
            page, state = parse(source), []
            for i, item in enumerate(evidence(page)):
                mark = _LABEL.search(page.attributes[i])
                state.append(int(mark[1]) if mark else state[page.parents[i]] if i else FRAME)
                states[state[i]] += 1
                seen.update((state[i], f) for f in self.features(item))
                if i:
                    moves[state[page.parents[i]], state[i]] += 1
        self.move = np.log(moves / moves.sum(1, keepdims=True))
        names = {f for _, f in seen}
        self.weight = {f: [log((seen[s, f] + 0.5) / (states[s] + 1)) for s in range(3)] for f in names}
        self.known: dict[tuple[str, ...], list[float]] = {}

    @staticmethod
    def features(item: tuple[str, ...]) -> list[str]:
        tag, attributes, links = item
        words = {w for m in _NAMES.findall(attributes) for w in _TOKEN.findall("".join(m).lower())}
        return [f"tag={tag}", f"links={links}", *(f"name={w}" for w in sorted(words))]

    def potential(self, item: tuple[str, ...]) -> list[float]:
        """Log potential of the three states; unknown features say nothing."""
        found = self.known.get(item)
        if found is None:
            rows = [self.weight[f] for f in self.features(item) if f in self.weight]
            found = [sum(r[s] for r in rows) for s in range(3)]
            if len(self.known) < 100_000:
                self.known[item] = found
        return found

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Probability of each state for every element, by sum-product over all trees at once."""
        sizes = [len(p.tags) for p in pages]
        base = np.cumsum([0, *sizes])
        own = np.array([self.potential(x) for p in pages for x in evidence(p)])
        parent = np.concatenate([np.array(p.parents) + b for p, b in zip(pages, base)])
        depth = np.concatenate([p.depths for p in pages])
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        own[levels[0]] += [0, -30, -30]
        up, sent = own.copy(), np.zeros_like(own)
        for level in levels[:0:-1]:
            sent[level] = _log_sum(self.move + up[level][:, None])
            np.add.at(up, parent[level], sent[level])
        belief = up.copy()
        for level in levels[1:]:
            above = belief[parent[level]] - sent[level]
            belief[level] += _log_sum(self.move.T + (above - above.max(1, keepdims=True))[:, None])
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return np.split(belief / belief.sum(1, keepdims=True), base[1:-1])

    def extract(self, sources: list[str]) -> list[str]:
        """Main text of each page: blocks in page order, white space made single."""
        pages = [parse(s) for s in sources]
        out = []
        for page, states in zip(pages, self.marginals(pages) if pages else []):
            kept = np.append(states[:, ARTICLE] > 0.5, True).tolist()
            out.append(" ".join(html.unescape("".join(t for i, t in page.texts if kept[i])).split()))
        return out


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=2)
    return top + np.log(np.exp(x - top[..., None]).sum(axis=2))


#: Invented parts of labelled pages. @ stands for a sentence, # for a word.
ARTICLES = [
    "<article><h1>@</h1><p>@ @</p><p>@ <a href='x'>#</a> @</p><p>@</p></article>",
    "<main><h1>@</h1><p><b>@</b> @</p><h2>#</h2><ul><li>@</li><li>@</li></ul><blockquote>@</blockquote></main>",
    "<div class='post-content'><h2>@</h2><p>@<br>@</p><p><em>#</em> @</p><pre>@</pre></div>",
    "<div id='content main' class='entry text body'><p>@ @</p><figure><img src='x'><figcaption>@</figcaption></figure><p>@</p></div>",
    "<section class='article-body story'><h1>#</h1><div><p>@</p><p>@ <span>#</span></p></div><h3>@</h3><p>@</p></section>",
    "<article class='post'><h1>@</h1><div class='text'><p>@</p><table><tr><th>#</th><td>@</td></tr></table></div></article>",
    "<article><h1>@</h1><p>@</p>%<p>@</p><p>@</p>%</article>",
    "<main><article><h1>@</h1><p>@ <i>#</i></p><ol><li><a href='x'>#</a> @</li></ol></article>%</main>",
]
FURNITURES = [
    "<nav><ul><li><a href='x'>#</a></li><li><a href='x'>#</a></li></ul></nav>",
    "<header><h1><a href='/'>#</a></h1><p>@</p></header>", "<footer><p>@</p><a href='x'>#</a> @</footer>",
    "<footer>@</footer>", "<aside><h3>#</h3><p>@</p></aside>", "<aside class='sidebar'><ul><li>@</li></ul></aside>",
    "<div class='ad'>@</div>", "<div class='ads banner advert advertisement sponsored promo'><p>@</p></div>",
    "<div class='cookie-notice consent'><p>@</p><button>#</button></div>", "<div role='alert' class='notice'>@</div>",
    "<form><label>#</label><input><p>@</p><button>#</button></form>",
    "<form class='newsletter subscribe signup'><p>@</p><input></form>",
    "<section id='comments' class='comments'><h2>#</h2><div class='comment'><p>@ @</p></div></section>",
    "<div class='comments'><article class='comment'><p>@</p></article><ol><li class='comment reply'><p>@</p></li></ol></div>",
    "<div class='sidebar widget'><h3>#</h3><p>@</p></div>", "<div class='related recommended'><a href='x'>@</a></div>",
    "<div class='share social'><a href='x'>#</a></div>", "<div class='menu navigation breadcrumb'><a href='x'>#</a></div>",
    "<div id='header' class='masthead top'><p>@</p></div>", "<div id='footer' class='copyright legal'><p>@</p></div>",
    "<div class='popup modal overlay'><p>@</p></div>", "<ul class='pagination tags meta'><li><a href='x'>#</a></li></ul>",
]


def labelled_pages(size: int = 240, seed: int = 5) -> list[str]:
    """Invented pages whose parts carry their state in a ``data-part`` attribute."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("aeiourstnl"), rng.integers(2, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.integers(3, 25)))

    def part(pattern: str, state: int) -> str:
        filled = re.sub("[@#%]", lambda m: {"@": sentence, "#": word, "%": lambda: part(
            str(rng.choice(FURNITURES)), FURNITURE)}[m[0]](), pattern)
        return re.sub(r"^<(\w+)", rf'<\1 data-part="{state}"', filled)

    pages = []
    for i in range(size):
        around = [part(str(p), FURNITURE) for p in rng.choice(FURNITURES, 5)]
        main = part(ARTICLES[i % len(ARTICLES)], ARTICLE)
        if i % 3 == 0:
            main = f"<div class='container wrapper'>{main}{around.pop()}</div>"
        body = "".join([*around[:2], main, *around[2:]])
        pages.append(f'<html><head data-part="2"><title>x</title></head><body>{body}</body></html>')
    return pages


@lru_cache(maxsize=1)
def trained_model() -> TreeModel:
    """The model of the labelled pages; the same on every machine."""
    return TreeModel(labelled_pages())


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """The article text of every row of ``pages`` and its length in code points.

    Whole pages are read, in blocks, without a shuffle.  Null and empty pages,
    and pages without an article, give an empty text; null ids and repeated
    rows pass through.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, "html"):
            texts = model.extract(part["html"].tolist())
            yield pd.DataFrame({"id": part["id"], "url": part["url"], "text": texts, "n_chars": list(map(len, texts))})

    model = trained_model()
    url_kind = pages.schema[url_column].dataType.simpleString()
    columns = pages.select(exact_id(pages[id_column]), pages[url_column].alias("url"), pages[html_column].alias("html"))
    found = columns.mapInPandas(run, f"id string, url {url_kind}, text string, n_chars long")
    return restored_id(found, pages, id_column).withColumnRenamed("url", url_column)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under ``root``."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
