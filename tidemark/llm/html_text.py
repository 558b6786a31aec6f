"""The main text of web pages: boosted trees judge the elements, the tree of the page decides.

No page comes with labels for its elements. A bounded sample of pages that mark their article is
therefore laid out anew: the article under one of many names, with menus, notices, comments and
the like around and inside it. The trees learn from these pages how the parts of any page look.
"""

from __future__ import annotations

import random
import re
from html import escape
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.common import map_arrow, read_table

#: Pages that the trees are fitted on at most.
SAMPLE_PAGES = 300

INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read.
SILENT = set("head title script style noscript template svg math iframe object canvas select "
             "option button textarea dialog video audio map".split())
#: What a head may hold. Anything else closes a head that has no end tag.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template "
              "title".split())
#: What an opening tag closes, up to the nearest element that may hold both.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = set("ul ol dl table article section div body main aside nav header footer blockquote".split())

ARTICLE = ["article", "main", "div.content", "div.post", "div.entry-content", "div.article-body",
           "section.story", "div#main-text", "div.text", "div", "section", "article.post",
           "div.page-body", "main.article", "div.post-content"]
AROUND = ["nav.menu", "nav", "ul.navigation", "header.site-header", "header", "div.header",
          "div.top-bar", "aside.sidebar", "aside", "div.sidebar", "div.ad", "div.advert", "div.ads",
          "div.sponsored", "div.banner", "div.promo", "div.notice", "div.cookie-notice",
          "div.consent", "div.alert", "div.newsletter", "div.subscribe", "div.related",
          "section.recommended", "div.share", "div.social", "div.breadcrumbs", "div.widget",
          "div.comments", "section#comments", "ol.comment-list", "div.comment", "div.replies",
          "div.discussion", "div.footer", "footer", "div.copyright", "div.disclaimer", "div.popup"]


class Page(HTMLParser):
    """The block elements of a page with their features, and its text blocks in order.

    Only a ``labelled`` page, as :func:`lay_out` makes them, says which elements are main text.
    """

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.parents, self.tags, self.words, self.labels = [-1], ["body"], [()], [0]
        self.chars, self.links, self.marks = [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.held: list[str] = []
        self.silent = self.linked = 0
        self.feed(html)
        self.close()
        self.flush()
        if "form" in self.tags:
            self.settle_forms()

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        if text:
            node = self.open[-1][1]
            self.blocks.append((node, text))
            self.chars[node] += len(text)
            self.marks[node] += sum(map(text.count, ".,;!?"))

    def settle_forms(self) -> None:
        """Take out the text of forms, except where one frames the page.

        A form that holds an article or most of the text is such a frame. What it holds moves to
        the element around it, so that it is judged as if there were no form.
        """
        n = len(self.tags)
        size, frames = list(self.chars), [tag in ("article", "main") for tag in self.tags]
        for i in range(n - 1, 0, -1):
            size[self.parents[i]] += size[i]
            frames[self.parents[i]] |= frames[i]
        home, gone = list(range(n)), [False] * n
        for i in range(1, n):
            gone[i] = gone[self.parents[i]]
            self.parents[i] = home[self.parents[i]]
            if self.tags[i] == "form" and not gone[i]:
                gone[i] = not frames[i] and 2 * size[i] <= size[0]
                if not gone[i]:
                    home[i] = self.parents[i]
            if gone[i] or home[i] != i:
                for column in (self.chars, self.links, self.marks):
                    column[home[i]] += 0 if gone[i] else column[i]
                    column[i] = 0
        self.blocks = [(home[node], text) for node, text in self.blocks if not gone[node]]

    def leave(self, i: int) -> None:
        """Close the elements from place ``i`` of the open ones."""
        if any(tag not in INLINE for tag, _ in self.open[i:]):
            self.flush()
        for tag, _ in self.open[i:]:
            self.silent -= tag in SILENT
            self.linked -= tag == "a"
        del self.open[i:]

    def end_head(self) -> None:
        """Close a head in which no other element is open."""
        if self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "body":
            return
        if tag in VOID:
            if tag in INLINE:
                self.held.append(" " if tag == "br" else "")
            else:
                self.flush()
            return
        if tag not in INLINE:
            for i in range(len(self.open) - 1, 0, -1):
                name = self.open[i][0]
                if name == "p" or name in CLOSES.get(tag, ()):
                    self.leave(i)
                elif name in HOLDS:
                    break
            self.flush()
            found, node = dict(attrs), len(self.tags)
            named = " ".join(found.get(k) or "" for k in ("class", "id", "role"))
            self.parents.append(self.open[-1][1])
            self.tags.append(tag)
            self.words.append((f"<{tag}>", *re.findall(r"[a-z]+", re.sub(
                r"([a-z])([A-Z])", r"\1 \2", named).lower())))
            label = found.get("data-main") if self.labelled else None
            self.labels.append(self.labels[self.parents[-1]] if label is None else int(label))
            for column in (self.chars, self.links, self.marks):
                column.append(0)
        else:
            node = self.open[-1][1]
        self.open.append((tag, node))
        self.silent += tag in SILENT
        self.linked += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1][0] == tag and tag not in HOLDS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                return self.leave(i)
            if tag in INLINE and self.open[i][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.end_head()
        if not self.silent:
            self.held.append(data)
            if self.linked:
                self.links[self.open[-1][1]] += len(data.strip())

    def features(self, odds: dict[str, float]) -> list[list[float]]:
        """One row per element: its size, density, links and depth, those of its siblings, and
        how its tag and attribute words speak for the main text, with those around it."""
        n = len(self.tags)
        chars, links, marks, nodes, texts = (list(c) for c in (
            self.chars, self.links, self.marks, [1] * n, [c > 0 for c in self.chars]))
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            for column in (chars, links, marks, nodes, texts):
                column[p] += column[i]
        siblings, most, place = [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            p = self.parents[i]
            place[i] = siblings[p]
            siblings[p] += 1
            most[p] = max(most[p], chars[i])
        own = [[odds.get(w, 0.0) for w in ws] for ws in self.words]
        low, high, depth, rows = [0.0] * n, [0.0] * n, [0] * n, []
        for i in range(n):
            p = max(self.parents[i], 0)
            if i:
                depth[i] = depth[p] + 1
                low[i], high[i] = min(low[p], *own[i]), max(high[p], *own[i])
            rows.append([
                chars[i], chars[i] / nodes[i], links[i] / (chars[i] + 1), marks[i] / (chars[i] + 1),
                chars[i] / (chars[0] + 1), self.chars[i], texts[i], chars[i] / (texts[i] + 1),
                depth[i], siblings[p], place[i] / (siblings[p] + 1), chars[i] / (most[p] + 1),
                chars[p] / (chars[0] + 1), links[p] / (chars[p] + 1), siblings[i],
                min(own[i], default=0.0), max(own[i], default=0.0), low[i], high[i], low[p], high[p]])
        return rows

    def main_text(self, scores: list[float]) -> str:
        """Text blocks of the elements that the best consistent choice puts in the main text.

        On the way down from the root an element is outside, then in the main text, then in a
        part that is left out, and never goes back. Of all such choices the one with the highest
        total score is taken.
        """
        n = len(scores)
        outside, inside, left_out = [0.0] * n, list(scores), [0.0] * n
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            outside[p] += max(outside[i], inside[i])
            inside[p] += max(inside[i], left_out[i])
        state = ["inside" if inside[0] > outside[0] else "outside"] * n
        for i in range(1, n):
            above = state[self.parents[i]]
            if above == "outside":
                state[i] = "inside" if inside[i] > outside[i] else "outside"
            else:
                state[i] = "inside" if above == "inside" and inside[i] > left_out[i] else "left out"
        return "\n\n".join(text for node, text in self.blocks if state[node] == "inside")


def lay_out(blocks: list[str], other: list[str], rng: random.Random) -> str:
    """A page with ``blocks`` as its article, and parts made of ``other`` around and inside it."""
    def element(name: str, content: str, main: int) -> str:
        tag, sign, value = re.fullmatch(r"(\w+)([.#]?)(.*)", name).groups()
        attribute = {"": "", ".": f' class="{value}"', "#": f' id="{value}"'}[sign]
        return f'<{tag}{attribute} data-main="{main}">{content}</{tag}>'

    def part() -> str:
        name = rng.choice(AROUND)
        texts = [" ".join(rng.choice(other).split()[:rng.choice((2, 6, 15, 40, 120))])
                 for _ in range(rng.choice((1, 1, 2, 4, 8)))]
        if re.search("nav|menu|bread|related|share|social", name):
            content = "<ul>" + "".join(f'<li><a href="#">{escape(t[:30])}</a></li>' for t in texts) + "</ul>"
        else:
            inner = rng.choice(("p", "div", "li", ""))
            content = "".join(f"<{inner}>{escape(t)}</{inner}>" if inner else escape(t) for t in texts)
        return element(name, content, 0)

    texts = []
    for i, block in enumerate(blocks):
        tag = rng.choice(("p",) * 12 + ("h2", "h3", "blockquote", "div")) if i else \
            rng.choice(("h1", "h1", "h2"))
        texts.append(f"<{tag}>{escape(block)}</{tag}>")
    for _ in range(rng.choice((0, 0, 1, 2))):
        texts.insert(rng.choice((len(texts), rng.randint(1, len(texts)))), part())
    page = [part() for _ in range(rng.randint(0, 4))] + [element(rng.choice(ARTICLE), "".join(texts), 1)] \
        + [part() for _ in range(rng.randint(0, 4))]
    for _ in range(rng.choice((0, 1, 2))):
        page = [f'<div class="{rng.choice(("wrapper", "container", "page", "row"))}">', *page, "</div>"]
    return "<body>" + "".join(page) + "</body>"


class MainText:
    """Word odds and boosted trees for the elements of a page."""

    def __init__(self, pages: list[str], seed: int = 0, layouts: int = 4):
        import numpy as np

        rng, texts = random.Random(seed), []
        for html in pages:
            marked = re.search(r"<(article|main)\b.*?</\1>", html, re.S)
            texts.append([t for _, t in Page(marked[0]).blocks] if marked else [])
        texts = [t for t in texts if t] or [["Title", "A text without an example."]]
        other = [b for t in texts for b in t]
        made = [Page(lay_out(t, other, rng), labelled=True) for t in texts for _ in range(layouts)]
        made += [Page(lay_out(t[:1] + t[1:1 + rng.randint(0, 3)], other, rng), labelled=True)
                 for t in texts]
        counts: dict[str, list[int]] = {}
        for page in made:
            for words, label in zip(page.words, page.labels):
                for word in words:
                    counts.setdefault(word, [1, 1])[label] += 1
        self.odds = {w: float(np.log(b / a)) for w, (a, b) in counts.items()}
        x = np.array([row for page in made for row in page.features(self.odds)], "f8")
        self.trees = BoostedTrees().fit(x, np.array([v for page in made for v in page.labels]))

    @classmethod
    def fitted(cls, odds: dict[str, float], trees: list) -> MainText:
        """A model from the plain values of another one, ``odds`` and ``trees.trees``."""
        model = cls.__new__(cls)
        model.odds, model.trees = odds, BoostedTrees()
        model.trees.trees = trees
        return model

    def extract(self, pages: list[str]) -> list[str]:
        import numpy as np

        parsed = [Page(html) for html in pages]
        rows = [page.features(self.odds) for page in parsed]
        if not rows:
            return []
        scores = self.trees.predict(np.array([r for page in rows for r in page], "f8"))
        ends = np.cumsum([len(page) for page in rows])
        return [page.main_text(scores[e - len(r):e].tolist())
                for page, r, e in zip(parsed, rows, ends)]


def extract_main_text(df: DataFrame, id_col: str, html_col: str = "html",
                      sample: int = SAMPLE_PAGES) -> DataFrame:
    """Replace ``html_col`` by ``text`` (blocks joined by an empty line) and ``n_chars``.

    The trees are fitted on at most ``sample`` different pages with a marked article, those with the
    smallest hashes. If there is none, they only learn page structure, from a made-up article. White
    space inside a block becomes one space. Null or empty pages have an empty text.
    """
    marked = df.filter(F.col(html_col).rlike("<(article|main)[ >]")) \
        .select(F.xxhash64(id_col, html_col).alias("hash"), F.col(html_col).alias("html"))
    hashes = [r[0] for r in marked.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    chosen = marked.filter(F.col("hash") <= max(hashes)).groupBy("hash").agg(F.min("html")).orderBy("hash") \
        .collect() if hashes else []
    model = MainText([html for _, html in chosen])
    shared = df.sparkSession.sparkContext.broadcast((model.odds, model.trees.trees))

    def run(batch):
        texts, model = [], MainText.fitted(*shared.value)
        html = batch.column(html_col)
        for i in range(0, len(html), 500):
            texts += model.extract([h or "" for h in html.slice(i, 500).to_pylist()])
        return [texts]

    return map_arrow(df, run, "text string", drop=[html_col]) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"),
                             "page_id")
