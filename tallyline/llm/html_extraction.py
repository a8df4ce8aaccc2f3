"""The main text of web pages, found by boosted trees over the nodes of each page.

Blocks of text and the elements around them are nodes. Trees learnt from pages with known main text say for each
node how likely it belongs to that text or holds some of it. A page is then decoded as a whole: an element that is left out
takes all its contents along, and one that is kept needs contents worth keeping, whichever choice has more in its favour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.page_samples import MAIN, sample_page

# Comments, tags with their attributes, and other markup; also where the page ends in the middle of it.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z",
    re.S,
)
# Elements whose contents are no text of the page.
SKIPPED = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I)
    for tag in "script style title textarea noscript iframe noembed noframes template svg select datalist object canvas audio video".split()
}
# Elements that are nodes, in groups that mean much the same.
GROUPS = [
    "article main", "div section center details summary", "p blockquote pre figcaption address", "h1 h2 h3 h4 h5 h6 hgroup", "ul ol li dl dt dd",
    "nav menu", "header", "footer", "aside", "form fieldset legend label button dialog output", "table thead tbody tfoot tr td th caption", "figure hr",
]
GROUP_OF = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
TEXT = len(GROUPS)
# Words in classes, ids and roles that tell what an element is for.
PURPOSES = [
    "article articles content contents post entry story body text main prose hentry blog",
    "nav navbar navigation menu menus topnav breadcrumb breadcrumbs tabs tab pagination pager links skip",
    "header masthead banner logo topbar top head brand",
    "footer foot copyright legal bottom colophon imprint contentinfo",
    "sidebar side aside widget widgets complementary rail related recommended recommendations popular trending teaser teasers more outbrain taboola",
    "ad ads adv advert adverts advertisement advertising adsense adsbygoogle sponsor sponsored sponsors promo promotion promoted dfp",
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription paywall toast dialog alertdialog disclaimer warning",
    "comment comments disqus reply replies respond response responses discussion reader readers feedback",
    "share sharing social follow tags toolbar like likes buttons",
    "form search searchform searchbox login signin signup register contact subscribe input",
    "hidden none invisible offscreen",
]
PURPOSE_OF = {word: 1 << i for i, words in enumerate(PURPOSES) for word in words.split()}
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|style|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An element of a kind on the left ends an open one on the right, but not beyond those named last.
ENDED = {"li": ("li", "ul ol menu")} | dict.fromkeys(("dt", "dd"), ("dt dd", "dl")) | dict.fromkeys(("td", "th"), ("td th", "table")) | {"tr": ("tr td th", "table")}
# End tags don't reach beyond the cell that they stand in.
CELLS = {"td", "th", "table", "caption"}
# Elements nested deeper belong to the last one that counts, with all their text.
DEEPEST = 400
# Characters of pages that are decoded at a time.
SLICE_CHARS = 4_000_000


@lru_cache(100_000)
def purposes(attributes: str) -> int:
    """The purposes that an element's attributes name, as bits."""
    found = 0
    for match in ATTRIBUTES.finditer(attributes):
        value = match[1] or match[2] or match[3]
        for word in WORD.findall(match[0] if value is None else value):
            found |= PURPOSE_OF.get(word.lower(), 0)
    return found


@dataclass
class Nodes:
    """The nodes of several pages in the order in which they begin; each page has a root of its own.

    ``rows`` has for each: parent, group, purposes, those of all around it too, groups around it, depth, place among
    its siblings, characters, characters in links, full stops and commas. ``ends`` tells where the next node after all its contents stands.
    """

    rows: list[tuple] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def add(self, parent: int, group: int, named: int, place: int, text: str | None = None, linked: int = 0) -> int:
        above = self.rows[parent] if parent >= 0 else (0, 0, 0, 0, 0, -1)
        signs = (len(text), linked, text.count(".") + text.count(",")) if text else (0, 0, 0)
        self.rows.append((parent, group, named, above[3] | named, above[4] | 1 << group, above[5] + 1, place, *signs))
        self.texts.append(text)
        self.ends.append(len(self.rows))
        return len(self.rows) - 1

    def read(self, page: str) -> None:
        """Add the nodes of a page."""
        root = self.add(-1, 1, 0, 0)
        self.roots.append(root)
        names, open_nodes, children = [""], [root], [0]
        parts: list[str] = []
        at = linked = link_depth = 0

        def end_text() -> None:
            nonlocal linked
            if parts and (text := " ".join("".join(parts).split())):
                self.add(open_nodes[-1], TEXT, 0, children[-1], text, min(linked, len(text)))
                children[-1] += 1
            parts.clear()
            linked = 0

        def close(depth: int) -> None:
            """End all elements from a depth on."""
            nonlocal link_depth
            for node in open_nodes[depth:]:
                self.ends[node] = len(self.rows)
            del names[depth:], open_nodes[depth:], children[depth:]
            link_depth = link_depth if link_depth <= depth else 0

        def opened(tags: str, beyond: set[str]) -> int:
            """The depth of the innermost open element of some tags; 0 if there is none."""
            for depth in range(len(names) - 1, 0, -1):
                if names[depth] in tags:
                    return depth
                if names[depth] in beyond:
                    break
            return 0

        def add_text(text: str) -> None:
            nonlocal linked
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if link_depth else 0

        while match := MARKUP.search(page, at):
            if match.start() > at:
                add_text(page[at : match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag in SKIPPED:
                if not match[1]:
                    end = SKIPPED[tag].search(page, at)
                    at = end.end() if end else len(page)
            elif tag == "a":
                link_depth = 0 if match[1] else len(names)
            elif tag == "br":
                parts.append(" ")
            elif tag in GROUP_OF:
                end_text()
                if match[1]:
                    if depth := opened((tag,), CELLS - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag}):
                        close(depth)
                    continue
                if names[-1] == "p":
                    close(len(names) - 1)
                if tag in ENDED:
                    ended, beyond = ENDED[tag]
                    while depth := opened(ended.split(), set(beyond.split())):
                        close(depth)
                node = self.add(open_nodes[-1], GROUP_OF[tag], purposes(match[3]) if match[3] else 0, children[-1])
                children[-1] += 1
                if tag != "hr" and len(names) < DEEPEST:
                    names.append(tag)
                    open_nodes.append(node)
                    children.append(0)
        add_text(page[at:])
        end_text()
        close(0)

    def features(self) -> np.ndarray:
        """What the trees see of each node: its own signs, those of its contents, its siblings and its surroundings."""
        parent, group, named, named_around, groups_around, depth, place, chars, linked, stops = np.array(self.rows, np.int64).reshape(-1, 10).T
        ends, count = np.array(self.ends), np.arange(len(self.rows))
        inside = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[ends] - total[count]
        page = np.searchsorted(self.roots, count, "right") - 1
        root = np.array(self.roots)[page]
        size, links, signs, blocks = inside(chars), inside(linked), inside(stops), inside(group == TEXT)
        before = np.concatenate([[0], np.cumsum(chars)])[:-1]
        before = before - before[root]
        up = np.maximum(parent, 0)
        siblings = np.bincount(up, minlength=len(up))[up]
        alike = np.unique(up * (TEXT + 1) + group, return_inverse=True, return_counts=True)
        # The text before and after a node among its siblings.
        order = np.lexsort((place, up))
        beside = np.zeros((2, len(up)))
        same = up[order][1:] == up[order][:-1]
        beside[0, order[1:]] = np.where(same, size[order[:-1]], 0)
        beside[1, order[:-1]] = np.where(same, size[order[1:]], 0)
        numbers = [
            np.log1p(size), links / np.maximum(size, 1), 100 * signs / np.maximum(size, 1), np.log1p(size / np.maximum(blocks, 1)), np.log1p(blocks),
            size / np.maximum(size[root], 1), before / np.maximum(size[root], 1), depth, place, siblings, alike[2][alike[1]] / np.maximum(siblings, 1),
            np.log1p(size[up] / np.maximum(siblings, 1)), links[up] / np.maximum(size[up], 1), np.log1p(beside[0]), np.log1p(beside[1]), size / np.maximum(size[up], 1),
        ]
        bits = [(x[:, None] >> np.arange(n)) & 1 for x, n in ((1 << group, TEXT + 1), (groups_around, TEXT), (named, len(PURPOSES)), (named_around, len(PURPOSES)))]
        return np.concatenate([np.stack(numbers, 1), *bits], 1)


@dataclass
class BoostedTrees:
    """Trees as arrays, one row each: the feature that a node asks for, the threshold, and its two children; leaves lead to themselves."""

    asked: np.ndarray
    most: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @staticmethod
    def parse(text: str, weights: list[float]) -> BoostedTrees:
        """Read the description that Spark gives of an ensemble."""
        trees, path = [], []
        for line in text.splitlines()[1:]:
            said = line.strip()
            if said.startswith("Tree"):
                trees.append([])
                path = [(-1, 0)]
            elif said.startswith("If"):
                number, threshold = re.search(r"feature (\d+) <= (\S+)\)", said).groups()
                above, side = path.pop()
                trees[-1].append([int(number), float(threshold), 0, 0, 0.0])
                node = len(trees[-1]) - 1
                if above >= 0:
                    trees[-1][above][2 + side] = node
                path += [(node, 1), (node, 0)]
            elif said.startswith("Predict"):
                above, side = path.pop()
                node = len(trees[-1])
                trees[-1].append([0, np.inf, node, node, float(said.split(":")[1]) * weights[len(trees) - 1]])
                if above >= 0:
                    trees[-1][above][2 + side] = node
        size = max(map(len, trees))
        table = np.array([t + [[0, np.inf, 0, 0, 0.0]] * (size - len(t)) for t in trees])
        return BoostedTrees(table[..., 0].astype(int), table[..., 1], table[..., 2:4].astype(int), table[..., 4])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Half the log-odds of each row."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for asked, most, children, values in zip(self.asked, self.most, self.children, self.values, strict=True):
            node = np.zeros(len(features), int)
            while len(moving := np.flatnonzero(np.isfinite(most[node]))):
                at = node[moving]
                node[moving] = children[at, (features[rows[moving], asked[at]] > most[at]).astype(int)]
            total += values[node]
        return total


def decode(nodes: Nodes, scores: np.ndarray) -> list[str]:
    """The main text of each page: the nodes with the greatest sum of scores of which none is kept in one left out."""
    best, parents = scores.tolist(), [row[0] for row in nodes.rows]
    for i in range(len(best) - 1, -1, -1):
        if best[i] > 0 and parents[i] >= 0:
            best[parents[i]] += best[i]
    kept, texts = [False] * len(best), []
    for root, end in zip(nodes.roots, [*nodes.roots[1:], len(best)], strict=True):
        found = []
        for i in range(root, end):
            kept[i] = best[i] > 0 and (i == root or kept[parents[i]])
            if kept[i] and nodes.texts[i]:
                found.append(nodes.texts[i])
        texts.append(" ".join(found))
    return texts


def labelled_nodes(pages: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the nodes of sample pages, and whether each is or holds main text."""
    nodes = Nodes()
    for page in pages:
        nodes.read(page)
    main = np.array([bool(text) and MAIN in text for text in nodes.texts])
    nodes.rows = [(*row[:7], row[7] - (text or "").count(MAIN), *row[8:]) for row, text in zip(nodes.rows, nodes.texts, strict=True)]
    total = np.concatenate([[0], np.cumsum(main)])
    return nodes.features(), total[nodes.ends] > total[np.arange(len(main))]


def fit_extractor(spark: SparkSession, pages: int = 1200, trees: int = 20) -> BoostedTrees:
    """Learn from a number of sample pages, which alone bounds the work."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, main = labelled_nodes(map(sample_page, batch["id"].to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(features.tolist()), pa.array(main.astype(float))], ["signs", "label"])

    rows = spark.range(0, pages, 1, 4).mapInArrow(sample, "signs array<double>, label double")
    learner = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.4, seed=1, featuresCol="features", labelCol="label")
    labelled = rows.select(array_to_vector("signs").alias("features"), "label").persist()
    try:
        model = learner.fit(labelled)
    finally:
        labelled.unpersist()
    return BoostedTrees.parse(model.toDebugString, model.treeWeights)


def main_text(pages: DataFrame, trees: BoostedTrees, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col`` in place of the HTML.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one. NULL and
    empty pages, and pages without an article, have an empty text. Repeated rows are read each; an empty table gives no rows. A
    column that is already called like ``text_col`` gives way to the text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = np.cumsum(batch["html size"].to_numpy()) // SLICE_CHARS
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(slices)) + 1):
                if len(part):
                    rows, nodes = batch.slice(part[0], len(part)), Nodes()
                    for page in rows["html source"].to_pylist():
                        nodes.read(page)
                    texts = decode(nodes, shared.value.score(nodes.features()))
                    yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(texts, pa.string())], [*kept, text_col])

    source = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(*kept, source.alias("html source"), F.length(source).cast("long").alias("html size"))
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema
    return rows.mapInArrow(extract, schema)
