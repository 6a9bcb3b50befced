"""Main text of web pages, by a path that the pages of a host agree on.

Pages of one site share a template.  Each page scores its containers by the
text they hold; scores are added up per host for every generalised path of
tags and classes; and each page is then read again at its host's best path.
One odd page so cannot be misled by a long sidebar of its own.  The path only
finds the article: its title, introduction and other parts are read with it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      |<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
      |<[!?/][^>]*>""", re.S | re.I | re.X)
UNFINISHED = re.compile(r"<[a-z!?/][^<>]*\Z", re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""", re.I)

CONTAINERS = set("html body main article section div td table ul ol dl blockquote center figure details fieldset".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr th pre hr br address caption figcaption summary option header "
                          "footer nav aside form menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = BLOCKS - {"br"}
#: Elements that never hold an article.
BESIDES = set("nav aside footer form menu dialog button select head".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert form".split())
#: Words in a class or id that mark what stands around an article.
AROUND = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
             "breadcrumb breadcrumbs footer sidebar widget related recommended cookie cookies consent gdpr notice notices alert "
             "popup modal overlay newsletter subscribe signup share sharing social pagination pager login search toolbar".split())
REMARKS = set("comment comments respond reply replies disqus discussion".split())
HEADER = {"header", "masthead"}
#: Parts of a class that tell what stands beside an element, as in has-sidebar.
BESIDE_IT = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")


@dataclass
class Node:
    tag: str
    path: str
    parent: int
    kept: bool
    in_article: bool = False
    size: int = 0
    doubt: str = ""


@dataclass
class Page:
    """Containers in page order, and each text with the container it lies in and whether it is in an h1."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", "", -1, True)])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)

    def scores(self) -> dict[str, float]:
        """Text outside links by path; a container counts half of what its children hold."""
        out = defaultdict(float)
        for node in self.nodes:
            if node.kept and node.size:
                out[node.path] += node.size
                if node.parent >= 0:
                    out[self.nodes[node.parent].path] += node.size / 2
        return out

    def above(self, k: int) -> list[int]:
        """The container and all around it, innermost first."""
        out = [k]
        while self.nodes[out[-1]].parent >= 0:
            out.append(self.nodes[out[-1]].parent)
        return out

    def around(self, some: set[int]) -> int:
        """The innermost container that holds all of ``some``."""
        return max(set.intersection(*(set(self.above(k)) for k in some)))

    def inside(self, tops: set[int]) -> list[bool]:
        out = []
        for k, node in enumerate(self.nodes):
            out.append(node.kept and (k in tops or node.parent >= 0 and out[node.parent]))
        return out

    def text(self, path: str) -> str:
        """The whole article that the containers at ``path`` belong to.

        It is the article or main element around them, or else what holds
        them all.  A title that stands outside is taken in with what lies
        between, or alone if only the body holds both.
        """
        tops, in_articles = set(), False
        for k in (k for k, node in enumerate(self.nodes) if node.kept and node.path == path):
            above = self.above(k)
            articles = [j for j in above if self.nodes[j].tag == "article"]
            in_articles |= bool(articles)
            tops.add((articles or [j for j in above if self.nodes[j].tag == "main"] or [k])[-1])
        if not tops:
            return ""
        if len(tops) > 1 and not in_articles:
            tops = {self.around(tops)}
        inside, alone = self.inside(tops), False
        titles = [node for node, text, title in self.texts if title and text.strip()]
        if titles and not any(inside[k] for k in titles):
            both = self.around({*tops, titles[0]})
            if self.nodes[both].in_article or not in_articles and self.nodes[both].tag not in ("", "html", "body"):
                inside = self.inside({both})
            else:
                alone = not in_articles
        return " ".join("".join(text for node, text, title in self.texts if inside[node] or alone and title).split())

    def settle(self) -> None:
        """Drops the containers in doubt, unless they hold the article itself, and all texts in dropped ones."""
        held = [node.size for node in self.nodes]
        for k in range(len(held) - 1, 0, -1):
            held[self.nodes[k].parent] += held[k]
        articles, titles = set(), set()
        for k, node in enumerate(self.nodes):
            if node.kept and (node.tag == "main" or node.tag == "article" and 10 * held[k] >= held[0] > 0):
                articles.update(self.above(k))
        for k in {node for node, _, title in self.texts if title}:
            above = self.above(k)
            if all(self.nodes[j].doubt != "header" for j in above):
                titles.update(above)
        for k, node in enumerate(self.nodes[1:], 1):
            most = 2 * held[k] > held[0] and not (articles or titles) or 10 * held[k] > 9 * held[0]
            holds = {"": True, "header": k in articles or most, "remarks": k in titles,
                     "around": k in articles or k in titles or most}
            node.kept = node.kept and self.nodes[node.parent].kept and holds[node.doubt]
        self.texts = [t for t in self.texts if self.nodes[t[0]].kept]


def attributes_of(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(text)}


def read_page(html: str | None) -> Page:
    """Splits a page into containers and texts; unclosed and cut-off markup is allowed."""
    page, html = Page(), UNFINISHED.sub("", html or "")
    stack, links, at, title = [0], 0, 0, False

    def add(text: str) -> None:
        node = page.nodes[stack[-1]]
        if text and node.kept:
            text = unescape(text)
            page.texts.append((stack[-1], text, title))
            node.size += 0 if links else len(text.strip())

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        top = page.nodes[stack[-1]]
        if tag == "a":
            links = 0 if token["end"] else 1
        title |= tag == "h1" and not token["end"]
        if tag in BLOCKS and top.kept:
            page.texts.append((stack[-1], " ", title))
        if tag in BLOCKS and tag != "br":
            title = tag == "h1" and not token["end"]
        if token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if page.nodes[stack[k]].tag == tag:
                    del stack[k:]
                    break
            continue
        if top.tag == "p" and tag in ENDS_PARAGRAPH:
            stack.pop()
            top = page.nodes[stack[-1]]
        if tag in VOID:
            continue
        found = attributes_of(token["attributes"]) if token["attributes"].strip() else {}
        names = re.sub("([a-z])([A-Z])", r"\1-\2", f"{found.get('class', '')} {found.get('id', '')}").lower()
        names = set(re.findall("[a-z]+", BESIDE_IT.sub(" ", names)))
        kept = top.kept and not besides(tag, names, found)
        doubt = in_doubt(tag, names, top.in_article) if kept else ""
        if tag in CONTAINERS or not kept or doubt:
            names = re.sub(r"\d+", "#", ".".join(sorted(found.get("class", "").lower().split())))
            page.nodes.append(Node(tag, f"{top.path}>{tag}.{names}", stack[-1], kept, top.in_article or tag in ("article", "main"), doubt=doubt))
            stack.append(len(page.nodes) - 1)
    add(html[at:])
    page.settle()
    return page


def besides(tag: str, names: set[str], attributes: dict[str, str]) -> bool:
    """Whether an element is no part of an article: menus, forms, marked adverts and what is hidden."""
    if tag in ("html", "body", "main"):
        return False
    if tag in BESIDES or attributes.get("role", "").lower() in ROLES or "hidden" in attributes:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", "")) or attributes.get("aria-hidden") == "true":
        return True
    return tag == "article" and bool(names & ({"ad", "ads", "advert", "promo", "sponsored"} | REMARKS))


def in_doubt(tag: str, names: set[str], in_article: bool) -> str:
    """What the names of an element say it is, if no article: they may as well describe a layout around one."""
    if tag in ("html", "body", "main", "article"):
        return ""
    if names & REMARKS:
        return "remarks"
    if names & AROUND:
        return "around"
    return "header" if not in_article and (tag == "header" or names & HEADER) else ""


def main_text(html: str | None, host_path: str | None) -> str:
    """The text at the host's path, or at the page's own best one where that holds ten times more."""
    page = read_page(html)
    scores = page.scores()
    if not scores:
        return ""
    best = max(scores, key=lambda p: (scores[p], p))
    return page.text(host_path if 10 * scores.get(host_path, 0) >= scores[best] else best)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path with the highest sum of scores over all pages of each host."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            votes = defaultdict(float)
            for host, html in zip(rows["host"], rows["html"]):
                for path, score in read_page(html).scores().items():
                    votes[host, path] += score
            yield pd.DataFrame([(*k, v) for k, v in votes.items()], columns=["host", "path", "score"])

    votes = pages.select("host", "html").mapInPandas(vote, "host string, path string, score double")
    return votes.groupBy("host", "path").agg(F.sum("score").alias("score")).groupBy("host").agg(
        F.max_by("path", F.struct("score", "path")).alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes one space, and
    blocks follow each other in page order.  A null or empty page gives an
    empty text.  Pages without a url vote together.  Other columns are not read.
    """
    work = Workspace(pages.sparkSession, "extraction")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = work.keep(host_paths(pages), "paths")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["page_id", "url"]].assign(text=[main_text(h, p) for h, p in zip(rows["html"], rows["path"])])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.join(paths, "host", "left").select("page_id", "url", "html", "path").mapInPandas(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
