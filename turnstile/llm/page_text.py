"""The main text of web pages.

The site itself tells what is text: word runs that return on half of a host's distinct pages
are boilerplate, and the unique runs between them are the text. Such runs are neighbours with a
long common start in a suffix array. Each part of the pages has an array of its own, sorted by
the first ``RUN`` words, and the counts of equal starts are added up, so no host is ever
sorted, or held, in one place.

Marks on the page are heeded as well. A page that marks its article gives the text inside
that mark, without the menus, notices, adverts, forms and comments nested in it. What surrounds
the article never hides it, whatever its class says. Articles are compared with the host's
other articles only, because they may quote lines that its menus and adverts use.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import mix, word_hashes
from turnstile.operators.joins import join_on_unique_key
from turnstile.session import materialize, run_dir

#: Words that a repeated run has at least. A shorter block counts as a whole.
RUN = 8
#: A repeated run is boilerplate on this share of the host's distinct pages, and on this many
#: pages, or all pages of a host with fewer. Copies of one article are on few of them.
REPEATED_SHARE = 0.5
REPEATED_PAGES = 3
#: Distinct pages of a site from which on repeated runs are also cut from marked articles.
ARTICLE_PAGES = 20
#: Characters of pages whose suffixes are sorted together.
SORTED_TOGETHER = 4_000_000
#: Rows of a table that is sent to every task instead of moving the texts.
SENT_ROWS = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start or end ends a block of text.
BLOCKS = frozenset(
    """address article aside blockquote body dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    """aside button dialog footer head header iframe menu nav noscript object script
    search select style svg template textarea title""".split()
)
#: Words in a class, id or role that mark the same things on other elements. Such elements,
#: and forms, can also hold the whole article.
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form masthead menu modal
    nav navbar navigation newsletter notice notices popup promo promoted related respond
    search share sharing sidebar signup social sponsored subscribe toolbar widget""".split()
)
#: Words that may stand beside them in one name, as in ``ad-box`` or ``comment_list``. Any other
#: word changes the meaning: ``ad-free`` and ``share-price-table`` hold main text.
BESIDE = frozenset(
    """area block body bottom box bar container content form global group header holder inner
    item items left links list main outer page panel primary right secondary section site slot
    thread top unit wrap wrapper""".split()
)
#: Whole class names of reader comments. As an id they are headings of an article's parts.
READERS = frozenset("discussion replies responses".split())
_MARKED = r"(?i)<(article|main)[\s>/]|role\s*=\s*[\"']?main|itemprop\s*=\s*[\"']?articlebody"
_SPACE = re.compile(r"\s+")


def _sets_aside(marks: dict[str, str]) -> bool:
    """Whether a class, id or role names something other than main text."""
    for name in " ".join(marks.get(k, "") for k in ("class", "id", "role")).lower().split():
        parts = {part for part in re.split(r"[_-]+|\d+", name) if len(part) > 1}
        if not parts.isdisjoint(ASIDE_WORDS) and parts <= ASIDE_WORDS | BESIDE:
            return True
    return not READERS.isdisjoint(marks.get("class", "").lower().split())


class _Reader(HTMLParser):
    """Collects blocks of text. A block is a list of pieces: the marked articles around the
    piece, the elements around it that a word or form sets aside, and its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, tuple, tuple]] = []  # tag, and the state before it
        self.blocks: list[list[tuple[tuple, tuple, str]]] = []
        self.pieces: list[tuple[tuple, tuple, str]] = []
        self.hidden = False
        self.articles: tuple[int, ...] = ()
        self.asides: tuple[int, ...] = ()
        self.around: list[tuple[int, ...]] = []  # what is set aside around or at each article
        self.elements = 0

    def _end_block(self) -> None:
        if self.pieces:
            self.blocks.append(self.pieces)
        self.pieces = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        marks = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "hidden")}
        main = tag in ("article", "main") or marks.get("role") == "main" or marks.get("itemprop", "").lower() == "articlebody"
        self.open.append((tag, self.hidden, self.articles, self.asides))
        # The header of an article holds its title; page headers are outside.
        self.hidden |= (tag in ASIDE and not (tag == "header" and self.articles)) or "hidden" in marks
        self.elements += 1
        if tag == "form" or (tag not in ("html", "body") and _sets_aside(marks)):
            self.asides += (self.elements,)
        if main and not self.hidden:
            self.articles += (len(self.around),)
            self.around.append(self.asides)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                _, self.hidden, self.articles, self.asides = self.open[at]
                del self.open[at:]
                return

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append((self.articles, self.asides, data))

    def close(self):
        super().close()
        self._end_block()

    def main_article(self) -> int | None:
        """The marked article with the most text of its own, without what is set aside in it."""
        sizes = [0] * len(self.around)
        for block in self.blocks:
            for articles, asides, text in block:
                for article in articles:
                    if asides == self.around[article]:
                        sizes[article] += len(text.strip())
        return sizes.index(max(sizes)) if any(sizes) else None


def page_blocks(html: str | None) -> list[str]:
    """The blocks of a page's article, or of the whole page without the parts that are
    marked as something else. White space within a block is one space.

    Of several marked articles, the one with the most text decides: an element that is or
    contains it is not set aside for a word in its class or for being a form. Other
    articles count unless such an element of their own sets them aside."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    article = reader.main_article()
    around = set() if article is None else set(reader.around[article])
    blocks = (
        "".join(text for articles, asides, text in block if around.issuperset(asides) and (articles or article is None))
        for block in reader.blocks
    )
    return [text for text in (_SPACE.sub(" ", b).strip() for b in blocks) if text]


def _starts(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place in the pages' blocks where a run can start: the page's index, a hash of the
    run's words, their number, and the place among the page's words. A run stays in its block."""
    sizes = np.array([len(p) for p in pages], np.int64)
    block, words = word_hashes([b for p in pages for b in p])
    page = np.repeat(np.arange(len(pages)), sizes)[block]
    ends = np.searchsorted(block, block, side="right")
    first = np.searchsorted(block, block)
    run = np.minimum(RUN, ends - first)
    places = np.arange(len(words))
    padded = np.r_[words, np.zeros(RUN, np.uint64)]
    joined = run.astype(np.uint64)
    for i in range(RUN):
        joined += np.where(places + i < ends, padded[i : i + len(words)], np.uint64(0)) * np.uint64(2 * i + 1)
    whole = places + run <= ends
    return page[whole], mix(joined[whole]).view(np.int64), run[whole], (places - np.searchsorted(page, page))[whole]


def _run_counts(share: float):
    """For ``mapInArrow``: the runs of a part of the pages with the number of distinct pages
    that hold them, if these are at least ``share`` of their site's pages in that part.

    A part's suffixes are sorted by site and first words, so equal runs are neighbours.
    """

    def count(sites: list[int], pages: list[list[str]]) -> pa.RecordBatch:
        keys, site = np.unique(np.array(sites, np.int64), return_inverse=True)
        page, head, _, _ = _starts(pages)
        order = np.lexsort((page, head, site[page]))
        page, head = page[order], head[order]
        owner = site[page]
        new_run = np.r_[True, (head[1:] != head[:-1]) | (owner[1:] != owner[:-1])][: len(page)]
        new_page = new_run | np.r_[True, page[1:] != page[:-1]][: len(page)]
        at = np.flatnonzero(new_run)
        on = np.add.reduceat(new_page.astype(np.int64), at) if len(at) else at
        often = on >= share * np.bincount(site)[owner[at]]
        at, on = at[often], on[often]
        return pa.RecordBatch.from_arrays([pa.array(keys[owner[at]]), pa.array(head[at]), pa.array(on)], ["site", "head", "on"])

    def run(batches):
        sites, pages, size = [], [], 0
        for batch in batches:
            for site, blocks in zip(batch.column("site").to_pylist(), batch.column("blocks")):
                sites.append(site)
                pages.append(blocks.as_py())
                size += sum(map(len, pages[-1]))
                if size > SORTED_TOGETHER:
                    yield count(sites, pages)
                    sites, pages, size = [], [], 0
        if pages:
            yield count(sites, pages)

    return run


def _small(df: DataFrame) -> DataFrame:
    """``df``, sent to every task if it is small, so that the texts it is joined to stay in place."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def _without_repeats(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the ``blocks`` without the word runs that return on many
    distinct pages of a site.

    A run on half of a site's pages is on half of them in at least one part of the table, however
    it is divided. Only runs that pass this test in some part are counted over all pages.
    """
    spark = pages.sparkSession
    site = F.xxhash64("host", "marked")
    pages = pages.withColumns({"site": site, "page": F.xxhash64("blocks"), "row": F.monotonically_increasing_id()}).drop("host")
    path = f"{run_dir(spark, 'page_text')}/blocks"
    pages.write.option("compression", "zstd").parquet(path)
    pages = spark.read.schema(pages.schema).parquet(path)

    distinct = materialize(pages.groupBy("site", "page").agg(F.min("row").alias("first"), F.count("*").alias("copies")))
    copies = distinct.where("copies > 1").select("site", "page", "first")
    once = pages.join(_small(copies), ["site", "page"], "left").where("first is null or first = row").select("site", "blocks")
    found = materialize(once.mapInArrow(_run_counts(REPEATED_SHARE), "site long, head long, on long").select("site", "head").distinct())
    counts = once.mapInArrow(_run_counts(0), "site long, head long, on long").join(_small(found), ["site", "head"])
    of = distinct.groupBy("site").agg(F.count("*").alias("of"))
    least = F.greatest(F.col("of") * REPEATED_SHARE, F.least(F.col("of"), F.lit(REPEATED_PAGES)))
    repeated = counts.groupBy("site", "head").agg(F.sum("on").alias("on")).where("on > 1").join(of, "site").where(F.col("on") >= least)
    # Runs on half of a site's pages are at most twice as many as the words of its mean page.
    runs = materialize(repeated.groupBy("site").agg(F.collect_list("head").alias("heads"), F.first("of").alias("of")))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [
                    "\n\n".join(_unique_blocks(blocks, heads, marked, of) if heads else blocks)
                    for blocks, heads, marked, of in zip(*(part.column(c).to_pylist() for c in ("blocks", "heads", "marked", "of")))
                ]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    if runs.select(F.coalesce(F.sum(F.size("heads")), F.lit(0))).first()[0] <= SENT_ROWS:
        pages = pages.join(F.broadcast(runs), "site", "left")
    else:
        pages = join_on_unique_key(pages, runs.withColumnRenamed("site", "_site"), "site", "_site", "left")
    return pages.select("page_id", "url", "blocks", "heads", "marked", "of").mapInArrow(cut, "page_id long, url string, text string")


def _unique_blocks(blocks: list[str], heads: list[int], marked: bool, of: int) -> list[str]:
    """The blocks without the runs in ``heads``, found on a site of ``of`` distinct pages.

    The marks of an article are the stronger sign: it only loses runs on a site with enough
    pages to tell, and stays whole if it would lose most of its words, as copies of an article do."""
    if marked and of < ARTICLE_PAGES:
        return blocks
    _, found, run, place = _starts([blocks])
    hit = np.isin(found, np.array(heads, np.int64))
    gone = {int(p) + i for p, n in zip(place[hit], run[hit]) for i in range(n)}
    words = [re.findall(r"[^\x20\x09-\x0D]+", block) for block in blocks]
    if not gone or (marked and 2 * len(gone) > sum(map(len, words))):
        return blocks
    kept, at = [], 0
    for block, own in zip(blocks, words):
        rest = [w for i, w in enumerate(own, at) if i not in gone]
        at += len(own)
        if rest:
            kept.append(block if len(rest) == len(own) else " ".join(rest))
    return kept


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of
    ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line. A null or empty page, or one without main text, has
    an empty text. Pages lose what at least half of their host's distinct pages repeat (see
    ``REPEATED_SHARE`` and, for pages that mark an article, ``ARTICLE_PAGES``); exact copies of a
    page count as one. Pages with and without a marked article are compared separately. Repeated
    rows keep a row each. A page is parsed as a whole, however long, so a task needs several times
    the size of its largest page.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))

    def read(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                blocks = [page_blocks(h) for h in part.column("html").to_pylist()]
                kept = ["page_id", "url", "host", "marked"]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(blocks, pa.list_(pa.string()))], [*kept, "blocks"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    filled = pages.where(F.length("html") > 0).withColumns({"host": host, "marked": F.col("html").rlike(_MARKED)})
    blocks = filled.mapInArrow(read, "page_id long, url string, host string, marked boolean, blocks array<string>")
    empty = pages.where(F.length("html") == 0).select("page_id", "url", F.lit("").alias("text"))
    return _without_repeats(blocks).unionByName(empty).withColumn("n_chars", F.length("text").cast("long"))
