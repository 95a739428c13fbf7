"""Main text of web pages: blocks are classified by their words, then short ones by their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import read_table, with_long_id

# Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that for it with as on by this be at from or are was "
    "le la les de des du et en un une que qui dans pour par sur est pas au avec "
    "der die das und ist von den mit zu für auf ein eine nicht im dem sich auch als "
    "el los las del y que se con una para no es por lo su".split()
)
SECTION_TAGS = frozenset("article main section aside nav header footer form".split())
BLOCK_TAGS = SECTION_TAGS | frozenset(
    "p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody caption blockquote pre figure "
    "figcaption body hr address details summary fieldset".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold article text, and class or id words that name such parts of a page. The words
# and forms only count while enough text stands outside them: wrappers of whole pages carry them too.
OUTSIDE_TAGS = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe svg dialog".split()
)
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer comment comments reply replies discussion disqus cookie cookies consent notice "
    "newsletter subscribe signup login share sharing social related popup modal widget".split()
)
READER_NAMES = frozenset("comment comments reply replies discussion disqus".split())
LEAST_FREE = 0.2
LONG_BLOCK = 70
STOP_DENSITY = 0.2
LINK_DENSITY = 0.5
# Share of stop words in a page's text from which its language is taken to be one of theirs.
KNOWN_LANGUAGE = 0.08
# Chinese, Japanese and Korean signs, and the scripts of Thailand, Laos, Burma and Cambodia.
DENSE_SCRIPT = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text with their link text, section and surroundings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, frozenset, frozenset]] = []
        self.blocks: list[dict] = []
        self.parts: list[str] = []
        self.linked = 0
        self.sections = 0
        self.links = 0
        self.article = 0

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            # Unknown sections such as `<![x]>` are skipped, as browsers do.
            return self.parse_bogus_comment(i)

    def _here(self) -> tuple[str, bool, int, frozenset, frozenset]:
        return self.open[-1] if self.open else ("", False, 0, frozenset(), frozenset())

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, outside, section, names, around = self._here()
            self.blocks.append(
                {
                    "text": text, "outside": outside, "section": section, "linked": self.linked,
                    "article": self.article > 0, "names": names, "around": around,
                }
            )
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag in OUTSIDE_TAGS:
            self.finish()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, outside, section, names, around = self._here()
        words = re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        # A header inside an article holds its title; elsewhere it belongs to the site.
        site_header = tag == "header" and not self.article
        told = OUTSIDE_NAMES.intersection(words) | ({"form"} if tag == "form" else set())
        if tag in ("article", "main") and not told:
            # What an article stands in is kept apart from what stands in the article.
            names, around = frozenset(), around | names
        elif told and tag not in ("html", "body", "article", "main"):
            names = names | told
        if tag in SECTION_TAGS:
            self.sections += 1
            section = self.sections
        self.open.append((tag, outside or tag in OUTSIDE_TAGS or site_header, section, names, around))
        self.links += tag == "a"
        self.article += tag in ("article", "main")

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS or tag in OUTSIDE_TAGS:
            self.finish()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                for closed, *_ in self.open[depth:]:
                    self.links -= closed == "a"
                    self.article -= closed in ("article", "main")
                del self.open[depth:]
                return
            # An end tag inside a section does not close anything outside it.
            if self.open[depth][0] in SECTION_TAGS and tag not in SECTION_TAGS and tag not in ("body", "html"):
                return

    def handle_data(self, data):
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def _is_long(text: str) -> bool:
    """Long enough to be judged by its words. A sign of a script without spaces counts as three letters."""
    return len(text) + 2 * len(DENSE_SCRIPT.findall(text)) >= LONG_BLOCK


def _stop_share(text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def _first_pass(block: dict, known_language: bool) -> bool | None:
    """True for text, False for boilerplate, None when the block alone does not tell.

    In other languages than those of the stop words, length and links decide.
    """
    text = block["text"]
    if block["linked"] > LINK_DENSITY * len(text):
        return None if block["article"] else False
    if not _is_long(text):
        return None
    return True if block["article"] or not known_language or _stop_share(text) >= STOP_DENSITY else None


def _settle_names(blocks: list[dict], decided: list[bool | None]) -> None:
    """Mark blocks under telling names as outside, save for names that enclose nearly all text of the page."""
    texts = [block for block, label in zip(blocks, decided) if label and not block["outside"]]

    def free() -> int:
        return sum(len(block["text"]) for block in texts if not block["names"] | block["around"])

    def marked(by_readers: bool) -> list[dict]:
        found = [block for block in texts if block["names"] | block["around"]]
        return [block for block in found if by_readers or READER_NAMES.isdisjoint(block["names"] | block["around"])]

    while held := marked(by_readers=not free()):
        if free() >= LEAST_FREE * (free() + sum(len(block["text"]) for block in held)):
            break
        if any(block["around"] and not block["names"] for block in held):
            for block in blocks:
                block["around"] = frozenset()
            continue
        sizes: dict[str, int] = {}
        for block in held:
            for name in block["names"] | block["around"]:
                sizes[name] = sizes.get(name, 0) + len(block["text"])
        # Readers' remarks come last, then the name over most text goes first.
        lifted = max(sorted(sizes), key=lambda name: (name not in READER_NAMES, sizes[name]))
        for block in blocks:
            block["names"], block["around"] = block["names"] - {lifted}, block["around"] - {lifted}
    for block in blocks:
        block["outside"] = block["outside"] or bool(block["names"] | block["around"])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, parted by an empty line; empty if there is none."""
    parser = _Blocks()
    # Python refuses numbers of thousands of digits; no such reference names a character.
    parser.feed(re.sub(r"&#\d{20,};?", "\ufffd", html or ""))
    parser.close()
    parser.finish()
    blocks = parser.blocks
    known_language = _stop_share(" ".join(b["text"] for b in blocks if not b["outside"])) >= KNOWN_LANGUAGE
    decided = [_first_pass(block, known_language) for block in blocks]
    _settle_names(blocks, decided)
    decided = [False if block["outside"] else label for block, label in zip(blocks, decided)]

    # Walking once in each direction finds the nearest decided block of the same section.
    before, after = [None] * len(blocks), [None] * len(blocks)
    for order, found in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            section = blocks[i]["section"]
            found[i] = last.get(section)
            if decided[i] is not None and not blocks[i]["outside"]:
                last[section] = (i, decided[i])
    kept = []
    for i, block in enumerate(blocks):
        label = decided[i]
        if label is None:
            near = [(abs(i - at), not good) for at, good in filter(None, (before[i], after[i]))]
            # With no decided neighbour, a short block counts only inside an article.
            label = not min(near)[1] if near else block["article"]
        if label:
            kept.append(block["text"])
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page.

    Null, empty and text-free pages give an empty text; repeated rows are each extracted;
    other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    rows = pages.select(*[F.col(c).cast("string") for c in ("page_id", "url", "html")])
    return with_long_id(rows.mapInPandas(extract, "page_id string, url string, text string"), "page_id")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
