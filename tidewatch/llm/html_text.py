"""Main text of web pages: blocks are judged by their words and links, unclear ones by their neighbours."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for on was be with as by this are at from or an not have but which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er "
    "de la le et les des en un du une que est pour qui dans par sur au pas plus ce il se ne sont "
    "el los del las y que una por con no su para es al lo como más o pero sus".split()
)
# Elements that never hold the article's text, and those that start a new block.
APART = frozenset("nav footer aside form menu dialog".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements inside a line whose text is there to be clicked; one left open ends with its block.
CONTROLS = frozenset("button select datalist".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role that name something other than the article.
APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|side-?bar|menu|nav\w*|"
    r"breadcrumbs?|pagination|comments?|disqus|replies|responses|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|"
    r"search|footer|masthead|site-header|contentinfo|complementary|toolbar|widget|tags)(?:$|[\s_-])",
    re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
WORD = re.compile(r"[^\W\d_]+")
SPACES = re.compile(r"\s+")


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass; lengths in characters, densities as shares.

    A page whose unlinked text holds fewer stop words than ``foreign`` is in a
    language that the list does not cover; there length and links decide.
    """

    short: int = 70
    long: int = 200
    max_link_density: float = 0.2
    few_stop_words: float = 0.15
    many_stop_words: float = 0.25
    all_links: float = 0.9
    foreign: float = 0.05


@dataclass
class Block:
    in_article: bool
    apart: bool
    named: frozenset[int] = frozenset()  # enclosing elements whose names speak of something else
    parts: list[str] = field(default_factory=list)
    link_parts: list[str] = field(default_factory=list)
    text: str = ""


def page_blocks(page: str) -> Iterator[Block]:
    """The page's blocks of text in order, with references decoded and white space joined."""
    stack: list[tuple[str, bool, bool, frozenset[int]]] = []  # open elements, each with what held for the text before it
    in_article, apart, named = False, False, frozenset()
    links, control, at, block = 0, "", 0, Block(False, False)

    def text_until(end: int) -> None:
        if end > at and not control:
            block.parts.append(page[at:end])
            if links:
                block.link_parts.append(page[at:end])

    for token in TOKEN.finditer(page):
        text_until(token.start())
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "a":
            links = 0 if token["close"] else 1
        if name in CONTROLS:
            control = "" if token["close"] else name
        if name in CONTROLS or name == "br" or token["raw"]:
            block.parts.append(" ")
        if name not in BLOCKS:
            continue
        yield block
        if token["close"]:
            if any(name == opened for opened, *_ in stack):
                while True:
                    opened, in_article, apart, named = stack.pop()
                    if opened == name:
                        break
        elif name not in VOID:
            if name in ("p", "li", "td", "tr", "dd", "dt") and stack and stack[-1][0] == name:
                _, in_article, apart, named = stack.pop()
            stack.append((name, in_article, apart, named))
            names = " ".join(a or b or c for a, b, c in NAMED.findall(token["attributes"] or ""))
            in_article = in_article or name in ("article", "main")
            apart = apart or name in APART or (name == "header" and not in_article) or bool(HIDDEN.search(token["attributes"] or ""))
            if name not in ("article", "main", "body", "html") and APART_NAME.search(names):
                named = named | {at}
        links, control, block = 0, "", Block(in_article, apart, named)
    text_until(len(page))
    yield block


def _clean(parts: list[str]) -> str:
    return SPACES.sub(" ", html.unescape("".join(parts))).strip()


def _link_density(block: Block) -> float:
    return len(_clean(block.link_parts)) / max(len(block.text), 1)


def _stop_word_density(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def is_foreign(blocks: list[Block], rules: BlockRules) -> bool:
    """Whether the page's running text is in a language without stop words in the list."""
    running = [b.text for b in blocks if not b.apart and _link_density(b) <= rules.max_link_density]
    return _stop_word_density(" ".join(running)) < rules.foreign


def first_pass(block: Block, rules: BlockRules, foreign: bool = False) -> bool | None:
    """True for text, False for boilerplate, None where the block alone does not tell."""
    if block.apart:
        return False
    length = len(block.text)
    if _link_density(block) > rules.max_link_density:
        return None if block.in_article else False
    if length < rules.short:
        return None
    density = _stop_word_density(block.text)
    if foreign or density >= (rules.few_stop_words if length > rules.long else rules.many_stop_words):
        return True
    return None if block.in_article or density >= rules.few_stop_words else False


def _layout(blocks: list[Block], rules: BlockRules, foreign: bool) -> frozenset[int]:
    """The named elements that only lay out the page, as they hold the article itself.

    ``<div class="has-sidebar">`` may wrap a whole page. The article is taken
    to be where fewest names enclose text, and of such places where most of
    it is; text in an article element goes before other text. All other named
    elements are taken at their word.
    """
    sizes: dict[tuple[bool, bool, frozenset[int]], int] = {}
    for block in blocks:
        verdict = first_pass(block, rules, foreign)
        if verdict or (verdict is None and block.in_article):
            place = (verdict is None, not block.in_article, block.named)
            sizes[place] = sizes.get(place, 0) + len(block.text)
    best = min(sizes, key=lambda place: (*place[:2], len(place[2]), -sizes[place]), default=(True, True, frozenset()))
    return best[2]


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The article's blocks joined by an empty line; empty if the page has none.

    In the second pass a block without a verdict takes the one that its
    nearest decided neighbours share. Where they differ, or one is missing,
    blocks inside an article element belong to the text and others do not;
    blocks that are nothing but links, such as a list of further articles at
    the end, do not either.
    """
    blocks = []
    for block in page_blocks(page or ""):
        block.text = _clean(block.parts)
        if block.text:
            blocks.append(block)
    foreign = is_foreign(blocks, rules)
    if any(b.named for b in blocks):
        layout = _layout(blocks, rules, foreign)
        for block in blocks:
            block.apart = block.apart or not block.named <= layout
    verdicts = [first_pass(b, rules, foreign) for b in blocks]
    decided = lambda order: _last_decided(blocks, verdicts, order)
    before, after = decided(range(len(blocks))), decided(range(len(blocks) - 1, -1, -1))
    kept = []
    for i, block in enumerate(blocks):
        verdict = verdicts[i]
        if verdict is None:
            alone = block.in_article and _link_density(block) < rules.all_links
            verdict = before[i] if before[i] == after[i] and before[i] is not None else alone
        if verdict:
            kept.append(block.text)
    return "\n\n".join(kept)


def _last_decided(blocks: list[Block], verdicts: list[bool | None], order: range) -> dict[int, bool | None]:
    """For each block the verdict last met in ``order``, among blocks on the same side of the article's border."""
    last: dict[bool, bool | None] = {True: None, False: None}
    found = {}
    for i in order:
        found[i] = last[blocks[i].in_article]
        if verdicts[i] is not None and not (blocks[i].in_article and blocks[i].apart):
            last[blocks[i].in_article] = verdicts[i]
    return found


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, and ``n_chars``, its length.

    Null and empty pages, and pages without an article, have an empty text.
    Pages cut off in mid-markup are read up to there. Columns of ``pages``
    named ``text`` or ``n_chars`` are replaced, others are kept.
    """
    pages = pages.drop("text", "n_chars")

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), rules) for page in batch], pa.string())

    return pages.withColumn("text", extracted("html")).withColumn("n_chars", F.char_length("text").cast("long"))
