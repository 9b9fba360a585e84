"""Main text of web pages: page structure, and a suffix array over each host's pages."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.operators.joins import bounded_broadcast
from starloom.session import checkpointed

#: Comments, tags and declarations; quotes count only after "=", and what is never closed goes on to the end.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_WORD = re.compile("[a-z]+")

#: Elements whose content is never text of the page.
_RAW = {"script", "style", "title", "noscript", "template", "iframe", "textarea", "svg", "math", "object", "canvas"}
#: Elements that start and end a block of text.
_BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tr ul".split())
_SPACES = {"br", "td", "th"}
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where one of these begins, if not before; only inside the list or table that holds them.
_ENDED_BY = {"p": _BLOCKS - {"dd", "dt", "li", "tr", "body", "head", "html", "summary", "figcaption"}, "li": {"li"}, "dt": {"dt", "dd"},
             "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "menu", "dl", "table", "select", "button", "html", "body"}
#: Elements, roles and words in class or id that mark what is not main text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
_ASIDE_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
                   "menu breadcrumb breadcrumbs masthead footer sidebar widget cookie cookies consent gdpr notice notices popup "
                   "modal overlay newsletter subscribe signup login share sharing social related recommended "
                   "pagination pager toolbar".split())
_COMMENT_WORDS = {"comment", "comments", "respond", "disqus"}
#: Words that turn such a name into one of the page's layout, as in "no-sidebar" or "ad-free".
_LAYOUT_WORDS = {"no", "not", "non", "has", "have", "with", "without", "free", "hide"}
#: Words in class or id that mark an element as the page's content, if nothing marks it better.
_CONTENT_WORDS = {"article", "content", "post", "entry", "story"}

#: A run of text counts as repeated if it has so many words, and stands in so many different surroundings on as many pages.
LONG_RUN, FEWEST_PAGES = 5, 3
#: Different pages that a run must be on to go from a marked article.
FEWEST_ARTICLES = 10
#: Part of a block goes only if so many words in a row are repeated: shorter ones may be common turns of phrase.
LONG_PHRASE = 8
#: Symbols on either side of a run that make its surroundings.
_AROUND = 3
#: Characters of markup of a host whose words one suffix array holds, more or less.
_TOGETHER = 16 << 20
_ARTICLE = 3
#: What an element's name and attributes say: nothing, beside the main text for sure, or by a word in its class or id.
_PLAIN, _BESIDE, _NAMED_BESIDE = range(3)


def _marks(name: str, attributes: str) -> tuple[int, int]:
    """Whether an element is beside the main text, and how surely it holds it (3: article, 0: no sign)."""
    rank = {"article": _ARTICLE, "main": 2}.get(name, 0)
    beside, header, named = name in _ASIDE, name == "header", False
    if "=" in attributes:
        found = {k.lower(): (a or b or c).lower() for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        names = [set(_WORD.findall(n)) for n in (found.get("class", "") + " " + found.get("id", "")).split()]
        words = set().union(*(n for n in names if not n & _LAYOUT_WORDS))
        role = found.get("role", "")
        beside = beside or role in _ASIDE_ROLES or bool(words & _COMMENT_WORDS) or found.get("aria-hidden") == "true"
        named, header = bool(words & _ASIDE_WORDS), header or "header" in words
        if role == "main" or found.get("itemprop", "") == "articlebody":
            rank = max(rank, 2)
        elif words & _CONTENT_WORDS and name in ("div", "section", "td"):
            rank = max(rank, 1)
    if name in ("body", "html", "article"):
        return _PLAIN, rank
    return _BESIDE if beside or header and not rank else _NAMED_BESIDE if named else _PLAIN, rank


class _Page:
    """Text blocks of a page, each with its rank and the elements around it whose names say that it is beside the main text."""

    def __init__(self, page: str):
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self._parts: list[str] = []
        #: Open elements: name, whether surely beside the main text, rank, and elements named so.
        self._open: list[tuple[str, bool, int, tuple[int, ...]]] = [("", False, 0, ())]
        self._count: dict[str, int] = {}
        self._named = 0
        self._read(page)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        _, beside, rank, named = self._open[-1]
        if text and not beside:
            self.blocks.append((text, rank, named))
        self._parts.clear()

    def _close(self, name: str) -> None:
        """Close the innermost element of this name, and all that is open within it."""
        if self._count.get(name):
            closed = None
            while closed != name:
                closed, *state = self._open[-1]
                if state != list(self._open[-2][1:]):
                    self._end_block()
                self._open.pop()
                self._count[closed] -= 1

    def _start(self, name: str, attributes: str) -> None:
        for ended, by in _ENDED_BY.items():
            if name in by and self._count.get(ended):
                for inner, *_ in reversed(self._open):
                    if inner == ended:
                        self._close(ended)
                    if inner == ended or inner in _HOLDERS:
                        break
        _, beside, rank, named = self._open[-1]
        says, own = _marks(name, attributes)
        if says == _BESIDE and not (name == "header" and rank) or says == _NAMED_BESIDE or own > rank:
            self._end_block()
        if says == _NAMED_BESIDE:
            self._named += 1
            named = (*named, self._named)
        beside = beside or says == _BESIDE and not (name == "header" and rank)
        self._open.append((name, beside, max(rank, own), named))
        self._count[name] = self._count.get(name, 0) + 1

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            tag = _MARKUP.search(page, at)
            text = page[at : tag.start() if tag else len(page)]
            if text:
                self._parts.append(html.unescape(text) if "&" in text else text)
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name, closing = tag[2].lower(), bool(tag[1])
            if name in _RAW and not closing:
                end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
                at = end.start() if end else len(page)
                continue
            if name in _SPACES:
                self._parts.append(" ")
            if name in _BLOCKS:
                self._end_block()
            if closing:
                self._close(name)
            elif name not in _EMPTY:
                self._start(name, tag[3])
        self._end_block()


def main_blocks(page: str | None) -> tuple[list[str], bool]:
    """Text blocks of the element that most surely holds the main text, and whether it is a marked article.

    What only a class or id names as beside the text is left out, unless it holds
    better marked text than the rest of the page, or most of a page without marks.
    """
    blocks = _Page(page or "").blocks
    outside = max((rank for _, rank, named in blocks if not named), default=-1)
    sizes: dict[int, int] = {}
    for text, _, named in blocks:
        for k in named:
            sizes[k] = sizes.get(k, 0) + len(text)
    half = sum(len(text) for text, *_ in blocks) / 2
    main = {k for _, rank, named in blocks for k in named if rank > max(outside, 0) or outside <= 0 and sizes[k] > half}
    kept = [(text, rank) for text, rank, named in blocks if main.issuperset(named)]
    best = max((rank for _, rank in kept), default=0)
    return [text for text, rank in kept if rank == best], best == _ARTICLE


def main_text(page: str | None, repeated: np.ndarray | None = None) -> str:
    """The page's main text, one line per block, without what ``repeated`` covers of its word stream.

    Whole blocks go, and long phrases within others.  A page that would lose
    all its words keeps them: it may be the text that other pages quote.
    """
    kept, at, gone, texts = [], 0, frozenset(), main_blocks(page)[0]
    if repeated is not None and len(repeated):
        is_word = np.array([word != "" for text in texts for word in (*text.split(" "), "")])
        gone = set(_removable(np.isin(np.arange(len(is_word)), repeated), is_word).tolist())
    for text in texts:
        if gone:
            words = text.split(" ")
            text = " ".join(word for place, word in enumerate(words, at) if place not in gone)
            at += len(words) + 1
        if text:
            kept.append(text)
    return "\n".join(kept)


def word_stream(texts: list[str]) -> np.ndarray:
    """Hashes of the words of all blocks, with ``_BLOCK_END`` after each block."""
    return _hashes([word for text in texts for word in (*text.split(" "), "")])


def _hashes(texts: list[str]) -> np.ndarray:
    found = pd.util.hash_array(np.array(texts, dtype=object), categorize=False) if texts else np.empty(0, np.uint64)
    return (found >> np.uint64(32)).astype(np.uint32).view(np.int32)  # a false match would need many equal hashes in a row


_BLOCK_END = _hashes([""])[0]


def suffix_array(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a stream in the order of its suffixes, and how many symbols each shares with the one before."""
    n, width = len(stream), 1
    rank = np.unique(stream, return_inverse=True)[1]
    while True:
        after = np.full(n, -1)
        after[: n - width] = rank[width:] if width < n else []
        order = np.lexsort((after, rank))
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0))])
        rank = new
        if rank.max() == n - 1 or width >= n:
            break
        width *= 2
    shared, length, before = np.zeros(n, np.int64), 0, np.concatenate([[-1], order[:-1]])
    values, place, previous = stream.tolist(), rank.tolist(), before.tolist()
    for i in range(n):
        j = previous[place[i]]
        if j < 0:
            length = 0
            continue
        while i + length < n and j + length < n and values[i + length] == values[j + length]:
            length += 1
        shared[place[i]] = length
        length = max(0, length - 1)
    return order, shared


def _intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, end, length) of every interval of sorted suffixes that share ``length`` symbols and no more."""
    held: list[tuple[int, int]] = []
    for k, length in enumerate([*shared[1:].tolist(), 0], 1):
        first = k - 1
        while held and held[-1][0] > length:
            longer, first = held.pop()
            yield first, k, longer
        if length and (not held or held[-1][0] < length):
            held.append((length, first))


def _mixed(stream: np.ndarray, width: int) -> np.ndarray:
    """For each place, a hash of the ``width`` symbols from there on."""
    padded, found = np.pad(stream, (0, width), constant_values=-1).astype(np.uint64), np.zeros(len(stream), np.uint64)
    for k in range(width):
        found = (found + padded[k : k + len(found)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def _may_go(run: np.ndarray, times: np.ndarray, marked: np.ndarray, pages: int) -> np.ndarray:
    """Whether each place's run is on enough pages to go from one: from a page that is not marked, or from marked articles."""
    somewhere = np.bincount(run, ~marked, minlength=len(times)) > 0
    return ((times >= FEWEST_PAGES) & (somewhere | (times >= max(FEWEST_ARTICLES, pages / 2))))[run]


def _covered(streams: list[np.ndarray], marked: list[bool], page: np.ndarray, own: list[slice], pages: int) -> list[np.ndarray]:
    """For each stream, whether a repeated run covers its places; if it is ``marked``, one that over half of ``pages`` have.

    ``page`` tells the streams of one page from those of others.  Of a stream only
    the places ``own`` can be repeated: the others are what stands around them.
    """
    ends = np.cumsum([len(s) + 1 for s in streams]) - 1
    page_of = np.repeat(page, [len(s) + 1 for s in streams])
    inside = np.zeros(len(page_of), bool)
    for end, words, part in zip(ends, streams, own):
        inside[end - len(words) : end][part] = True
    together = np.concatenate([x for words in streams for x in (words, [0])])
    values, stream = np.unique(together, return_inverse=True)
    is_word = together != _BLOCK_END
    stream[ends], is_word[ends] = len(values) + np.arange(len(streams)), False  # each stream ends in a symbol of its own
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    around = _mixed(np.pad(stream, _AROUND, constant_values=len(values) + len(streams)), _AROUND)  # at i: the symbols before place i

    # Only places within runs of LONG_RUN symbols that occur often enough can be repeated; one symbol stands for all between them.
    _, run, times = np.unique(_mixed(stream, LONG_RUN), return_inverse=True, return_counts=True)
    enough = _may_go(run, times, np.repeat(np.array(marked, bool), [len(s) + 1 for s in streams]), pages)
    possible = inside & (np.convolve(enough, np.ones(LONG_RUN, int))[: len(stream)] > 0)
    place = np.flatnonzero(possible | np.concatenate([[True], possible[:-1]]))
    symbols = np.where(possible[place], stream[place], len(values) + len(streams) + np.arange(len(place)))
    order, shared = suffix_array(symbols)
    reach, common = np.zeros(len(stream), np.int64), np.zeros(len(stream), np.int64)
    for first, end, length in _intervals(shared):
        if length < LONG_RUN or end - first < FEWEST_PAGES:
            continue
        places = place[order[first:end]]
        if words_before[places[0] + length] - words_before[places[0]] < LONG_RUN:
            continue
        on_pages = len(set(page_of[places].tolist()))
        if on_pages >= FEWEST_PAGES and all(len(set(around[at].tolist())) >= FEWEST_PAGES for at in (places, places + length + _AROUND)):
            reach[places] = np.maximum(reach[places], length)
            if on_pages >= max(FEWEST_ARTICLES, pages / 2):
                common[places] = np.maximum(common[places], length)

    def covered(lengths: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(lengths)
        steps = np.bincount(starts, minlength=len(stream) + 1) - np.bincount(starts + lengths[starts], minlength=len(stream) + 1)
        return np.cumsum(steps)[:-1] > 0

    anywhere, in_articles = covered(reach), covered(common)
    return [(in_articles if article else anywhere)[end - len(words) : end] for words, end, article in zip(streams, ends, marked)]


def repeated_words(pages: list[np.ndarray], marked: list[bool]) -> list[np.ndarray]:
    """Places in each page's word stream that hold text repeated from page to page; the pages differ from each other.

    A run of words is repeated if it is on three pages or more and at least
    three different texts come before it, and after it; page ends differ from
    all else.  Copies of one article with a few changes thus keep their text.
    Articles quote each other and share lines, so a ``marked`` one loses only what
    over half of the pages have, and at least ten.
    Whole blocks go, and long phrases within others.  A page that would lose
    all its words keeps them: it may be the text that other pages quote.
    """
    if len(pages) < FEWEST_PAGES:
        return [np.empty(0, np.int64) for _ in pages]
    found = _covered(pages, marked, np.arange(len(pages)), [slice(None)] * len(pages), len(pages))
    return [_removable(places, page != _BLOCK_END) for page, places in zip(pages, found)]


def _removable(covered: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    """Places of the covered words that fill their block or are a long phrase in it; none if no word would be left."""
    if not covered.any():
        return np.empty(0, np.int64)
    gone, start = np.zeros(len(covered), bool), 0
    for end in np.flatnonzero(~is_word).tolist():
        edges = np.flatnonzero(np.diff(np.pad(covered[start:end].astype(np.int8), 1)))
        for a, b in edges.reshape(-1, 2).tolist():
            gone[start + a : start + b] = b - a >= min(LONG_PHRASE, end - start)
        start = end + 1
    return np.flatnonzero(gone) if gone.sum() < is_word.sum() else np.empty(0, np.int64)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``LONG_RUN`` symbols of a page."""
    return _mixed(words, LONG_RUN)[: max(0, len(words) - LONG_RUN + 1)]


def _short(runs: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to leave out most runs that are on few pages."""
    return (runs >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _stretches(words: np.ndarray, often: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """(part, first, end) of the stretches of a page in which each part looks for repeated text.

    A repeated text belongs to the part of its least run, which is the same
    wherever the text stands.  So a part gets, around each of its runs, all up to
    the next lesser run, or to one that is not among those found ``often``.
    """
    runs = _runs(words)
    values = np.where(np.isin(_short(runs), often), runs, np.uint64(0)).tolist()
    values.append(0)
    steps: dict[int, list[tuple[int, int]]] = {}
    held: list[tuple[int, int]] = []  # rising runs, each with the first place from which on none is lesser
    for at, value in enumerate(values):
        first = at
        while held and held[-1][0] > value:
            least, first = held.pop()
            steps.setdefault(least % parts, []).append((first, at + LONG_RUN - 1))
        if value and (not held or held[-1][0] < value):
            held.append((value, first))
    for part, found in steps.items():
        last, until = None, -1
        for first, end in sorted(found):
            if last is not None and first > until:
                yield part, last, until
                last = None
            last, until = first if last is None else last, max(until, end)
        yield part, last, until


def _repeated_on_large_hosts(streamed: DataFrame) -> DataFrame:
    """(host, page, repeated) as one suffix array over all pages of each host would find it, made from ``parts`` smaller ones.

    First the runs of ``LONG_RUN`` symbols that are on enough pages are found, dealt by their hash.  Then the
    stretches made of such runs are dealt so that all places of a repeated text meet in one part.
    """
    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for r in rows.itertuples():
                runs, home = np.unique(_runs(r.words)), r.content % r.parts
                part = (runs % np.uint64(r.parts)).astype(np.int64)
                found += [(r.host, k, r.content, r.marked, k == home, _short(runs[part == k])) for k in {home, *part.tolist()}]
            yield pd.DataFrame(found, columns=["host", "part", "content", "marked", "home", "runs"])

    def often(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["content", "marked"]).drop_duplicates("content")
        sizes = group["runs"].map(len)
        _, run, times = np.unique(np.concatenate(list(group["runs"])), return_inverse=True, return_counts=True)
        kept, ends = _may_go(run, times, np.repeat(group["marked"].to_numpy(bool), sizes), len(group)), np.cumsum(sizes)
        group = group.assign(runs=[r[kept[end - len(r) : end]] for r, end in zip(group["runs"], ends)], pages=group["home"].astype("int64"))
        return group.loc[group["home"] | (group["runs"].map(len) > 0), ["host", "content", "pages", "runs"]]

    found = checkpointed(streamed.mapInPandas(runs_of, "host string, part long, content long, marked boolean, home boolean, runs array<int>")
                         .groupBy("host", "part").applyInPandas(often, "host string, content long, pages long, runs array<int>"))
    pages = found.groupBy("host").agg(F.sum("pages").alias("pages"))
    runs = found.where(F.size("runs") > 0).groupBy("host", "content").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(r.host, part, r.page, r.content, r.marked, r.pages, first, end - first, r.words[max(0, first - _AROUND) : end + _AROUND])
                     for r in rows.itertuples() for part, first, end in _stretches(r.words, r.runs, r.parts)]
            yield pd.DataFrame(found, columns=["host", "part", "page", "content", "marked", "pages", "first", "length", "words"])

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["content", "first", "marked"])
        each = group.drop_duplicates(["content", "first"])
        before = np.minimum(each["first"], _AROUND)
        own = [slice(b, b + n) for b, n in zip(before, each["length"])]
        found = _covered(list(each["words"]), list(each["marked"]), each["content"].to_numpy(), own, each["pages"].iloc[0])
        places = {(content, first): first - b + np.flatnonzero(covered)
                  for content, first, b, covered in zip(each["content"], each["first"], before, found)}
        return group[["host", "page"]].assign(repeated=[places[key] for key in zip(group["content"], group["first"])])

    return (streamed.join(runs, ["host", "content"]).join(F.broadcast(pages), "host")
            .mapInPandas(stretches, "host string, part long, page long, content long, marked boolean, pages long, first int, length int, words array<int>")
            .groupBy("host", "part").applyInPandas(find, "host string, page long, repeated array<int>").where(F.size("repeated") > 0)
            .groupBy("host", "page").agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text``, the main text of each page; empty if it has none.

    Blocks are kept if they lie in the element that most surely holds the
    article and in none that is beside it (menus, notices, comments and so on).
    They lose what is repeated on their host in different surroundings; a suffix
    array over the words of the host's pages finds it.  Pages of equal main text count once.  For a host of
    over 16 MB of markup several smaller arrays find the same.  Pages
    without a valid url are judged by structure alone, and a null page is empty.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handed_on = set()  # a task hands on each text of a host once
        for rows in batches:
            found = [main_blocks(page) for page in rows.pop("html")]
            rows["words"], rows["marked"] = [word_stream(texts) for texts, _ in found], [marked for _, marked in found]
            rows["content"] = [int.from_bytes(blake2b(w.tobytes(), digest_size=8).digest(), "little", signed=True) for w in rows["words"]]
            new = [len(w) > 0 and key not in handed_on and not handed_on.add(key)
                   for w, key in zip(rows["words"], zip(rows["host"], rows["page"]))]
            yield rows[new]

    placed = in_small_batches(pages).select(host.alias("host"), F.xxhash64("html").alias("page"), "html").where("host <> ''")
    parts = placed.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / _TOGETHER).alias("parts"))

    def find(group: pd.DataFrame) -> pd.DataFrame:
        contents = group.sort_values(["content", "marked"]).drop_duplicates("content")
        found = dict(zip(contents["content"], repeated_words(list(contents["words"]), list(contents["marked"]))))
        group = group.drop_duplicates("page")
        return group[["host", "page"]].assign(repeated=[found[c] for c in group["content"]])

    parts = checkpointed(parts)
    streamed = placed.join(bounded_broadcast(parts), "host").select("host", "page", "parts", "html")
    schema = "host string, page long, parts long, words array<int>, marked boolean, content long"
    repeated = (streamed.where("parts <= 1").mapInPandas(streams, schema)
                .groupBy("host").applyInPandas(find, "host string, page long, repeated array<int>").where(F.size("repeated") > 0))
    if not parts.where("parts > 1").isEmpty():
        repeated = repeated.unionByName(_repeated_on_large_hosts(streamed.where("parts > 1").mapInPandas(streams, schema)))
    repeated = checkpointed(repeated)

    @F.pandas_udf("string")
    def text_of(html_pages: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, some) for page, some in zip(html_pages, places)], dtype=object)

    found = repeated.select(F.col("host").alias("_host"), F.col("page").alias("_page"), F.col("repeated").alias("_repeated"))
    joined = pages.withColumn("_host", host).withColumn("_page", F.xxhash64("html")).join(
        bounded_broadcast(found, 20_000), ["_host", "_page"], "left")
    text = text_of(F.col("html"), F.col("_repeated"))
    return joined.withColumn("_text", text).select(*[F.col(f"`{c}`") for c in pages.columns if c != "text"], F.col("_text").alias("text"))
