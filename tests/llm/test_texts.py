"""Page text, role repair, languages, model scores, fingerprints, shards, packing and mixing on small made-up rows."""

import hashlib
import itertools
import math
import os
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import class_ngram, language_id, mixing, packing, page_text, phrase_fingerprint, role_repair, sharding

DOCS = "doc_id long, text string"
TEXTS = [None, "", "One two", "a b c d e f g h", "a b c d e f x y", "naïve ß 日本語", "long " * 5000, "a b c d e f g h", "<|endoftext|> x"]


#: The class that stands for the end of a text.
CLASS_END = class_ngram.CLASSES + class_ngram.ENDINGS


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), DOCS)


def test_page_text(spark):
    # made-up pages: structure marks some boilerplate, repetition on the host the rest
    page = ("<html><header>Site</header><nav>Menu</nav><div class='cookie-notice'>Cookies</div><main><article><h1>A &amp; B</h1>"
            "<p>one <b>bo</b>ld<br>two &nbsp; x<p>three<script>if(a<b){'</p>'}</script><aside>side</aside></article>"
            "<section id=comments><p>great!</section></main><footer>end")
    assert page_text.main_text(page) == "A & B\none bold two x\nthree"
    plain = "<div>Read our weekly letter about everything</div><div>Unique words of page {}</div><div>Call us any time of day</div>"
    rows = [(i, f"http://h.example/{i}", plain.format(i)) for i in range(12)] + [(20, None, page), (21, "http://h.example/x", None)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Unique words of page {i}" for i in range(12)}, 20: "A & B\none bold two x\nthree", 21: ""}


def without_repeats(pages):
    """Main texts of one host's pages, which differ from each other."""
    found = [page_text.main_blocks(p) for p in pages]
    found = page_text.repeated_words([page_text.word_stream(texts) for texts, _ in found], [marked for _, marked in found])
    return [page_text.main_text(p, f) for p, f in zip(pages, found)]


def test_copies_of_an_article_keep_their_text(spark):
    # made-up pages: half of the host's are copies of one article, marked or not
    article = "<h1>Weather</h1><p>A storm came over the hills late at night<p>It took the roof of the old mill"
    text = "Weather\nA storm came over the hills late at night\nIt took the roof of the old mill"
    for mark in ("article", "div"):
        pages = [f"<{mark}>{article}</{mark}>"] * 12 + [f"<{mark}><p>{' '.join(f'w{i}x{k}' for k in range(9))}</{mark}>" for i in range(12)]
        rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
        got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert [r["text"] for r in got if r["page_id"] < 12] == [text] * 12


# Made-up pages whose markup could hide their text.
KEPT = {
    "<div class='no-sidebar'><p>one two": "one two", "<div class='has-sidebar ad-free'><p>one</p><div class=sidebar>side</div><p>two</div>": "one\ntwo",
    "<p>one<p class=promo>buy<p>two": "one\ntwo", "<ul><li>one<li class=ad>buy<li>two</ul>three": "one\ntwo\nthree",
    "<p>one <a title=it's>two</a> three <b>don't": "one two three don't", "<div class=widget><p>all the text of this page</div><p>end": "all the text of this page\nend",
    "<article>text</article><div class='related'><article>teaser</article></div><div id=comments><p>a very long comment indeed</div>": "text",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a b\nc", "<p>one<!-- never closed": "one", "": "", "<nav>only a menu</nav>": "",
}


def test_markup_that_keeps_text():
    assert {page: page_text.main_text(page) for page in KEPT} == KEPT


def test_unclosed_tags_take_no_time():
    for piece in ("<a ", "<b>", "<p>x<div>", "<x a='", "</q", "<li><ul>"):
        start = time.process_time()
        page_text.main_text(piece * (50_000 // len(piece)))
        assert time.process_time() - start < 1, piece


def test_advert_within_marked_articles():
    # made-up pages: an advert stands in all articles of the host, and a line that some articles share stays
    pages = [f"<article><p>a{i} b{i} c{i}<p>Buy two of our fine garden chairs today<p>d{i} e{i}"
             f"{'<p>This text is free for anyone to use' if i < 9 else ''}</article>" for i in range(30)]
    expected = [f"a{i} b{i} c{i}\nd{i} e{i}" + "\nThis text is free for anyone to use" * (i < 9) for i in range(30)]
    assert without_repeats(pages) == expected


def test_repeats_on_few_pages_and_within_blocks():
    # made-up pages: 4 of 40 share a block, and 4 others a phrase within a block
    block, phrase = "<p>Read our weekly letter about everything", "you can read all of this in our printed edition"
    pages = [f"<p>a{i} b{i} c{i}{block if i < 4 else ''}<p>d{i} {phrase if 4 <= i < 8 else ''} e{i}" for i in range(40)]
    assert without_repeats(pages) == [f"a{i} b{i} c{i}\nd{i} e{i}" for i in range(40)]


def test_repeats_that_stand_twice_on_each_page():
    advert = "<p>Buy two of our fine garden chairs today"  # made-up
    pages = [f"<p>a{i} b{i}{advert}<p>c{i} d{i}{advert}<p>e{i} f{i}" for i in range(200)]
    assert without_repeats(pages) == [f"a{i} b{i}\nc{i} d{i}\ne{i} f{i}" for i in range(200)]


def test_size_of_a_host_changes_no_text(spark, monkeypatch):
    # made-up pages of one host: phrases of its own, and others that few or many pages share, whole or in part
    draw = np.random.default_rng(3)
    phrases = [[f"p{k}w{i}" for i in range(draw.integers(4, 30))] for k in range(12)]
    rows = []
    for i in range(150):
        blocks = []
        for k in draw.choice(12, 5, p=np.arange(1, 13) / 78):
            first = draw.integers(0, 3)
            blocks.append(" ".join([*[f"x{draw.integers(40)}"] * draw.integers(0, 3), *phrases[k][first:], *[f"y{draw.integers(40)}"] * draw.integers(0, 3)]))
        mark = "article" if i % 3 else "div"
        rows.append((i, f"http://h.example/{i}", f"<{mark}><p>own{i} {'<p>'.join(blocks)}<p>end{i}</{mark}>"))
    pages = spark.createDataFrame(rows + [(i + 150, *r[1:]) for i, r in enumerate(rows[:20])], "page_id long, url string, html string")
    found = []
    for size in (1 << 30, 20_000):
        monkeypatch.setattr(page_text, "_TOGETHER", size)
        found.append({r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()})
    assert found[0] == found[1]
    assert sum(text != page_text.main_text(rows[i % 150][2]) for i, text in found[0].items() if i < 150) > 50


def test_suffix_array():
    stream = np.random.default_rng(1).integers(0, 3, 200)
    order, shared = page_text.suffix_array(stream)
    suffixes = sorted(range(200), key=lambda i: stream[i:].tolist())
    assert order.tolist() == suffixes
    common = [len(os.path.commonprefix([stream[a:].tolist(), stream[b:].tolist()])) for a, b in itertools.pairwise(suffixes)]
    assert shared[1:].tolist() == common


def test_role_repair_is_legal_and_cheapest(spark):
    roles = ["system", "user", "assistant", None, "Human"]
    chats = [*itertools.product(roles, repeat=3), ("user", "assistant") * 150 + ("assistant", "system", "assistant")]
    rows = [(c, t, role, None if t == 1 else "<|im_start|>hi") for c, chat in enumerate(chats) for t, role in enumerate(chat)]
    got = role_repair.repair_roles(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    table, known = role_repair._steps(role_repair.Costs()), role_repair._known_role

    def cost(chat, path):
        return sum(table[known(r)][a][b][0] for r, a, b in zip(chat, (0, *path), path))
    turns = {}
    for r in sorted(got, key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append(r)
    for c, chat in enumerate(chats):
        path = [role_repair.ROLES.index(r["new_role"]) for r in turns[c]]
        if len(chat) == 3:
            assert math.isclose(cost(chat, path), min(cost(chat, p) for p in itertools.product((1, 2, 3), repeat=3)))
        text = "".join(r["rendered"] for r in turns[c])
        said = [0, *(role_repair.ROLES.index(r) for r in re.findall(r"<\|im_start\|>(\w+)\n", text))]
        assert set(itertools.pairwise(said)) <= role_repair.LEGAL and text.count("<|im_end|>\n") == len(said) - 1


def test_languages(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = language_id.identify_languages(spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], DOCS), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language_id.train_languages(docs.where("false")) is None


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(class_ngram, "HEAD", 4)  # so that most words are joined
    monkeypatch.setattr(class_ngram, "CLUSTERED", 3)
    got = {r["doc_id"]: r for r in class_ngram.score_texts(documents(spark), F.col("doc_id") != 4).collect()}
    words = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    counts = Counter(w for i, ws in enumerate(words) if i != 4 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)


def test_class_scores_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(class_ngram, "HEAD", 5)
    monkeypatch.setattr(class_ngram, "CLUSTERED", 4)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.6, 12) if k < 40) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    model, classes = class_ngram.train_class_model(docs, class_ngram.count_words(docs))
    of_word = {bytes(r["word"]): (r["class"], r["n"]) for r in classes.collect()}
    streams = [[b"", *t.encode().split(), b""] for t in texts]
    context = {w: CLASS_END if not w else class_ngram.CLASSES + class_ngram._ending(w) for w in of_word}
    context |= {w: int(model.context[k]) for k, w in enumerate(model.head)}  # founding words are among the head
    pairs = Counter((context[a], of_word[b][0]) for s in streams for a, b in itertools.pairwise(s))
    size, total = CLASS_END + 1, sum(pairs.values())
    before, after = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        after[b] += n
    members, tokens = Counter(c for c, _ in of_word.values()), Counter()
    for c, n in of_word.values():
        tokens[c] += n

    def probability(a, b):
        own, n = of_word[b]
        moved = (pairs[context[a], own] + size * (after[own] + 1) / (total + size)) / (before[context[a]] + size)
        within = 1 if not b else n / tokens[own] if own < class_ngram.CLASSES else (n + 1) / (tokens[own] + members[own] + 1)
        return moved * within

    for r in class_ngram.score_texts(docs, F.lit(True)).collect():
        plain = sum(math.log10(probability(a, b)) for a, b in itertools.pairwise(streams[r["doc_id"]]))
        assert math.isclose(r["score"], plain, rel_tol=1e-9)


def test_rare_words_join_the_classes_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_ngram, "CLUSTERED", 4)
    animals, deeds = [f"animal{i}" for i in range(12)], [f"deed{i}" for i in range(12)]
    texts = [f"the {a} can {d} the {a} can {d}" for a, d in zip(animals, deeds)] + ["once"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    _, classes = class_ngram.train_class_model(docs, class_ngram.count_words(docs))
    found = {bytes(r["word"]).decode(): r["class"] for r in classes.collect()}
    assert len({found[a] for a in animals}) == len({found[d] for d in deeds}) == 1 and found[animals[0]] != found[deeds[0]]
    assert max(found[w] for w in animals + deeds) < class_ngram.CLASSES <= found["once"]


def test_fingerprints(spark):
    got = {r["doc_id"]: r for r in phrase_fingerprint.fingerprint_splices(documents(spark)).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
    assert got[3]["fingerprint"] == got[7]["fingerprint"] and 0 < got[3]["near_next"] < 1 and got[0]["near_next"] == 1
    assert phrase_fingerprint.fingerprint_splices(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints_of_text_without_spaces():
    # made-up text: random Chinese characters, one of them changed in the copy
    text = "".join(map(chr, 0x4E00 + np.random.default_rng(2).zipf(1.3, 2000) % 3000))
    own, copy, other = map(phrase_fingerprint.signature, (text, text[:900] + "x" + text[901:], text[::-1]))
    assert phrase_fingerprint.likeness(own, copy) > 0.8 > phrase_fingerprint.likeness(own, other)


def test_shards(spark):
    rows = [(i, 1 + (i * 7919) % 100) for i in range(500)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, size long"), 8).orderBy("doc_id").collect()
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for k in range(8):
        shard = [r for r in got if r["shard"] == k]
        assert [r["slot"] for r in shard] == list(range(len(shard)))
        assert abs(sum(r["size"] for r in shard) - sum(s for _, s in rows) / 8) <= 100
    assert sharding.balanced_shards(spark.createDataFrame([], "doc_id long, size long"), 8).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents(spark), path).orderBy("doc_id", "start").collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 2048 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, text in enumerate(TEXTS):
        ids = b"".join(p["ids"] for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]


def test_mixing_meets_shortages_from_siblings_first(spark):
    # leaf (domain, source): documents of 10 tokens
    sizes = {("web", "a"): 5, ("web", "b"): 200, ("books", "c"): 200, ("books", None): 200}
    rows = [(k * 1000 + i, *leaf, 10, "x") for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, tokens long, share string")
    weights = spark.createDataFrame([("domain", "web", 1.0), ("domain", "books", 3.0)], "level string, name string, weight double")
    mixed = mixing.mix_sources(docs, ["domain", "source"], weights, fraction=0.4, seed=1).collect()
    taken = Counter()
    for r in mixed:
        taken[r["domain"], r["source"]] += r["copies"] * r["tokens"]
    # 2,420 tokens: 605 from the web, of which source a has only 50, and the rest from its sibling
    for leaf, share in {("web", "a"): 50, ("web", "b"): 555, ("books", "c"): 907.5, ("books", None): 907.5}.items():
        assert share <= taken[leaf] < share + 10.1, (leaf, taken)
    assert len(mixed) == len(rows) and {r["share"] for r in mixed} == {"x"}


def test_very_long_white_space_and_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = packing.text_encoder(path), Tokenizer.from_file(path)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "z" * 2_000_000):
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_text_without_spaces_counts_like_other_text(spark):
    # made-up sentences; by the tokenizer both sources have about equally many tokens
    english = "The weather was fine in the morning, but a storm came over the hills late at night. "
    japanese = "朝は天気がよかったのですが、夜遅くに嵐が丘を越えてやってきて、古い水車小屋の屋根を吹き飛ばしました。"
    docs = [(i, english * 80, "en") for i in range(100)] + [(100 + i, japanese * 20, "ja") for i in range(100)]
    clashing = [F.lit(k).alias(c) for k, c in enumerate(("epochs", "last_place", "share", "supply", "weight", "row", "place", "copies", "once"))]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").select("*", mixing.count_tokens(F.col("text")).alias("tokens"), *clashing)
    weights = spark.createDataFrame([], "level string, name string, weight double")
    mixed = mixing.mix_sources(table, ["source"], weights, fraction=0.5)
    assert set(mixed.columns) == set(table.columns) and mixed.where("epochs = 0 AND place = 6").count() == 200
    taken = Counter(r["source"] for r in mixed.where("copies > 0").collect())
    assert 0.8 < taken["en"] / taken["ja"] < 1.25
