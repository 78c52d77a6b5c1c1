"""The text operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import os
import random
import time
import zlib

import numpy as np
import pytest
from brute_force import components, contamination, deduplicated, simhash

from spendstate.config import new_run_dir
from spendstate.llm import (
    decontaminate,
    html_extract,
    language,
    line_dedup,
    piece_codec,
    token_files,
    toxicity,
    vector_search,
    weak_quality,
)
from spendstate.llm import simhash as simhash_operator
from spendstate.llm.columns import share_of

WORDS = "alpha Beta gamma délta epsilon zeta éta theta iota kappa lambda mu nu xi omicron".split()


def made_up_documents(seed=5, n=80):
    """Random texts with copies, near copies, shared lines and odd white space."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        lines = [" ".join(rng.choices(WORDS, k=rng.randint(0, 25))) for _ in range(rng.randint(1, 5))]
        texts.append("\n".join(lines))
    texts += texts[:5] + [t + " extra" for t in texts[5:10]] + [t.upper() for t in texts[10:14]]
    texts += [None, "", " ", "\n\n", "one", "x " * 5000, "Shared line of text\n" * 3, "\tshared LINE of text \nmore"]
    return dict(enumerate(texts, start=100))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "other", 1) for i, t in made_up_documents().items()]
    # Extra columns take names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_lines int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_pages_keep_the_article_and_nothing_else():
    page = """<html><head><title>No</title><script>var a = "</p>";</script></head><body class="has-sidebar">
    <nav><ul><li><a href=a>Menu</a></li></ul></nav><header>Site</header><div class="cookie-notice">Accept?</div>
    <article><header><h1>Head &amp; line</h1></header><p>First   <b>bold</b><br>words
    <p>Short.</p><aside>Aside</aside><div class="ad">Buy</div><form>Name<input></form><p>End</p>
    <section id="comments"><p>I disagree</p></section></article><footer>&copy;</footer>"""
    assert html_extract.extract_text(page) == "Head & line\nFirst bold words\nShort.\nEnd"


def test_pages_without_article_markup_keep_the_dense_text():
    menu = "".join(f"<li><a href=x>Item {n}</a></li>" for n in range(6))
    body = "<p>" + "A long paragraph of text. " * 8 + "</p><p>Coda.</p>"
    found = html_extract.extract_text(f"<div>Brand</div><ul>{menu}</ul><div>{body}</div><ul>{menu}</ul><div>Imprint</div>")
    assert found.startswith("A long") and found.endswith("Coda.")


LONG = ("A long paragraph of plain text that goes on. " * 6).strip()
LINKS = "<ul>" + "<li><a href=x>More</a></li>" * 3 + "</ul>"


@pytest.mark.parametrize(
    ("page", "text"),
    {
        "script in a sentence": ('<p>Hello<script>var t="x";</script> world</p>', "Hello world"),
        "advert in a sentence": (f'<p>{LONG}<span class="ad">Buy</span></p>', LONG),
        "head": (f"<html><head><title>T</title><style>p{{}}</style></head><body><p>{LONG}</p>", LONG),
        "teasers": (f"<article>One teaser</article><article>Another</article><div><p>{LONG}</p></div>", LONG),
        "links between": (f"<div><p>{LONG}</p>{LINKS}<p>End.</p></div>", f"{LONG}\nEnd."),
        "adverts between": (f"<div><p>{LONG}</p>{'<div class=ad>x</div>' * 3}<p>End.</p></div>", f"{LONG}\nEnd."),
        "nested comment": (f"<article><p>{LONG}</p><article class=comment>No!</article></article>", LONG),
        "empty element": ("<p>One <svg/> two</p><p>three</p>", "One two\nthree"),
        "share price": (f'<p>{LONG}</p><p class="share-price">It rose.</p>', f"{LONG}\nIt rose."),
    }.values(),
)
def test_pages_of_many_kinds(page, text):
    assert html_extract.extract_text(page) == text


@pytest.mark.parametrize("page", ["<b>" * 80_000 + "</i>" * 80_000, "<div>" + "<b>" * 40_000 + "x<hr>" * 40_000])
def test_broken_markup_takes_linear_time(page):
    started = time.process_time()
    html_extract.extract_text(page)
    assert time.process_time() - started < 5


def test_odd_pages(spark):
    pages = [(1, None, "a"), (2, "", "b"), (3, "plain", "c"), (4, "<p", "d"), (5, "<![x]><p>a<!-- open", "e"), (6, "<nav>m", "f")]
    df = spark.createDataFrame(pages, "page_id int, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_extract.extract_pages(df).collect()}
    assert found[1] == found[2] == found[6] == ("", 0)
    assert found[3] == ("plain", 5) and found[5][0].startswith("a")


def test_near_duplicates(documents, nothing):
    texts = made_up_documents()
    prints = {i: simhash(t) for i, t in texts.items()}
    found = {r["doc_id"]: r for r in simhash_operator.near_duplicate_groups(documents).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    groups = components(prints)
    assert {i: r["component_id"] for i, r in found.items()} == groups
    kept = simhash_operator.keep_one_of_each_group(documents)
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert simhash_operator.near_duplicate_groups(nothing).count() == 0


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_operator, "REFINE_ABOVE", 3)
    rng = random.Random(2)
    prints = {}
    for n in range(250):
        flips = rng.sample(range(64), rng.randint(0, 4))
        prints[n] = rng.choice([7, 2**63 + 5]) ^ sum(1 << b for b in flips)
    prints = {min(n for n in prints if prints[n] == p): p for p in prints.values()}
    rows = [(n, p - 2**64 if p >> 63 else p) for n, p in prints.items()]
    links = simhash_operator.close_pairs(spark.createDataFrame(rows, "node bigint, simhash bigint"))
    found = {r["node"]: r["component"] for r in simhash_operator.smallest_reachable(links).collect()}
    assert {n: found.get(n, n) for n in prints} == components(prints)


def test_repeated_lines(documents, nothing):
    found = line_dedup.drop_repeated_lines(documents, bits=12)
    rows = {r["doc_id"]: r for r in found.collect()}
    import hashlib

    got = {
        i: (r["n_lines"], r["n_dropped"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for i, r in rows.items()
    }
    assert got == deduplicated(made_up_documents())
    assert found.columns == ["doc_id", "text", "score", "n_lines", "n_dropped"]
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("pass_chars", [10**6, 900])
def test_benchmark_passages(spark, documents, nothing, pass_chars):
    texts = made_up_documents()
    items = [(n, " ".join((texts[100 + 7 * n] or "").split()[:20])) for n in range(9)] + [(50, "One"), (51, ""), (52, None)]
    items.append(items[0])
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_benchmark_passages(documents, benchmark, pass_chars=pass_chars)
    for row in found.collect():
        n_words, n_hit, ids = contamination(texts[row["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (n_words, n_hit, ids)
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)
    assert decontaminate.find_benchmark_passages(nothing, benchmark).count() == 0


@pytest.mark.parametrize("pass_chars", [10**6, 300])
def test_repeated_rows_are_all_searched(spark, pass_chars):
    rows = [(1, "alpha beta"), (1, "alpha beta"), (1, "gamma"), (None, None), (None, None), (2, "beta")]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([(n, w) for n, w in enumerate(["beta", *WORDS])], "item_id int, text string")
    found = decontaminate.find_benchmark_passages(documents, benchmark, pass_chars=pass_chars).collect()
    want = [(1, 1, 1), (1, 2, 2), (1, 2, 2), (2, 1, 1), (None, 0, 0), (None, 0, 0)]
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"]) for r in found), key=str) == want


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, 127, 128, 129, 1000, 0, 61])
    wide = rng.integers(0, 2**32, lengths.sum())
    ids = np.where(rng.random(lengths.sum()) < 0.7, wide % 9, wide).astype("<u4")
    words, starts = token_files.encode_blocks(ids, lengths)
    assert (token_files.decode_blocks(words, starts, lengths) == ids).all()


def test_token_files(spark, documents, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(documents, file, folder)
    stored = token_files.token_checksums(token_files.read_documents(spark, folder))
    found, start = {r["doc_id"]: r for r in stored.collect()}, 0
    for doc_id, text in sorted(made_up_documents().items()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, file, folder + "-empty")
    assert token_files.read_documents(spark, folder + "-empty").count() == 0


def test_wordwise_tokens_are_those_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordwiseTokenizer(file.read())
    parts = [" ", "  ", "\n", " \n", "\xa0", "The", "é", "'s", ".", "!!", "12", "<|endoftext|>", "\0", "漢字", "😀", "_", "　"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    assert tokenizer.encode(texts) == [tokenizer._whole(t) for t in texts]


class CountingTokenizer(token_files.WordwiseTokenizer):
    """Keeps the words that it was asked to encode."""

    def _word(self, word):
        self.asked = [*getattr(self, "asked", []), word]
        return super()._word(word)


def test_a_word_is_encoded_once_whatever_follows_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = CountingTokenizer(file.read())
    texts = [f"One wörd{after}" for after in ["", ".", ", two", "!?\n", "\nthree", "  four", "'s", '"']]
    assert tokenizer.encode(texts) == [tokenizer._whole(t) for t in texts]
    assert [word for word in tokenizer.asked if "wörd" in word] == [" wörd"]


def test_words_end_only_where_the_pieces_of_the_whole_text_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordwiseTokenizer(file.read())
    spaces = [" ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u1680", "\u2009", "\u2028", "\u202f", "\u3000"]
    others = ["a", "à", "ß", "×", "ж", "e\u0301", "か", "’", "“", "'", "'ll", ",", "...", "7", "½", "\0", "\u200b"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(spaces + 2 * others, k=rng.randint(0, 12))) for _ in range(5000)]
    assert tokenizer.encode(texts) == [tokenizer._whole(t) for t in texts]


def test_pieces_round_trip(documents, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = made_up_documents()
    for row in piece_codec.encode_pieces(documents, model).collect():
        assert row["text"] == texts[row["doc_id"]] and len(row["piece_ids"]) == row["n_pieces"]
        assert row["round_trip"] or texts[row["doc_id"]] is None
    assert piece_codec.encode_pieces(nothing, model).count() == 0


def test_added_tokens_are_those_of_the_library():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        tokenizer = token_files.WordwiseTokenizer(definition.read())
    texts = ["a<|endoftext|>b", "<|endoftext|>", "Some words <|endoftext|>\nand more", "<|endoftext|", "plain words"]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert tokenizer.encode(texts) == want


class CountedScores(dict):
    """Merge scores that count how often they are asked for."""

    asked = 0

    def get(self, *args):
        self.asked += 1
        return super().get(*args)


def test_a_piece_is_merged_once_for_all_its_neighbours():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    # Made-up scores with ties; "abab" can't be reached, since "ba" merges first.
    codec.pieces = ["a", "b", "ab", "ba", "aab", "abab", "bb"]
    codec.scores = CountedScores(zip(codec.pieces, [0.0, 0.0, -2.0, -1.0, -2.0, -3.0, -2.0]))
    pairs = [(left, right) for left in range(7) for right in range(7)]

    def merged(text):
        parts = [*text]
        while True:
            scores = [dict(codec.scores).get(a + b, -9.0) for a, b in zip(parts, parts[1:])]
            if not scores or max(scores) == -9.0:
                return parts
            at = scores.index(max(scores))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    pieces = codec.pieces
    expected = [merged(pieces[left] + pieces[right]) == [pieces[left], pieces[right]] for left, right in pairs]
    assert [codec._stay_apart(left, right) for left, right in pairs] == expected
    assert any(expected) and not all(expected)
    codec.scores.asked = 0
    codec._stay_apart(5, 5)
    codec._stay_apart(4, 4)
    assert codec.scores.asked <= 4


def test_piece_ids_are_those_of_the_model():
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    codec, processor = piece_codec.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    parts = [" ", "  ", "\n", "\t", "\0", "▁", "the", "The", "ing", "in", "er", "a", "aa", "é", "12", "==", "漢字", "😀", "\u0378"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["the", "a" * 500, *filter(None, made_up_documents().values())]
    for text in texts:
        assert np.frombuffer(codec.encode(text), dtype=np.int32).tolist() == processor.encode(text), text


def test_languages(spark, nothing):
    rng = random.Random(3)
    sounds = {"aa": ["lo", "mi", "ra", "ten"], "bb": ["sch", "üb", "ung", "ker"]}
    word = lambda lang: "".join(rng.choices(sounds[lang], k=3))
    rows = [(n, " ".join(word(lang) for _ in range(30)), lang) for n in range(60) for lang in sounds]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    filters = language.learn_languages(df.where("doc_id < 40"))
    found = language.add_language(df.where("doc_id >= 40"), filters).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)
    assert [language.identify(t, filters) for t in (None, "", "12 %", "½ ²")] == [("und", 0.0)] * 4
    assert language.learn_languages(df.where("false")).languages == []


def test_unlabelled_documents_with_letters_are_kept(spark):
    rows = [(1, "Some words", None), (2, "été", None), (3, "12 %", None), (4, "", None), (5, None, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert sorted(r["doc_id"] for r in language.keep_identified(df).collect()) == [1, 2]


def test_languages_without_labels_are_dropped(spark):
    rng = random.Random(3)
    known = [" ".join("".join(rng.choices(["lo", "mi", "ra", "ten"], k=3)) for _ in range(30)) for _ in range(40)]
    rows = [(n, text, "aa") for n, text in enumerate(known)]
    rows += [(100, "Это другой язык", None), (101, "buv kwex jud gwyp " * 9, None), (102, "1 ½", None), (103, known[0], None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in language.keep_identified(df).collect()} == {*range(40), 103}


def test_a_tiny_share_is_not_rounded_to_nothing(spark):
    rows = spark.range(3_000_000)
    assert 0 < share_of(rows, "id", 5e-6).count() < 60
    assert share_of(rows, "id", 1.0).count() == 3_000_000
    assert abs(share_of(rows, "id", 0.1).count() - 300_000) < 5000


def test_toxicity(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for n in range(400):
        words = rng.choices(WORDS, k=40) + [f"w{rng.randint(0, 9**6)}" for _ in range(9)]
        if n % 4 == 0:
            words[5], words[9] = "nastyword", "vileword"
        rows.append((n, " ".join(words)))
        labels.append((n, int(n % 4 == 0)))
    documents = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id int, text string")
    table = spark.createDataFrame(labels + [(900, 1), (5000, None)], "doc_id int, toxic int")
    model = toxicity.learn_toxicity(documents, table.where("doc_id % 3 <> 1"))
    found = {r["doc_id"]: r for r in toxicity.add_toxicity(documents, model).collect()}
    assert all((found[n]["score"] >= 0.7) == bool(toxic) for n, toxic in labels)
    assert found[0]["passages"] == [5, 9] and found[900]["score"] == found[901]["score"] < 0.5
    assert toxicity.learn_toxicity(documents, table.where("false")).scores == {}


def test_unseen_forms_of_toxic_words_are_recognised(spark):
    rng = random.Random(7)
    rows = []
    for n in range(400):
        words = [f"{rng.choice(WORDS)}{rng.choice('abcdefgh')}{rng.choice('klmnop')}" for _ in range(40)]
        if n % 4 == 0:
            words[5], words[9] = (f"vile{''.join(rng.choices('aeioubdfg', k=6))}" for _ in range(2))
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.add_toxicity(table.where("doc_id >= 300"), model).collect()
    assert all((row["score"] >= 0.7) == bool(row["toxic"]) for row in found)


def test_only_copies_with_the_same_label_are_learned_once(spark):
    rng = random.Random(1)
    passage = " ".join(rng.choices(WORDS, k=30))
    own = [" ".join(f"w{rng.randint(0, 9**6)}" for _ in range(40)) for _ in range(40)]
    rows = [(n, f"{passage} {text}", 0) for n, text in enumerate(own)]
    copies = [(n + 100, text, toxic) for n, text, _ in rows for toxic in (0, 1)]
    found = toxicity._without_copies(spark.createDataFrame(copies + rows, "doc_id int, text string, toxic int"))
    found = [(r["text"], r["toxic"]) for r in found.collect()]
    assert len(set(found)) == len(found) and len(found) >= 70
    assert toxicity._without_copies(spark.createDataFrame([(2, "a b", 1), (1, "a  b", 1)], "doc_id int, text string, toxic int")).first()["text"] == "a  b"


def test_maximal_segments_are_the_best_ones():
    # Costs between hits: near hits join, far ones stay apart.
    assert [s[:2] for s in toxicity.maximal_segments([(0, 2.0), (3, 2.0), (100, 1.0)])] == [(0, 3), (100, 100)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 8)).round(1)
    vectors[10:20] = vectors[0]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(9000, None), (9001, [float("nan")] * 8), (9002, [])]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = vector_search.top_inner_products(table.repartition(3), table.where("vec_id % 50 = 0"), 5)
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, len(whole), 50):
        scores = whole @ whole[q]
        best = [n for n in np.lexsort((np.arange(len(whole)), -scores)) if n != q][:5]
        want |= {(q, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.top_inner_products(table, table.where("false"), 5).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    rows = [(n, [1.0, 2.0]) for n in range(9)] + [(9, [1.0, 2.0, 3.0])]
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))


def test_quality_ranks_noise_below_prose(spark, nothing):
    rng = random.Random(6)
    varied = lambda: rng.choice(WORDS)[:5] + rng.choice(["", "ing", "er", "ly", "tion"]) + rng.choice("aeiou")
    prose = [" ".join(varied() for _ in range(60)) + "." for _ in range(150)]
    noise = [" ".join(w + "%%%" for w in rng.choices(WORDS, k=30)) for _ in range(25)]
    noise += [(rng.choice(WORDS).upper() + "!! ") * 40 for _ in range(25)]
    rows = [(n, t) for n, t in enumerate(prose + noise)] + [(900, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["quality"] for r in weak_quality.add_quality(documents, weak_quality.learn_quality(documents)).collect()}
    assert min(found[n] for n in range(150)) > max(found[n] for n in range(150, 200))
    assert found[900] < 0.5
    assert weak_quality.learn_quality(nothing).sum() == 0
