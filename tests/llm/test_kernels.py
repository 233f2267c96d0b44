"""Array code of the text operators against plain Python."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stellate.llm import jaccard, main_text, mixture, packing, pieces, toxicity, vectors
from stellate.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for case in range(300):
        text = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 40)), 1 + case % 3).astype(np.int64)
        plain = text.tolist()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        shared = common_prefixes(text, order, np.full(len(text), len(text)))
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            assert shared[b] == len(os.path.commonprefix([plain[a:], plain[b:]]))


def test_main_text_leaves_page_furniture():
    # A made-up page with unclosed tags, a reader comment and a script that holds markup.
    page = """<html><head><title>No</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=x>One</a></ul></nav><div id="content"><h1>A &amp; B</h1><p>First, a long sentence;
    it goes on.<br>More.<p>Second sentence, also long enough.</div><div class="comments"><p>Nice, really nice post.</div>
    <aside>Side, bar.</aside><form>Sign up, now.</form><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == (
        "A & B First, a long sentence; it goes on. More. Second sentence, also long enough."
    )
    assert [main_text.main_text(p) for p in (None, "", "<p>", "<a>only</a>")] == [""] * 4


def test_main_text_keeps_labelled_wrappers_and_linked_headlines():
    body = "<p>First, a long sentence; it goes on.<p>Second sentence, also long enough."
    want = "Title First, a long sentence; it goes on. Second sentence, also long enough."
    for page in (
        f'<div class="content has-sidebar"><article><h1><a href=x>Title</a></h1>{body}</article><div class=sidebar>Side, bar.</div></div>',
        f'<div id="page-with-comments"><div><h1><a href=x>Title</a></h1>{body}</div><div class="comments"><p>Nice.</div></div>',
    ):
        assert main_text.main_text(page) == want


@pytest.mark.parametrize("before, after", [
    ("", '<div class="comments">' + "<p>Nice, really nice post, thanks." * 40 + "</div>"),
    ("", '<div id="comments">' + "<article><p>Nice, really nice post, thanks.</article>" * 9 + "</div>"),
    ("", '<ol class="comment-list">' + '<li><article class="comment"><p>Nice, really nice post.</article>' * 9 + "</ol>"),
    ('<div class="cookie-notice">' + "<p>We use cookies, as all sites do; accept them." * 30 + "</div>", ""),
])
@pytest.mark.parametrize("article", [
    "<article>{0}{1}</article>", "<main>{0}{1}</main>", "<div>{0}</div><div>{1}</div>", '<div class="post has-sidebar">{0}{1}</div>',
    '<div class="sidebar layout"><main>{0}{1}</main></div>', '<div class="search layout"><article>{0}{1}</article></div>',
])
def test_main_text_is_the_article_however_long_the_furniture(before, after, article):
    # Made-up pages; comments and notices hold more text than the article.
    body = article.format("<h1>Title</h1><p>First, a long sentence; it goes on, and on.", "<p>Second, the last part of it.")
    want = "Title First, a long sentence; it goes on, and on. Second, the last part of it."
    assert main_text.main_text(f"<body>{before}{body}{after}</body>") == want


def test_toxicity_cut_flags_rare_toxic_texts():
    rng = np.random.default_rng(8)
    plain, bad = [f"w{i}" for i in range(500)], [f"zzbad{i}" for i in range(10)]  # made-up words
    toxic = rng.random(4000) < 0.05
    texts = [" ".join([*rng.choice(plain, 60), *(rng.choice(bad, 2) if y else [])]) for y in toxic]
    def sets(part):
        rows, features = zip(*[(first + r, f) for first, _, r, f in toxicity.word_sets(pa.array(part))], strict=True)
        return np.concatenate(rows), np.concatenate(features).astype(np.int64)
    model = toxicity.fit(*sets(texts[:2000]), toxic[:2000].astype(float))
    flagged = toxicity.predict(model, pa.array(texts[2000:])) >= 0.5
    assert flagged[toxic[2000:]].mean() > 0.95 and flagged[~toxic[2000:]].mean() < 0.01


def test_targets_and_splitting_tree():
    target = mixture.targets([100, 100, 10], [3, 1, 2], 1.5, 2)
    assert target.sum() == pytest.approx(315) and target[2] == 20 and target[0] == 200
    quotas = np.array([50, 7, 0, 31])
    split = mixture.split_quotas(quotas, 6, np.random.default_rng(1))
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 1


def test_place_levels_bytes():
    sizes = np.random.default_rng(2).integers(1, 1000, (500, 3))
    load = np.bincount(packing.place(sizes, 8), sizes[:, 0])
    assert np.ptp(load) <= 2


def test_connect_finds_exactly_the_linked_sets():
    rng = np.random.default_rng(3)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.choice(base, 60 - n, False), 1000 * (i + 1) + np.arange(n)]).astype(np.uint64)
            for i, n in enumerate(rng.integers(0, 9, 80))]
    copies = rng.integers(1, 5, 80)
    label, links = jaccard.connect(sets, np.full(80, 2), 85, copies)
    assert len(set(zip(label, jaccard.connect(sets, np.full(80, 2), 85)[0], strict=True))) == len(set(label))
    want, counted, across = np.arange(80), np.zeros(80, int), np.zeros(80, int)
    for i in range(80):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared):
                want[want == want[i]] = want[j]
                counted[i] += copies[j]
                counted[j] += copies[i]
                if i % 2 != j % 2:
                    across[i] += copies[j]
                    across[j] += copies[i]
    assert links.tolist() == counted.tolist()
    assert jaccard.connect(sets, np.arange(80) % 2, 85, copies)[1].tolist() == across.tolist()
    assert len(set(zip(label, want, strict=True))) == len(set(label)) == len(set(want))


def test_classifier_is_indifferent_to_swapped_identity_terms():
    # Invented sentences: the label follows one insult, but leans towards one group.
    texts = [f"{who} {what} x{i % 7}" for i in range(200) for who, what in
             [("women", "zzbad" if i % 4 else "fine"), ("men", "fine" if i % 4 else "zzbad")]]
    labels = np.array(["zzbad" in t for t in texts], float)
    rows, features = zip(*[(first + r, f) for first, _, r, f in toxicity.word_sets(pa.array(texts))], strict=True)
    model = toxicity.fit(np.concatenate(rows), np.concatenate(features).astype(np.int64), labels)
    score = toxicity.predict(model, pa.array(["women", "men", "women zzbad", "fine", None, ""]))
    assert abs(score[0] - score[1]) < 0.05 and score[2] > 0.5 > score[3] and score[4] == score[5]


def test_pieces_decode_to_the_text_and_match_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_vocabulary(path)
    texts = ["", " ", "  a  b ", "Hello world, hello!", "日本語 😀\n\tx", "ab" * 100, "<s> </s>", "a▁b"]
    length = np.diff(vocabulary.spelled_at)
    seen = []
    for dropout, seed in ((0, 0), (0.3, 1), (0.3, 1), (0.3, 2)):
        (_, at, ids), = pieces.encode_texts(vocabulary, pa.array(texts), np.zeros(len(texts), np.uint64), dropout, seed)
        seen.append(ids.tolist())
        for i, text in enumerate(texts):
            own = ids[at[i] : at[i + 1]]
            spelled = vocabulary.spelled[pieces.spread(vocabulary.spelled_at[own], length[own])].tobytes()[1:]
            assert spelled.decode() == text
            assert dropout or "▁" in text or own.tolist() == library.encode(text)
    assert seen[1] == seen[2] != seen[3]


def test_each_occurrence_of_a_word_has_its_own_dropout():
    pytest.importorskip("sentencepiece")
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    texts = pa.array([" ".join(["international"] * 300)] * 2)
    (_, at, ids), = pieces.encode_texts(vocabulary, texts, np.array([5, 6], np.uint64), 0.1, 0)
    one, other = ids[: at[1]].tolist(), ids[at[1] :].tolist()
    assert one != other
    length = np.diff(vocabulary.spelled_at)
    words, size = [[]], 0
    for i in one:
        words[-1].append(i)
        size += length[i]
        if size == len(" international"):
            words.append([])
            size = 0
    assert len(words) == 301 and len({tuple(w) for w in words[:-1]}) > 10


@pytest.mark.parametrize("count", [2_000, 200_000, 100_000_000])
def test_near_vectors_meet_however_many_there_are(count):
    hashes, tables = vectors.table_plan(count, 64, 0.9)
    for cosine in (0.9, 0.92):
        one, other = vectors.pairs_at(cosine, 64, 1000, seed=9)
        assert vectors.meeting(one, other, hashes, tables).any(axis=1).mean() > 0.98


def test_toxicity_fit_makes_no_copies_of_all_words():
    rng = np.random.default_rng(3)
    rows = np.repeat(np.arange(10_000, dtype=np.int32), 400)
    features = rng.integers(0, 1 << toxicity.BITS, len(rows)).astype(np.int32)
    labels = (np.arange(10_000) % 4 == 0).astype(float)
    features[::400] = np.where(labels == 1, 5, 6)
    tracemalloc.start()
    model = toxicity.fit(rows, features, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {5, 6} <= set(model.features) and peak < 100e6
