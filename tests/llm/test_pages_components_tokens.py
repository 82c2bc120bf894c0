"""Main text of pages, whitened vectors and aligned tokenizers on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import token_alignment, whitening
from tickerpulse.llm.html_extraction import extract_pages, main_text

MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News and weather</a><li><a href='/s'>Sport</a></ul>"
PARTS = ["The harbour wakes early, and by six the first boats are back with their catch.", "Short one.",
         "Buyers walk from crate to crate, and nobody speaks louder than needed until the bell rings.", "Then it is over & done."]
BODY = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in PARTS)
LONG_COMMENT = "So true, I think so too. " * 20
LAYOUTS = {
    "marked article": f"<head><title>T</title></head><header><p>{LONG_COMMENT}</p></header><nav>{MENU}</nav><main><article><header><h1>Fish</h1>"
                      f"</header>{BODY}<aside>Read also</aside><section id=comments><article><p>{LONG_COMMENT}</p></article></section>"
                      "<footer>By X</footer></article></main><footer>&copy; 2020</footer>",
    "named parts": f"<body class='has-sidebar'><div id=header>Site</div><div id=navbar>{MENU}</div><div id=content><h1>Fish</h1>{BODY}</div>"
                   f"<div class='side-bar sidebar'><p>{LONG_COMMENT}</p></div><div class=cookie-notice>{LONG_COMMENT}</div>",
    "no names": f"<div class=a>{MENU}</div><div class=b><h1>Fish</h1>{BODY}</div><div class=c><a href=/i>Imprint</a> <a href=/p>Privacy</a></div>",
    "page in a form": f"<form id=f><div class=menu>{MENU}</div><div><h1>Fish</h1>{BODY}</div></form>",
    "search form": f"<form>Search this site <input></form><main><h1>Fish</h1>{BODY}</main>",
    "table": f"<table><tr><td>{MENU}<td><h1>Fish</h1>{BODY}</table>",
    "headline apart": f"<div><div class=entry-header><h1>Fish</h1></div><div class=entry-content>{BODY}</div><div class=share>Share this</div></div>",
    "broken off": f"<nav>{MENU}</nav><article><h1>Fish</h1><b>{BODY}</b></div><p clas",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_text_is_whole_and_alone(layout):
    assert main_text(LAYOUTS[layout]) == " ".join(["Fish", *PARTS])


def test_markup_and_white_space():
    html = "<p> a&nbsp;\n b<b>c</b><br>d &lt;e&gt; &#233;&eacute; &unknown; <script>var t='</p>';</script><!-- no --><![if x]>f<p>g"
    assert main_text(html) == "a bc d <e> éé &unknown; f g"
    for nothing in (None, "", "<p>", "<!-- a", "<script>var a", "<a" * 100):
        assert main_text(nothing) == ""


def test_pages_keep_their_columns(spark):
    rows = [(1, None, "x"), (1, "<p>é</p>", None), (1, "<p>é</p>", None), (None, "<p>" + "long text " * 90_000, "y")]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert sorted((str(r.record.page_id), r.record.text or "", len(r.text)) for r in got.collect()) == [
        ("1", "", 1), ("1", "", 1), ("1", "x", 0), ("None", "y", 899_999)]
    assert extract_pages(got.select("record.*").limit(0)).count() == 0


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(rows)],
                                 "vec_id long, vector array<double>").repartition(5)


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(0)
    # Far from the origin, with deviations from 1e-4 to 100: a plain Gram matrix loses the small ones.
    rows = rng.normal(size=(800, 6)) * np.logspace(-4, 2, 6) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e6
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0] * 5, [1, 2]]
    df = vectors_of(spark, [*rows, *odd])
    model = whitening.fit(df, components=5)
    centred = rows - rows.mean(0)
    _, deviations, directions = np.linalg.svd(centred, full_matrices=False)
    assert model.n == 800 and model.identity_error < 1e-6
    np.testing.assert_allclose(model.variances, deviations[:5] ** 2 / 800, rtol=1e-6)
    np.testing.assert_allclose(np.abs((model.directions * directions[:5]).sum(1)), 1, rtol=1e-6)
    got = {r.record.vec_id: r.whitened for r in whitening.whiten(df, model).collect()}
    assert sorted(got) == list(range(800))
    white = np.array([got[i] for i in range(800)])
    np.testing.assert_allclose(white.T @ white / 800, np.eye(5), atol=1e-6)


def test_whitening_without_enough_vectors(spark):
    flat = np.random.default_rng(1).normal(size=(50, 2)) @ [[1, 0, 1, 0], [0, 1, 1, 0]]  # two of four directions
    assert len(whitening.fit(vectors_of(spark, flat)).variances) == 2
    for rows in ([], [None], [[1, 2]], [[1, 2]] * 3):
        df = vectors_of(spark, rows)
        model = whitening.fit(df)
        assert len(model.variances) == 0 and [r.whitened for r in whitening.whiten(df, model).collect()] == [[]] * model.n


def overlaps(vocabularies, text):
    """Groups and linked pairs of one text, by comparing the bytes of all tokens."""
    ids = [v.encode([text])[0] for v in vocabularies] if text else [[], []]
    if any(b"".join(v.tokens[i] for i in x) != (" " + text).encode() for v, x in zip(vocabularies, ids) if text):
        return [[], []], "", []
    spans = []
    for v, x in zip(vocabularies, ids):
        ends = np.cumsum([0] + [len(v.tokens[i]) for i in x]).tolist()
        spans.append(list(zip(ends, ends[1:], x)))
    links = [(x, y) for a, b, x in spans[0] for c, d, y in spans[1] if max(a, c) < min(b, d)]
    cuts = sorted({b for _, b, _ in spans[0]} & {b for _, b, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for a, _, i in s if low <= a < high) for s in spans) for low, high in zip([0, *cuts], cuts)]
    return ids, ";".join(groups), links


def test_alignment_equals_comparison_of_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHUNKS", 8)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    texts = ["The unbelievable cat's meow", "the  cat \n\n sat\t ", " ", "", None, "naïve 日本語 text 🙂", "a ▁ b", "same text twice", "same text twice",
             "<|endoftext|> </s> <0x41> is plain text", "x y 　z \x1c q", "word " * 3_000, "o" * 5_000, "the cat", "The cat the cat"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    vocabularies = token_alignment.ByteLevelVocabulary(open(files[0]).read()), token_alignment.PieceVocabulary(open(files[1], "rb").read())
    found = [overlaps(vocabularies, t) for t in texts]
    n_docs, best = {}, {}
    for _, _, links in found:
        for pair in set(links):
            n_docs[pair] = n_docs.get(pair, 0) + 1
    for (a, _), n in n_docs.items():
        best[a] = max(best.get(a, 0), n)
    want = [(i, len(ids[0]), len(ids[1]), groups.count(";") + bool(groups), len(links), sum(n_docs[p] == best[p[0]] for p in links),
             sum(n_docs[p] for p in links), groups) for i, (ids, groups, links) in enumerate(found)]
    got = token_alignment.align_tokenizers(docs.repartition(3), *files)
    assert sorted(map(tuple, got.collect())) == want
    digests = {r.doc_id: r.groups for r in token_alignment.align_tokenizers(docs.where("doc_id < 5"), *files, digest=True).collect()}
    assert len(digests[0]) == 64 and digests[3] == digests[4] == ""
    assert token_alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_repeated_chunks_are_looked_up_once():
    class Counted(dict):
        asked = 0

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    folder = os.environ["TOKENIZER_DIR"]
    a = token_alignment.ByteLevelVocabulary(open(os.path.join(folder, "byte_bpe_50k.json")).read())
    b = token_alignment.PieceVocabulary(open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read())
    block = token_alignment.Block(a, b, token_alignment.marked_ids(max(len(a.tokens), len(b.tokens))))
    block.numbers = Counted()
    (chunks, counts, groups), = block.add([" ".join(["again"] * 1_000)], False)
    assert len(chunks) == 1_000 and counts[0] == 1_000 * len(a.encode(["again"])[0]) and groups.count(";") == 999
    assert block.numbers.asked == 1
