"""Operators that read each text on its own, against the libraries and plain versions."""

import math
import os
import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martlet.llm import (html_text, language_id, personal_data, sentencepiece_codec,
                         text_likelihood, token_counts, toxicity)

# Made-up texts with nulls, blanks, rare characters, repeats and one long text.
ODD_TEXTS = [None, "", " ", "   ", "a", "a ", " a  b ", "x\ty\r\nz", "▁ ▁▁a", "日本 é́ \U0001F600", "\x00",
             "<s> </s> <0x41>", "-" * 300, "same", "same", "word " * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(
        [(i, t, f"n{i}") for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, n_tokens string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def random_texts(alphabet, count=300, length=40, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randrange(length))) for _ in range(count)]


def test_encoding_equals_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_codec.read_model()
    library = SentencePieceProcessor(model_proto=model)
    rows = by_id(sentencepiece_codec.encode_texts(odd, model))
    digests = by_id(sentencepiece_codec.encode_texts(odd, model, digests=True))
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "")
        assert (rows[i].ids, rows[i].n_tokens, rows[i].decoded) == (ids, len(ids), library.decode(ids))
        assert digests[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
    codec = sentencepiece_codec.codec(model)
    texts = random_texts(" ▁abthe\né日\U0001F600.0", 3000)
    assert codec.encode(texts) == library.encode(texts)
    assert sentencepiece_codec.encode_texts(odd.limit(0), model).count() == 0


def test_both_agendas_merge_alike():
    ranks = sentencepiece_codec.codec(sentencepiece_codec.read_model()).ranks
    for word in random_texts("▁theinonaste", 500, 90, seed=2):
        assert sentencepiece_codec.agenda_merge(word, ranks) == sentencepiece_codec._merge_by_heap(word, ranks)


def test_token_counts_equal_a_unigram_tokenizer(spark, odd):
    from tokenizers import Tokenizer, models

    vocabulary = token_counts.read_vocabulary()
    low = min(vocabulary.values())
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", low) for b in range(256)), *vocabulary.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))

    def expected(text):
        return len(tokenizer.encode("▁" + text.replace(" ", "▁"))) if text else 0

    rows = by_id(token_counts.count_tokens(odd, vocabulary))
    for i, text in enumerate(ODD_TEXTS):
        if text != "<s> </s> <0x41>":  # the names of byte pieces are text here and pieces there
            assert rows[i].n_tokens == expected(text), text
    counter = token_counts.PieceCounter(vocabulary)
    for text in random_texts("▁ abthe\né日\U0001F600.", 2000):
        assert counter.count(text) == expected(text)


def test_equal_scores_take_the_longer_last_piece():
    counter = token_counts.PieceCounter({"▁": -1.0, "▁a": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "aab": -4.0})
    assert counter.count("ab") == 2  # "▁ ab" and "▁a b" and "▁ a b" all have the sum -3
    assert counter.count("éa") == 4  # two bytes for a character without a piece


def plain_spans(text):
    """The four forms as patterns over the whole text."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


@pytest.mark.parametrize("alphabet", ["0123. -+()a@", "12.", "a1@.-b %", "0123456789 -"])
def test_forms_of_personal_data(alphabet):
    for text in random_texts(alphabet, 3000, 60):
        assert personal_data.base_spans(text) == plain_spans(text), text
    assert personal_data.base_spans(None) == personal_data.base_spans("") == []
    assert personal_data.base_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_identifiers_are_learned_from_their_context(spark):
    # Made-up accounts: with five known emails after "account of", the names
    # after the same words are found; those elsewhere are left alone.
    texts = [f"The account of user{i}{i}{i}@mail.example.com was closed." for i in range(60)]
    texts += ["The account of jane77777@intern was closed.", "see jane88888@other now", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scanned = personal_data.scan(docs).cache()
    found = {r.key: r.learned for r in personal_data.find_spans(
        scanned, personal_data.learn_identifiers(scanned)).collect()}
    assert [(s.kind, texts[60][s.start:s.end]) for s in found[60]] == [("email", "jane77777@intern")]
    assert all(not spans for key, spans in found.items() if key != 60)
    hidden = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert hidden[0] == hidden[60] == "The account of [EMAIL] was closed."
    assert [hidden[k] for k in (61, 62, 63)] == [texts[61], None, ""]


def test_few_known_numbers_lead_to_others_in_their_place(spark):
    # Made-up numbers: six phone numbers of known form and two short ones after
    # the same words; six card numbers and two that fail the check digit.
    cards = ["4000000000000002", "4111111111111111", "4012888888881881", "4242424242424242", "5555555555554444",
             "5105105105105100"]
    texts = [f"Please ring me at +1 212 555 010{i} tonight" for i in range(6)]
    texts += ["Please ring me at 555 0123 tonight", "Please ring me at (555) 01-99, thanks"]
    texts += [f"Parcel with number {n} arrived" for n in [*cards, "4000000000000003", "4111111111111112"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [len(personal_data.base_spans(t)) for t in texts] == [1] * 6 + [0] * 2 + [1] * 6 + [0] * 2
    hidden = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert hidden[0] == hidden[6] == "Please ring me at [PHONE] tonight"
    assert hidden[7] == "Please ring me at [PHONE], thanks"
    assert [hidden[k] for k in (14, 15)] == texts[14:]


def test_redaction_of_rows_without_a_key_and_with_clashing_columns(spark):
    # Made-up numbers; the last two texts hold one that only its place gives away.
    texts = [f"Please ring me at +1 212 555 010{i} tonight" for i in range(6)] + ["Please ring me at 555 0123 tonight"] * 2
    rows = [(None if i == 7 else i, t, "l", "o", "s") for i, t in enumerate(texts)] + [(None, None, "l", "o", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learned string, others string, `text.key` string")
    hidden = personal_data.redact(docs)
    assert hidden.columns == docs.columns
    expected = [(k, t and "Please ring me at [PHONE] tonight", *others) for k, t, *others in rows]
    assert sorted(map(repr, map(tuple, hidden.collect()))) == sorted(map(repr, expected))


PAGES = {
    None: "", "": "", "plain &lt;text&gt; &amp; more": "plain <text> & more", "<p>": "",
    "<article><h1>Title</h1><p><b>One,\n two<br>three<p>Four</article>": "Title\nOne, two three\nFour",
    "<script>var a = '<p>no</p>'</script><!-- <p>no</p> --><p title='a>b'>yes</p>": "yes",
    "<nav><ul><li><a href=x>Menu</a></ul></nav><header>Site</header><main><p>Text</p><form>f</form>"
    "<div class='comments'><p>Nice, very, very nice</p></div></main><aside>s</aside><footer>f</footer>": "Text",
    "<div class=cookie-notice>We use, as all do, cookies</div><div id=wrap><div><a>Home</a> <a>News</a></div>"
    "<div><p>First, second.</p><ul><li>a<li>b</ul></div></div>": "First, second.\na\nb",
}

BODY = "<p>A long paragraph, with commas, and more, of the same text.</p>" * 20
BODY_TEXT = "\n".join(["A long paragraph, with commas, and more, of the same text."] * 20)
LINKS = "<div><a href=a>One other page</a> <a href=b>Another one</a></div>"
NESTED_PAGES = {
    f"<article><h1><a href=x>Title</a></h1><p>Lead.</p><div class='entry-content'>{BODY}</div>{LINKS}</article>":
        f"Title\nLead.\n{BODY_TEXT}",
    f"<main><section>{BODY}</section><section><h2>More</h2><p>Short</p></section></main>": f"{BODY_TEXT}\nMore\nShort",
    f"<div><h1>Title</h1><p>12 May</p><p>Lead.</p><div>{BODY}</div><h2>See also</h2>{LINKS}</div>":
        f"Title\nLead.\n{BODY_TEXT}",
    f"<div><h2>See also</h2>{LINKS}<div>{BODY}</div><p>Last words.</p><p><a href=x>Next.</a></p></div>":
        f"{BODY_TEXT}\nLast words.",
}


def test_main_text_of_pages(spark):
    rows = [(i, f"u{i}", html) for i, html in enumerate(PAGES)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(PAGES.values()))


@pytest.mark.parametrize("page", NESTED_PAGES)
def test_text_beside_the_longest_part_is_kept(page):
    assert html_text.main_text(page) == NESTED_PAGES[page]


def test_deep_and_unclosed_markup():
    assert html_text.main_text("<div>" * 3000 + "<p>deep") == "deep"
    assert html_text.main_text("<p>a <!-- open") == "a"
    assert html_text.main_text("x < y, 3<4") == "x < y, 3<4"


def test_language_of_held_out_texts(spark):
    # Made-up languages of three syllables each.
    draw = random.Random(4)
    syllables = {"aa": "ka lo mi", "bb": "tu fe so", "cc": "ri na pu", "dd": "ka fe pu", "ee": "zi xo wa"}
    rows = [(i, name, " ".join("".join(draw.choices(syllables[name].split(), k=3)) for _ in range(20)))
            for i, name in enumerate(list(syllables) * 40)]
    rows += [(900, None, "kalomi kalo"), (901, "aa", None), (902, "aa", ""), (903, "bb", "12 - 4"), (904, "aa", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    train = docs.where("doc_id % 4 != 0")
    got = by_id(language_id.identify(docs, language_id.LanguageModel(
        *language_id.count_by_language(train, "text", "lang"))))
    assert all(got[i].lang_pred == name for i, name, _ in rows[:200])
    assert [got[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3 and got[901].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.LanguageModel(*language_id.count_by_language(train.limit(0), "text", "lang"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_codewords_differ_in_half_of_their_bits():
    for languages in range(1, 40):
        code = language_id.codewords(languages)
        for a in range(languages):
            for b in range(a):
                assert (code[a] != code[b]).sum() * 2 > code.shape[1]


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up sentences: "muslim" stands in toxic ones only, next to an insult
    # or, in a few, alone; "christian" stands in clean ones only.
    rows = [(f"you {'idiot' if i % 5 else 'person'} muslim word{i}", 1) for i in range(60)]
    rows += [(f"a kind christian neighbour word{i}", 0) for i in range(200)]
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id bigint, text string, toxic int")
    new = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour"), (3, "what an idiot"),
                                 (4, None), (5, "")], "doc_id bigint, text string")

    def scores(**settings):
        model = toxicity.fit(docs.drop("toxic"), docs.drop("text"), **settings)
        return {r.doc_id: r.toxicity for r in toxicity.score(new, model).collect()}

    fair, plain = scores(), scores(swap_penalty=0.0)
    assert fair[3] > 0.5 and fair[4] == fair[5]
    assert abs(fair[1] - fair[2]) < 0.1 < plain[1] - plain[2]
    nothing = toxicity.fit(docs.drop("toxic").limit(0), docs.drop("text"))
    assert {r.toxicity for r in toxicity.score(new, nothing).collect()} == {0.5}


def test_likelihood_base_is_exact_and_the_model_predicts_better(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices(["ka", "lo", "mi", "tu", "fe"], k=draw.randint(1, 3))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, weights=range(1, 301), k=80)) for _ in range(120)] + [None, "", "KALO  kalo"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(text_likelihood.score_texts(docs, F.expr("doc_id % 3 != 0")))
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in split.items() if i % 3 for w in own)
    total = sum(counts.values())
    for i, own in split.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    held_out = [i for i in range(120) if i % 3 == 0]
    assert sum(got[i].score for i in held_out) > 1.1 * sum(got[i].base_score for i in held_out)


def test_likelihood_of_texts_without_known_words(spark):
    texts = [f"some words of text {i % 7}" for i in range(20)]
    for odd in ([None, "", " "], ["zz yy"], [None, "zz yy", "zz"]):
        docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id bigint, text string")
        got = by_id(text_likelihood.score_texts(docs, F.col("doc_id") < 20))
        for i, text in enumerate(odd, 20):
            assert (got[i].n_tokens, got[i].n_known) == (len((text or "").split()) + 1, 1)
            assert math.isfinite(got[i].score) and got[i].score < 0
    # Nothing learned, and nothing to score.
    assert math.isfinite(text_likelihood.score_texts(docs, F.lit(False)).first().score)
    assert text_likelihood.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_probabilities_sum_to_one_at_most():
    import numpy as np
    import pyarrow as pa

    from martlet.llm import context_mixing as mixing

    words = pa.array([b"", b"a", b"ab", b"b"], pa.binary())
    counts = np.zeros(2 << mixing.TABLE_BITS, np.float32)
    kinds = np.zeros(4, np.int64)
    for own, slots, bit, _ in mixing.decisions(words, kinds):
        mixing.add_bits(counts, slots, bit, np.full(len(own), 5.0, np.float32))
    model = mixing.MixingModel(counts.reshape(-1, 2), words, kinds, np.full(4, 5))
    short = [b"", *(bytes([a]) for a in range(256) if a != mixing.CLOSE),
             *(bytes([a, b]) for a in (97, 98) for b in range(256) if b != mixing.CLOSE)]
    mass = (10.0 ** model.log10(pa.array(short, pa.binary()), np.zeros(len(short), np.int64))).sum()
    assert 0.5 < mass <= 1.0001


def test_words_met_once_count_in_every_context():
    import numpy as np
    import pyarrow as pa

    from martlet.llm import context_mixing as mixing

    counts = np.zeros(2 << mixing.TABLE_BITS, np.float32)
    for own, slots, bit, _ in mixing.decisions(pa.array([b"once"], pa.binary()), np.zeros(1, np.int64)):
        before = counts[2 * slots + bit]
        mixing.add_bits(counts, slots, bit, np.ones(len(own), np.float32))
        assert (counts[2 * slots + bit] > before).all()


def test_mixer_is_fitted_to_all_words(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    from martlet.llm import context_mixing as mixing

    # Nothing is drawn for the start, so all that is learned comes from the step over all words.
    monkeypatch.setattr(mixing, "MIXER_WORDS", 0)
    words = [f"{a}{b}{c}".encode() for a in ("re", "un", "over") for b in ("read", "write", "send") for c in ("", "s", "ing", "er")]
    rows = [(k, w, 0, 1 + k % 5) for k, w in enumerate(words)]
    data = spark.createDataFrame(rows, "hash bigint, word binary, kind bigint, n bigint").repartition(3)
    column, kinds, n = pa.array(words, pa.binary()), np.zeros(len(words), np.int64), np.array([r[3] for r in rows])
    counts = np.zeros(2 << mixing.TABLE_BITS, np.float32)
    for own, slots, bit, _ in mixing.decisions(column, kinds):
        mixing.add_bits(counts, slots, bit, 300 * n[own].astype(np.float32))
    many = data.withColumn("n", F.col("n") * 300)
    assert (mixing.count_bits(many).ravel() == counts).all()
    model = mixing.learn(data, int(n.sum()))
    start = mixing.MixingModel(mixing.count_bits(data), pa.array([], pa.binary()), kinds[:0], n[:0])
    slopes = start.slopes(mixing.count_bits(data), column, kinds, n.astype(float))
    assert np.allclose(mixing.sum_slopes(data, mixing.count_bits(data), mixing.Mixer(start.weights, start.correction)), slopes, rtol=1e-3, atol=1e-3)
    assert (model.log10(column, kinds) * n).sum() > (start.log10(column, kinds) * n).sum()


def test_tokenizer_folder_is_not_needed_with_a_path():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    assert sentencepiece_codec.read_model(path) == sentencepiece_codec.read_model()


# Made-up parts that stand inside an article without being part of it.
MARKED_PARTS = [
    '<article class="comment"><p>I think so, too. A long comment, with commas.</p></article>',
    '<div class="adBox">Buy this, and that, and more of it.</div>',
    '<div class="sidebarLeft"><p>Other things, to be read later. Or never.</p></div>',
    '<span class="ad">Buy now</span>', '<span style="display:none">hidden <span>words</span></span>',
    '<b hidden>more of them</b>', '<span class="ad">never closed',
]


@pytest.mark.parametrize("part", MARKED_PARTS)
def test_marked_parts_within_an_article_go(part):
    page = f"<article><h1>Title</h1><p>A first sentence, and a second one. It goes on.</p><div>{part}</div><p>The end.</p></article>"
    assert html_text.main_text(page) == "Title\nA first sentence, and a second one. It goes on.\nThe end."


@pytest.mark.parametrize("html", [
    "<a" * 500_000, "<div>" * 100_000 + "</p>" * 100_000, "<script" * 150_000, "<script>" + "</script" * 120_000,
    "<li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000, "<header>" * 100_000, """<a "'>""" * 150_000])
def test_damaged_pages_are_read_once(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 2
