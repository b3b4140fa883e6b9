"""Main text, languages, probabilities, pseudonyms, tokens and secrets on small texts made up for the tests."""

from __future__ import annotations

import base64
import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from slotwise.llm import byte_bpe, language_id, language_model, packed_tokens, pseudonyms, secret_scan
from slotwise.llm.arrays import NOT_SPACE, words
from slotwise.llm.page_text import extract, main_text


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_words_hash_alike_wherever_they_stand():
    data = b"one two  one\n" + b"x" * 3_000_000 + b" two one"
    starts, ends, hashes = words(data, NOT_SPACE)
    found = [data[s:e] for s, e in zip(starts, ends)]
    assert found == data.split()
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


PAGE = """<html><head><title>Site</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<div id="topMenu"><ul><li><a href="/">Home</a></ul></div><header>Site header</header>
<div><h1>A  title</h1><div class="story"><p>The first paragraph is long enough &amp; has <a href="x">a link</a> in it.
<p>Another one follows,<br>with a break and some more words to read.</div></div>
<form><label>Name</label><input></form><div class="comments"><p>First!</p></div><footer>&copy; all</footer></body></html>"""


def test_main_text_of_a_page(spark):
    expected = ("A title\nThe first paragraph is long enough & has a link in it.\n"
                "Another one follows, with a break and some more words to read.")
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "just text"),
                                   (6, "u", "<div>" * 3000 + "deep" + "</div>" * 3000)], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract(pages).collect()}
    assert found == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("just text", 9), 6: ("deep", 4)}


def test_wrappers_named_after_the_layout_keep_their_article():
    """The pages are made up for this test."""
    article = "".join(f"<p>Paragraph {i} of the article says something worth reading.</p>" for i in range(5))
    rest = '<div class="sidebar">Elsewhere</div><input><button>Go</button>'
    comments = '<div class="comments"><p>' + "I disagree. " * 90 + "</p></div>"
    expected = "\n".join(f"Paragraph {i} of the article says something worth reading." for i in range(5))
    for opening in ('<form id="aspnetForm">', '<div class="content no-sidebar">', '<div class="page has-header">', '<div class="navLayout">'):
        closing = "</form>" if "form" in opening else "</div>"
        for inner in (article, f"<article>{article}</article>"):
            assert main_text(f"<body><nav>Home</nav>{opening}{inner}{rest}{closing}{comments}</body>") == expected
    assert main_text(f"<body>{article}<form><p>Write to us</p><input></form></body>") == expected


def test_badly_nested_pages_take_linear_time():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + "text" + "</span></p>" * 20_000) == "text"
    assert time.process_time() - start < 5


def test_very_long_addresses_and_numbers_pass_through(spark):
    """The address and the card number are made up for this test."""
    rows = ["x@a" + ".a" * 50_000, "4111 1111 1111 1111 " * 5_000, "1 " * 100_000, "a." * 100_000 + "@"]
    found = [r.text for r in pseudonyms.pseudonymise(_documents(spark, rows), "key").orderBy("doc_id").collect()]
    assert found[0] != rows[0] and found[1] != rows[1] and found[2:] == rows[2:]
    assert list(map(len, found[1:])) == list(map(len, rows[1:]))


def test_usual_words_are_counted_over_all_texts(spark):
    texts = ["The cat, the CAT and the hat" * 3, None, "", "ab " * 9, "cat" + "s" * 20, "naïve cat"]
    words, pairs = secret_scan.usual_words(_documents(spark, texts).repartition(3))
    assert words == {"the", "cat", "and", "hat", "hatthe"}
    counts = Counter(a + b for t in texts if t for w in re.findall("[a-z]+", t.lower()) if 3 <= len(w) <= 15 for a, b in zip(w, w[1:]))
    from_h = sum(n for pair, n in counts.items() if pair[0] == "h")
    assert pairs[ord("h"), ord("e")] == pytest.approx(np.log(counts["he"] / from_h))
    assert pairs[ord("q"), ord("u")] == pytest.approx(np.log(1 / 128)) and pairs[ord("h"), ord("z")] == pytest.approx(np.log(secret_scan.RARE))


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ba", "ke", "lu", "mi"], "bb": ["sch", "ung", "tz", "ei"], "cc": ["ción", "ñe", "os", "rra"]}
    rng = random.Random(3)
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language_id.fit(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    new = [text(lang, 20).upper() for lang in ("aa", "bb", "cc")] + ["", None, "123 !?", "漢字漢字漢字漢字漢字漢字" * 9]
    found = sorted(language_id.identify(_documents(spark, new), model).collect())
    assert [r.lang_pred for r in found[:6]] == ["aa", "bb", "cc", "und", "und", "und"]
    assert [r.rejected for r in found] == [False, False, False, True, True, True, True]
    assert all(0 <= r.score <= 1 for r in found)
    kept = language_id.keep_identified(_documents(spark, new), model)
    assert kept.columns == ["doc_id", "text", "ids"] and kept.count() == 3
    assert language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string")) is None
    assert {r.lang_pred for r in language_id.identify(_documents(spark, new), None).collect()} == {"und"}


def test_text_probabilities(spark):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(60)]
    follow = {w: rng.sample(common, 4) for w in common}

    def text():
        out = [rng.choice(common)]
        while len(out) < 60:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, text(), i % 4 == 0) for i in range(200)] + [(900, None, True), (901, "", False), (902, "New words\tW1", None)]
    found = {r.doc_id: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert len(found) == len(rows)
    assert found[900].n_tokens == found[901].n_tokens == 1 and found[902].n_tokens == 4
    learned = [(t or "").lower().split() for _, t, held in rows if not held]
    assert found[0].train_tokens == sum(map(len, learned)) + len(learned)
    held = [found[i] for i in range(0, 200, 4)]
    seen = set().union(*learned)
    assert all(r.held_out and r.n_tokens == 61 and r.n_known == 1 + sum(w in seen for w in rows[r.doc_id][1].split()) for r in held)
    # the next word is one of four, which only a model of contexts can know
    assert np.mean([r.perplexity for r in held]) < 10 < np.mean([10 ** (-r.base_score / r.n_tokens) for r in held])
    assert language_model.score(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0


def test_pseudonyms_keep_format_validity_and_links(spark):
    values = ["4242 4242 4242 4242", "4242-4242-4242-4242", "+1 (017) 555-7713", "1985-02-28", "31.12.1999", "123-45-6789",
              "97.51.17.173", "DE89 3704 0044 0532 0130 00", "some.one@mail.example"]
    kept = ["4242424242424241", "1985-02-30", "version 3.0", "000-12-3456", "300.1.1.1", "DE00 3704 0044 0532 0130 00", "2024", ""]
    frame = _documents(spark, [f"({v}), {v}." for v in values] + kept + [None])
    new = [r.text for r in pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect()]
    assert new[len(values):] == kept + [None]
    shape = lambda s: "".join("9" if c.isdigit() else c for c in s)
    for old, text in zip(values, new):
        first, second = text[1:].split("), ")
        assert first == second.removesuffix(".") != old
        if "@" not in old and "." not in old:
            assert shape(first) == shape(old)
    digits = lambda s: "".join(filter(str.isdigit, s))
    card = digits(new[0].split(")")[0])
    assert card == digits(new[1].split(")")[0])
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    iban = new[7][1:].split(")")[0].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    again = [r.text for r in pseudonyms.pseudonymise(frame, "other key").orderBy("doc_id").collect()]
    assert all(a != b for a, b in zip(new[:len(values)], again))


def test_personal_values_beside_other_numbers_and_words_are_replaced(spark):
    """The card and account numbers are made up for this test; X marks what must change."""
    card, other = "4242 4242 4242 4242", "7536784127813050"
    cases = [(f"{other} 4845168114407328", [other]), (f"{card} 123", [card]), (f"3 {card}", [card]), (f"{card} {card}", [card]),
             (f"12 {card}-{other} 7", [card, other]), (f"{card} 2020-01-31", [card, "2020-01-31"]), ("37828 22463 10005 77", ["37828 22463 10005"]),
             (f"+1 555 123 4567 {card}", ["555 123 4567", card]),
             ("BE68 5390 0754 7034 BIC", ["BE68 5390 0754 7034"]), (f"BE68 5390 0754 7034 {card}", ["BE68 5390 0754 7034", card]),
             ("31/12/1999 and 12/31/1999", ["31/12/1999", "12/31/1999"]), ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18", [])]
    new = [r.text for r in pseudonyms.pseudonymise(_documents(spark, [t for t, _ in cases]), "key").orderBy("doc_id").collect()]
    for (old, values), text in zip(cases, new):
        assert len(text) == len(old) and not any(v in text for v in values), (old, text)
        for v in values:
            old = old.replace(v, "X" * len(v))
        assert all(a == b for a, b in zip(old, text) if a != "X"), (old, text)
    assert new[1][:19] == new[2][2:] == new[3][:19] == new[3][20:]


def test_dates_with_the_day_first_stay_different(spark):
    frame = spark.range(20_000).selectExpr("id as doc_id", "date_format(date_add(date'1990-01-01', cast(id as int)), 'dd/MM/yyyy') as text")
    assert pseudonyms.pseudonymise(frame, "key").select("text").distinct().count() == 20_000


def test_different_numbers_get_different_pseudonyms(spark):
    frame = spark.range(3000).selectExpr("id as doc_id", "format_string('1%02d-55-%04d', id % 90 + 1, id + 1) as text")
    new = pseudonyms.pseudonymise(frame, "key")
    assert new.select("text").distinct().count() == 3000
    assert new.where("text rlike '^[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}$'").count() == 3000


def test_bpe_of_long_texts_equals_the_library_and_decodes(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    rng = random.Random(2)
    chunk = byte_bpe.CHUNK
    texts = ["don't stop", "", None, " ".join(rng.choices(["a", "Straße", "12345", "don't", "\n\n ", "…"], k=3 * chunk // 4)),
             "1" * (chunk + 10), " " * (2 * chunk + 5) + "x", "y" * chunk, "z " * (chunk // 2) + " \n b"]
    library = byte_bpe._encoding(ranks)
    found = byte_bpe.decode(byte_bpe.encode(_documents(spark, texts), ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.data).decode() == text
    assert base64.b64encode(byte_bpe.token_bytes(ranks)[0]).decode() == open(path).readline().split()[0]


def test_packing_and_random_access(tmp_path):
    rng = np.random.default_rng(1)
    for vocabulary in (2, 1000, 49_408, 2**31):
        ids = rng.integers(0, vocabulary, 20_001).astype(np.uint32)
        bits = (vocabulary - 1).bit_length()
        data = packed_tokens.pack(ids, bits)
        assert len(data) == -(-len(ids) * bits // 8) and (packed_tokens.unpack(data, bits, len(ids)) == ids).all()
        with open(tmp_path / "ids", "wb") as stream:
            writer = packed_tokens.TokenFileWriter(stream, vocabulary)
            for doc_id, part in enumerate(np.split(ids, [0, 7, 9_000])):
                writer.add(doc_id, part)
            writer.finish()
        with open(tmp_path / "ids", "rb") as stream:
            file = packed_tokens.TokenFile(stream, os.path.getsize(tmp_path / "ids"))
            assert (file.ids(8_190, 8_195) == ids[8_190:8_195]).all() and (file.ids(0, 20_001) == ids).all()
            assert file.bounds.tolist() == [0, 0, 7, 9_000, 20_001] and not len(file.ids(5, 5))


def test_token_files_equal_the_library(spark, tmp_path):
    definition = packed_tokens.read_definition(spark, tokenizer_file("word_bpe_49k.json"))
    texts = ["It's  a\ttest… The. the, THE, É. e.. O'K, <|ENDOFTEXT|>. . ,", None, "", "É　x<|endoftext|>y\r\nz", "word " * 5000]
    files = packed_tokens.write_token_files(_documents(spark, texts), str(tmp_path), definition, 1)
    found = packed_tokens.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    tokenizer, start = packed_tokens._tokenizer(definition)[0], 0
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == start
        start += len(ids)
    assert json.loads(definition)["model"]["type"] == "BPE"


def test_secrets_are_told_from_look_alikes(spark):
    """The keys and the long words are made up for this test."""
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    plain = lambda: "".join(rng.choices(["ther", "ing", "tion", "and", "over"], k=7))
    texts, real = [], set()
    for i in range(200):
        if i % 2:
            texts.append(f'the value token = "{key()}" and more')
            real.add(i)
        else:
            texts.append(f"a very long word {plain()} and more ther ing tion and over")
    frame = _documents(spark, [*texts, None, ""])
    everything = secret_scan.candidates(frame)
    labelled = secret_scan.rule_labelled(everything.where("doc_id < 100"))
    found = secret_scan.judge(everything, labelled).collect()
    assert {r.doc_id for r in found} == real
    assert all(r.length == 40 and r.preview == texts[r.doc_id][r.start:r.start + 4] for r in found)
    assert secret_scan.judge(everything, labelled.where("label = 1")).count() == 200
    assert secret_scan.judge(secret_scan.candidates(frame.limit(0)), labelled).count() == 0


def test_secrets_of_any_length_are_candidates_without_their_names(spark):
    """All keys and passwords are made up for this test."""
    long, short = "aB3" * 200, "x7Kq-29!z"
    texts = [f"see {long}== here", f"API_KEY=abc123{'d4' * 10}", f'password: "{short}"', f"db_pwd={short}, next", "https://host.example/?token=a1b2c3&page=2",
             "at 10:30 x = 5", f"SECRET_KEY_OF_THE_SERVICE={'0a' * 12}", "password: é9"]
    found = secret_scan.candidates(_documents(spark, texts)).orderBy("doc_id", "start").collect()
    values = [[r.value for r in found if r.doc_id == i] for i in range(len(texts))]
    assert values == [[long + "=="], [f"abc123{'d4' * 10}"], [short], [short], ["a1b2c3"], [], ["SECRET_KEY_OF_THE_SERVICE", "0a" * 12], ["é9"]]
    assigned = secret_scan.FEATURES.index("assigned")
    assert [r.features[assigned] for r in found] == [0, 1, 1, 1, 1, 0, 1, 1]
