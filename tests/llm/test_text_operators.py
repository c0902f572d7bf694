"""Text-corpus operators on small made-up rows, against brute-force versions."""

import base64
import gzip
import io
import random
import urllib.parse
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import (archives, decontamination, extraction, fm_index, language, mixing, near_duplicates, quality,
                          secrets, token_counts, toxicity)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _row string"
#: Nulls in every column, empty and blank texts, repeated rows, a long text.
ODD = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, None), (None, "one two", "en", None, 7, None),
       (3, " \n\t", "en", "a", 3, None), (3, " \n\t", "en", "a", 3, None), (4, "word " * 30_000, None, "a", 150_000, None),
       (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_text_counts_match_a_plain_count(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "bé", "#", " ", " ", "\n", "\t"]) for _ in range(draw.randint(0, 120)))
             for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.with_text_counts(rows, rows["text"]).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert [got[i][c] for c in quality.COUNTS] == [
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated)]


def test_quality_rejects_only_texts_far_from_their_group(spark):
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(draw.randint(60, 300)))
             for _ in range(200)]
    texts.append(" ".join(f"{i}" + "#$%&" * 12 for i in range(200)))
    rows = spark.createDataFrame([(i, t, "en", "a", len(t), None) for i, t in enumerate(texts)], DOCUMENTS)
    assert [r["doc_id"] for r in quality.judge_quality(rows).where("NOT kept").collect()] == [200]
    assert quality.keep_good_quality(rows).count() == 200


def test_quality_judges_rare_sources_and_small_tables(spark):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(draw.randint(60, 300)))
             for _ in range(120)]
    junk = " ".join(f"{i}" + "#$%&" * 12 for i in range(200))
    # many sources of a few texts each; one text of a language of its own
    rows = [(i, t, "en", f"s{i % 30}", len(t), None) for i, t in enumerate(texts)]
    rows += [(200, junk, "en", "s3", len(junk), None), (201, junk, "xx", None, len(junk), None)]
    for part in (rows, rows[:30] + rows[-2:]):
        judged = quality.judge_quality(spark.createDataFrame(part, DOCUMENTS))
        assert sorted(r["doc_id"] for r in judged.where("NOT kept").collect()) == [200, 201]


def test_quality_rejects_copies_that_fill_a_third_of_a_group(spark):
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(draw.randint(60, 300)))
             for _ in range(100)]
    texts += [" ".join(f"{i}" + "#$%&" * 12 for i in range(200))] * 50
    rows = spark.createDataFrame([(i, t, "en", "a", len(t), None) for i, t in enumerate(texts)], DOCUMENTS)
    assert sorted(r["doc_id"] for r in quality.judge_quality(rows).where("NOT kept").collect()) == list(range(100, 150))


def test_near_duplicate_groups_match_all_pairs(spark):
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(60)]
    values = {s ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for s in seeds for _ in range(6)}
    fp = np.array(sorted(values), np.uint64)
    linked = np.bitwise_count(fp[:, None] ^ fp[None, :]) <= 3
    label = np.arange(len(fp))
    while not np.array_equal(label, lower := np.where(linked, label[None, :], len(fp)).min(axis=1)):
        label = lower
    rows = spark.createDataFrame([(int(x),) for x in fp.view(np.int64)], "fp long")
    links = near_duplicates.near_links(rows)
    roots = {r["node"]: r["root"] for r in near_duplicates.connected_components(links).collect()}
    found = [roots.get(int(x), int(x)) for x in fp.view(np.int64)]
    assert len(set(zip(found, label))) == len(set(found)) == len(set(label))


def test_thresholds_promise_every_near_pair():
    products = np.eye(65)
    for n in (10, 10**6, 10**10):
        plan = near_duplicates.plan_search(n, products)
        assert sum(t + 1 for _, t in plan) == 4


def test_passages_match_a_plain_search():
    draw = random.Random(4)
    for _ in range(40):
        texts = [[draw.choice("abcx") for _ in range(draw.randint(0, 40))] for _ in range(5)]
        items = [(str(i), " ".join(draw.choice("abc") for _ in range(draw.randint(0, 7)))) for i in range(4)]
        phrases = decontamination.make_phrases(items, 4)
        for text, (spans, found) in zip(texts, decontamination.search_shard(texts, phrases)):
            hit, names = set(), set()
            for item, passage in items:
                words = passage.split()
                for k in range(max(1, len(words) - 3) if words else 0):
                    window = words[k:k + 4]
                    for at in range(len(text) - len(window) + 1):
                        if text[at:at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            names.add(item)
            assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, names)


def test_only_stretches_that_may_hold_a_passage_are_searched():
    phrases = decontamination.make_phrases([("q", "a b c d e")], 4)
    words = "a c b d a b c a b c d e x e d c b a".split()
    codes = np.array([phrases.numbers.get(w, 0) for w in words])
    held = decontamination.may_hold_windows(codes, phrases)
    assert [i for i, inside in enumerate(held) if inside] == [7, 8, 9, 10, 11]


def test_words_keep_other_letters_as_they_are():
    assert decontamination.words_of("Ab-C9\u00c4\u2003x [Z]\x00`y{") == ["ab", "c9\u00c4\u2003x", "z", "y"]


def test_texts_are_counted_once(spark, monkeypatch):
    texts = spark.sparkContext.accumulator(0)

    def see(text):
        texts.add(1)
        return text

    rows = spark.createDataFrame([(i, "some words " * 30 + str(i), "en", "a") for i in range(60)],
                                 "doc_id long, text string, lang string, source string")
    count = quality.with_text_counts
    monkeypatch.setattr(quality, "with_text_counts", lambda df, text: count(
        df.withColumn("_seen", F.udf(see)(text)).where("_seen IS NOT NULL").drop("_seen"), text))
    assert quality.keep_good_quality(rows).count() == 0
    assert texts.value == 60


def test_suffixes_are_sorted():
    for symbols in ([], [1], [0] * 70, [2, 1, 2, 1, 2] * 9):
        order = fm_index.suffix_array(np.array(symbols, np.int64))
        assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_passages_are_cut_out_of_texts(spark, odd):
    passage = "the quick brown fox jumps over the lazy dog today"
    benchmark = spark.createDataFrame([("q1", passage), ("q2", None), (None, "")], "item_id string, text string")
    rows = spark.createDataFrame([(1, f"Start. {passage.upper()}! End.", "en", "a", 0, None),
                                  (2, passage, "en", "a", 0, None)], DOCUMENTS)
    left = decontamination.cut_passages(rows, benchmark).collect()
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in left] == [(1, "Start. ! End.", 13)]
    assert decontamination.cut_passages(odd, benchmark).count() == len(ODD)


def test_secrets_are_found_behind_encodings():
    secret = "password=correcthorse1"  # made up for this test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (urllib.parse.quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), packed,
                   "".join(f"\\u{ord(c):04x}" for c in secret), base64.b64encode(packed.encode()).decode()):
        plain, found = secrets.find_secrets(f"é {hidden} end")
        assert not plain and (2, 2 + len(hidden), "assign") in found
        assert secrets.redact(f"é {hidden} end", found) == "é [secret] end"
    assert secrets.find_secrets("token=short and password: long enough") == ([], [])


def test_secrets_are_found_where_only_the_value_is_encoded():
    value = "correcthorse1"  # made up for this test
    for text in ('é token = "' + "".join(f"\\u{ord(c):04x}" for c in value),
                 "é password: " + "".join(f"%{ord(c):02x}" for c in value)):
        assert secrets.find_secrets(text + " end") == ([], [(2, len(text), "assign")])
    inside = base64.b64encode(f"see password={value} there".encode()).decode()
    assert secrets.redact(f"é {inside} end", secrets.find_secrets(f"é {inside} end")[1]) == "é [secret] end"


def test_secrets_are_found_in_wrapped_and_embedded_base64():
    secret = "password=correcthorse1"  # made up for this test
    noise = "".join(random.Random(8).choices("abcdefghijklmnop ", k=300))
    packed = base64.encodebytes(gzip.compress(f"{noise} {secret}".encode())).decode().strip()
    for hidden in (packed, base64.encodebytes(f"{'x' * 45} {secret} {'y' * 40}".encode()).decode().strip()):
        assert "\n" in hidden
        text = f"é\n{hidden}\nThe end"
        assert secrets.redact(text, secrets.find_secrets(text)[1]) == "é\n[secret]\nThe end"
    for path in ("x.org/cb/", "x.org/a_", "x.org/abc-"):
        text = f"see {path}{base64.b64encode(secret.encode()).decode()} end"
        assert secrets.redact(text, secrets.find_secrets(text)[1]) == f"see {path}[secret] end"


def test_copies_follow_the_target_weights(spark):
    rows = spark.createDataFrame([(i, f"t{i}", "en", "big" if i % 4 else "small", 2, None) for i in range(8000)], DOCUMENTS)
    mixed = mixing.mix_sources(rows, {"big": 1.0, "small": 1.0})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 4000) < 250 and abs(sizes["small"] - 4000) < 250
    assert mixed.columns == [*rows.columns, "copy"]


def test_archives_round_trip(spark):
    pages = [(1, "u1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u3", None), (4, "u4", ""), (None, "u5", "x" * 100_000)]
    found = archives.read_archives(archives.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert {r["page_id"]: (r["url"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found} == {
        1: ("u1", "revisit", 2, 9), 2: (None, "response", None, 9), 3: ("u3", "revisit", 4, 0),
        4: ("u4", "response", None, 0), None: ("u5", "response", None, 100_000)}


def test_members_with_wide_sizes_are_located():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"content")
        archive.writestr("plain", b"more")
    content = out.getvalue()
    members = archives.stored_members(memoryview(content))
    assert {name: content[a:a + n] for name, (a, n) in members.items()} == {"wide": b"content", "plain": b"more"}


def test_token_counts_match_each_word_alone():
    draw = random.Random(5)
    pieces = {"".join(draw.choices("abc", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(40)}
    words = {"".join(draw.choices("abcé", k=draw.randint(0, 9))) for _ in range(200)}
    together = token_counts.count_tokens(words, pieces)
    assert together == {w: token_counts.count_tokens({w}, pieces)[w] for w in words}


def test_secrets_under_a_thousand_escapes_are_found():
    # made-up credential
    text = "see token%" + "25" * 1000 + "3Dabcdefgh12 end"
    assert (4, len(text) - 4, "assign") in secrets.find_secrets(text)[1]


def test_main_text_leaves_out_boilerplate():
    html = ("<head><title>T</title></head><nav><a href=x>Menu</a></nav><div class='ad'>Buy!</div><article><h1>Title &amp; more"
            "</h1><p>First  text,\nwith <b>bold</b> words.<p>Second text, also long.</article><footer>Legal.</footer>")
    assert extraction.main_text(html) == "Title & more\n\nFirst text, with bold words.\n\nSecond text, also long."
    assert extraction.main_text(None) == extraction.main_text("") == ""


def test_main_text_keeps_short_blocks_of_the_article():
    long, short = "A sentence, of some words. " * 22, "Forty characters, more or less, in here."
    html = (f"<body><div>Log in</div><div><h1>Title</h1><p>{long}</p><p>{long}</p><h2>List</h2><ul><li>{short}</li><li>b</li>"
            "</ul><table><caption>Sizes</caption><tr><td>1</td><td>2</td></tr></table></div><div>Legal</div></body>")
    assert extraction.main_text(html).split("\n\n") == [
        "Title", long.strip(), long.strip(), "List", short, "b", "Sizes", "1", "2"]


def test_main_text_is_not_lost_by_the_name_of_what_holds_it():
    text = "A sentence, of some words. " * 9
    article = f"<h2 id='related-work'>Related work</h2><p>{text}</p><div class='share'>Share this</div>"
    for html in (f"<body class='has-sidebar'>{article}</body>", f"<article class='post comments-open'>{article}</article>",
                 f"<body><div class='with sidebar'><div>{article}</div><div id='sidebar'>More</div></div></body>"):
        assert extraction.main_text(html) == f"Related work\n\n{text.strip()}"


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><body><p>{}</p>",
    "<body><svg/><p>{}</p><svg><text>no</text></svg>",
    "<body><p title=it's>{}</p><i title='>'></i>",
    "<body><form action='/'><div><p>{}</p></div></form>",
])
def test_main_text_survives_loose_markup(page):
    text = "A paragraph of text, long enough to count as content, with commas."
    assert extraction.main_text(page.format(text)) == text


def test_main_text_keeps_marked_words_in_their_sentence():
    html = "<body><p>These <ins>new</ins> and <dfn>defined</dfn> words, and a <label>label</label>, stay together.</p>"
    assert extraction.main_text(html) == "These new and defined words, and a label, stay together."


def test_language_and_toxicity_learn_from_few_texts(spark):
    english = [(i, f"the cat and the dog {i}", "en") for i in range(30)]
    german = [(i, f"der Hund und die Katze {i}", "de") for i in range(30, 60)]
    rows = spark.createDataFrame(english + german + [(60, None, None), (61, "12", "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(rows, rows).collect()}
    assert all(found[i] == lang for i, _, lang in english + german) and found[60] == found[61] == "und"
    clean = spark.createDataFrame([(i, f"a kind note number {i}") for i in range(200)], "doc_id long, text string")
    toxic = spark.createDataFrame([(i, f"a vile slur number {i}") for i in range(200, 260)], "doc_id long, text string")
    model = toxicity.fit_toxicity(toxic, clean.unionAll(toxic), 0.2)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(clean.unionAll(toxic), model).collect()}
    assert max(scores[i] for i in range(200)) < min(scores[i] for i in range(200, 260))


@pytest.mark.parametrize("apply, rows", [
    (quality.judge_quality, 7), (near_duplicates.group_near_duplicates, 7), (near_duplicates.drop_near_duplicates, 3),
    (secrets.scan_secrets, 7), (secrets.redact_secrets, 7)])
def test_odd_and_empty_tables(apply, rows, odd, empty):
    assert apply(odd).count() == rows
    assert apply(empty).count() == 0


def test_mixing_and_counting_take_odd_and_empty_tables(odd, empty):
    assert mixing.mix_sources(odd).count() >= 0 and mixing.mix_sources(empty).count() == 0
    assert token_counts.with_token_counts(odd, {"▁word": -1.0}).count() == 7
    assert quality.keep_good_quality(odd).count() == 0
