"""Spelling variants, periodic runs and token files against plain versions, on made-up rows."""

import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martlake.llm import periodic_runs, spelling, token_files

DOCUMENTS = "doc_id long, text string, word string, part int, runs string"
#: Nulls in every column, empty and blank texts, repeated rows and ids, a long text, columns named like results.
ODD = [(1, None, None, None, None), (2, "", "a", 1, "x"), (None, "one two", None, 1, None), (3, " \n\t", "b", None, "y"),
       (3, " \n\t", "b", None, "y"), (3, "other", "b", None, "y"), (4, "word " * 30_000, None, 2, None),
       (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def plain_runs(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        i = 0
        while i < len(words):
            j = i
            while j < len(words) and same[j]:
                j += 1
            if j > i and j + period - i >= max(min_words, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts(draw):
    texts = []
    for _ in range(150):
        words = [draw.choice("abcdefghij"[:draw.choice([1, 2, 3, 10])]) for _ in range(draw.choice([0, 1, 15, 60, 200]))]
        if len(words) > 20:
            start, period = draw.randrange(len(words) - 10), draw.randint(1, len(words) // 3)
            for i in range(start + period, min(len(words), start + 4 * period)):
                words[i] = words[i - period]
        texts.append(words)
    return texts


@pytest.mark.parametrize("tile_words", [8, 64, 1 << 14])
def test_runs_match_a_search_of_all_periods(spark, tile_words):
    texts = made_texts(random.Random(3))
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(rows, tile_words=tile_words).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeats)


def test_runs_of_odd_rows(odd, empty):
    got = periodic_runs.summarize_runs(periodic_runs.find_runs(odd)).collect()
    assert len(got) == len(ODD)
    assert [(r["start"], r["length"], r["period"]) for r in got if r["n_runs"]] == [(0, 30_000, 1)]
    assert periodic_runs.find_runs(empty).count() == 0


@pytest.mark.parametrize("letters, min_length, block_words", [("ab", 7, 20), ("abcdé", 7, 8192), ("abc", 4, 50)])
def test_close_words_match_all_pairs(spark, letters, min_length, block_words):
    draw = random.Random(4)
    words = sorted({"".join(draw.choices(letters, k=draw.randint(min_length, min_length + 4))) for _ in range(400)})
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [(r["word"], r["near"]) for r in spelling.close_words(rows, min_length, block_words).collect()]

    def one_apart(a, b):
        cuts = [{w[:i] + w[i + 1:] for i in range(len(w))} for w in (a, b)]
        return a in cuts[1] or b in cuts[0] or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1

    assert sorted(got) == [(a, b) for a in words for b in words if a != b and one_apart(a, b)]


def test_forms_lead_to_the_commonest_spelling(spark):
    counts = {"recieveing": 2, "receiveing": 20, "receiving": 400, "receivings": 41, "unrelated": 5, "seldomly": 1}
    rows = spark.createDataFrame([(i, f"{w.upper()}, {w}. " * (n // 2) + w * (n % 2), None, None, None)
                                  for i, (w, n) in enumerate(counts.items())], DOCUMENTS)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert got == {"recieveing": (None, "recieveing", 2, 0, None), "receiveing": ("receiving", "receiving", 20, 1, 400),
                   "receiving": (None, "receiving", 400, 2, None), "receivings": (None, "receivings", 41, 1, None),
                   "unrelated": (None, "unrelated", 5, 0, None)}


def test_forms_are_followed_over_several_steps(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    rows = spark.createDataFrame([(i, f"{w} " * n) for i, (w, n) in enumerate(counts.items())], "doc_id long, text string")
    assert {r["root"] for r in spelling.spelling_variants(rows).collect()} == {"abcdefghij"}


def test_spelling_of_odd_rows(odd, empty):
    assert spelling.spelling_variants(odd).count() == 0
    assert spelling.spelling_variants(odd, min_length=4).first()["word"] == "word"
    assert spelling.spelling_variants(empty).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("deltas", [False, True])
def test_token_files_hold_every_id_in_order(spark, odd, scratch, tokenizer_file, deltas):
    path = f"{scratch}/tokens"
    token_files.write_token_files(odd, path, tokenizer_file, 2, deltas)
    plain = Tokenizer.from_file(tokenizer_file)
    want, start = [], 0
    for doc_id, text, *_ in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1]) == want
    used = {column.path_in_schema: column for file in glob.glob(f"{path}/*.parquet")
            for group in [pq.ParquetFile(file).metadata.row_group(0)] for column in map(group.column, range(group.num_columns))}
    ids = used["ids.list.element"]
    assert ids.has_column_index and ("DELTA_BINARY_PACKED" if deltas else "RLE_DICTIONARY") in ids.encodings


def test_token_counts_are_read_without_ids(spark, odd, empty, scratch, tokenizer_file):
    token_files.write_token_files(odd, f"{scratch}/some", tokenizer_file)
    counts = token_files.read_token_files(spark, f"{scratch}/some").select("doc_id", "start", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "n_tokens" in plan and "ids" not in plan
    token_files.write_token_files(empty, f"{scratch}/none", tokenizer_file)
    assert token_files.with_ids_crc32(token_files.read_token_files(spark, f"{scratch}/none")).count() == 0


def test_ids_put_together_from_words_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    special = next(iter(encoder.tokenizer.get_added_tokens_decoder().values())).content
    draw = random.Random(5)
    pieces = [" ", " ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x85", "a", "don't", "'s", "ß1", "中文", "42", "!?", "...",
              "e\u0301", "\U0001f600", special]
    texts = ["", " ", "\n\n", *("".join(draw.choices(pieces[:-1 - (i % 5 > 0)], k=draw.randint(1, 30))) for i in range(5000))]
    assert encoder.by_word
    assert encoder.encode(texts) == encoder.whole(texts)


def test_words_beside_marks_are_encoded_once(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_CHARS", 20)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = ["un été, (un été) un été! l'été\n", "", "a×b÷c 42km", " \t été"]
    assert encoder.encode(texts) == encoder.whole(texts)
    assert {" été", ",", ")", "!", " 42", "km"} <= encoder.known.keys()
    assert encoder.encode(["été, un"]) == encoder.whole(["été, un"])
    assert " été" not in encoder.known
