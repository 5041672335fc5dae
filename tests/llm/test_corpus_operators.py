"""Corpus operators against plain-Python versions on small made-up texts."""

import collections
import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tallyroll.llm.decontamination import benchmark_matches
from tallyroll.llm.line_dedup import drop_common_lines
from tallyroll.llm.minhash_dedup import near_copies
from tallyroll.llm.mixture import mix, word_count
from tallyroll.llm.personal_data import find_personal_data
from tallyroll.llm.quality_rules import judge
from tallyroll.llm.substring_dedup import remove_repeated_passages
from tallyroll.llm.suffix_dedup import remove_repeated_bytes
from tallyroll.llm.warc_bundles import fetch_pages, read_bundles, write_bundles
from tallyroll.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, quality string"


def texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, a periodic text, accents, nulls and blanks."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    out: list[str | None] = [None, "", " \n\t ", "ab " * 300, "x" * 500, passage]
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 120)))]
        parts += [passage[rng.randint(0, 60):]] * (i % 3 == 0) + ["All rights reserved. "] * (i % 4 == 0)
        out.append("\n".join(rng.sample(parts, len(parts))))
    return out + out[10:14]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_bytes(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        runs = sum(1 for x in gone if x - 1 not in gone)
        expected[i] = (len(data), len(gone), runs, bytes(b for x, b in enumerate(data) if x not in gone))
    got = by_id(remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert {i: (*v[:3], bytes(v[3])) for i, v in got.items()} == expected


def test_repeated_passages(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        expected[i] = (len(words), len(gone), b" ".join(w for x, w in enumerate(words) if x not in gone).decode())
    assert by_id(remove_repeated_passages(docs), "n_words", "n_removed", "kept") == expected


def test_repeated_rows_of_one_document_stay(docs):
    one = docs.where("doc_id = 8")
    twice = remove_repeated_bytes(one.union(one)).collect()
    assert len(twice) == 2 and all(r["n_removed"] == 0 for r in twice)


def test_common_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    count = collections.Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")})
    got = drop_common_lines(docs, min_docs=5)
    assert got.columns == [*docs.columns, "lines"]
    expected = {i: "\n".join(x for x in (t or "").split("\n") if not key(x) or count[key(x)] < 5) for i, t, *_ in rows}
    assert {i: v[0] for i, v in by_id(got, "text").items()} == expected
    assert any(r["lines"]["dropped"] for r in got.collect())


def test_lines_of_documents_without_an_id(spark):
    made = [(None, f"Menu\nown {i}\n menu ") for i in range(6)] + [(1, "menu\nx"), (1, "menu\nx"), (1, "menu\ny"), (2, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    drop = lambda least: sorted(r["text"] for r in drop_common_lines(docs, least).collect())
    assert drop(8) == ["", *[f"own {i}" for i in range(6)], "x", "x", "y"]
    assert drop(9) == sorted(t or "" for _, t in made)


def test_work_on_long_texts_is_in_proportion(spark):
    # Addresses are made up for the test.
    made = [(i, "\n".join(f"a{k}@b.example" for k in range(40_000))) for i in range(2)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    started = time.monotonic()
    assert [r["lines"]["dropped"] for r in drop_common_lines(docs, 2).collect()] == [40_000] * 2
    found = find_personal_data(docs.where("doc_id = 0")).first()["email"]
    assert len(found) == 40_000 and all(made[0][1][x["start"]:x["end"]] == x["value"] for x in found)
    assert time.monotonic() - started < 60


def test_quality_measures(docs, rows):
    got = judge(docs, ["doc_id", "quality"])
    assert got.columns[-1] == "_quality"
    for r in got.collect():
        text = rows[r["doc_id"]][1] or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        q = r["_quality"]
        assert (q["words"]["n_words"], q["words"]["n_repeat_words"]) == (len(words), len(repeated))
        assert q["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q["kept"] and q["base_failed"])


def test_mixture_reaches_targets(docs, rows):
    got = mix(docs, word_count(F.col("text"))).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        m = r["mix"]
        assert m["size"] == len((rows[r["doc_id"]][1] or "").split()) and m["taken"] <= 2 * m["size"]
        assert all(0 <= p["position"] <= 1 for p in m["passes"])
        taken[r["source"]] += m["taken"]
        target[r["source"]] = m["target"]
    total = sum(r["mix"]["size"] for r in got)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_mixture_with_a_source_without_words(spark):
    made = [(1, "a b c", "x"), (2, None, "y"), (3, "", "y"), (4, " ", None)]
    got = mix(spark.createDataFrame(made, "doc_id long, text string, source string"), word_count(F.col("text"))).collect()
    assert {r["doc_id"]: (r["mix"]["target"], r["mix"]["taken"]) for r in got} == {1: (4.5, 5), 2: (0.0, 0), 3: (0.0, 0), 4: (0.0, 0)}


def test_near_copies(spark, rows):
    words = [f"w{i}" for i in range(200)]
    near = " ".join(["other", *words[1:]])
    made = [(i, t) for i, t, *_ in rows] + [(1000, " ".join(words)), (1001, near), (1002, " ".join(words[:100])), (None, " ".join(words))]
    got = by_id(near_copies(spark.createDataFrame(made, "doc_id long, text string")), "class_id", "same_text")
    assert got[1001][0] is None and got[1000][1] is None and got[1002] == (1002, 1002)
    assert got[2] == (0, 0) and got[66 + 3][0] == 13


def test_near_copies_among_many_texts_of_one_template(spark):
    template = [f"t{i}" for i in range(173)]
    made = []
    for i in range(300):  # texts 2n and 2n + 1 are near-copies, all others are at about 0.76
        own = [f"own{i // 2}-{k}" for k in range(10)]
        made.append((i, " ".join(template + own + [f"end{i}-{k}" for k in range(17)])))
    got = by_id(near_copies(spark.createDataFrame(made, "doc_id long, text string")), "class_id")
    assert got == {i: (i - i % 2,) for i in range(300)}


def test_benchmark_passages(spark):
    item = " ".join(f"b{i}" for i in range(40))
    changed = item.replace("b20", "zz")
    made = [(1, f"some words before {item} and after"), (2, changed), (3, "b1 b2 b3 b4 b5 b6 nothing else"), (4, None), (5, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    for limit in (0, 1000):
        got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start"]) for r in benchmark_matches(docs, items, 0.75, limit).collect()}
        assert got == {(1, 7): (1.0, 3), (2, 7): (pytest.approx(31 / 41), 0)}


def test_benchmark_matches_are_all_found(spark):
    """Against every window of every document, shorter ones at its end included, with changed words, repeated rows and shared or missing ids."""
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randint(0, 300)}" for _ in range(n)]
    quotes = [some(n) for n in (20, 20, 31, 31, 31, 47)]
    items = [(None, quotes[0]), (1, quotes[1]), (1, quotes[2]), (2, quotes[3]), (3, quotes[4]), (4, quotes[5] + quotes[5][:8])]
    made = []
    for i in range(120):
        text = list(quotes[i % 6])
        for at in rng.sample(range(len(text)), i // 6 % 4):
            text[at] = "changed"
        made.append((None if i % 10 == 0 else i - i % 3, " ".join(some(i % 50) + text + some(i % 7))))
    made += made[:30] + [(500, " ".join(quotes[0] * 3))]

    def shingles(words):
        return collections.Counter(zip(*[words[i:] for i in range(5)]))

    expected = {}
    for doc, text in set(made):
        words = text.split()
        for item, quote in items:
            known = shingles(quote)
            for at in range(len(words)):
                seen = shingles(words[at:at + len(quote)])
                like = (seen & known).total() / max((seen | known).total(), 1)
                if like >= 0.8:
                    expected[doc, text, item] = max(like, expected.get((doc, text, item), 0))
    got = benchmark_matches(spark.createDataFrame(made, "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(q)) for i, q in items], "item_id long, text string")).collect()
    key = lambda doc, item, like: (doc or -1, item or -1, round(like, 9))
    assert len(expected) > 30
    assert sorted(key(r["doc_id"], r["item_id"], r["similarity"]) for r in got) == sorted(key(d, i, like) for (d, _, i), like in expected.items())


def test_personal_data(spark):
    # Addresses, numbers and tokens are made up for the test.
    made = [(1, "é me.x@mail.example.com or 10.0.0.256, 10.0.0.25"), (2, "card 4111 1111 1111 1111 call +1 (555) 010-9999"), (3, None)]
    made += [(10 + i, f'token = "{hashlib.sha1(bytes([i])).hexdigest()}"') for i in range(20)] + [(40, 'token = "Secret-Key-77"')]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    at = lambda found: [(x["start"], x["end"]) for x in found]
    assert at(got[1]["email"]) == [(2, 23)] and [x["value"] for x in got[1]["ip"]] == ["10.0.0.25"]
    assert [x["value"] for x in got[2]["card"]] == ["4111 1111 1111 1111"] and len(got[2]["phone"]) == 1
    assert at(got[40]["learned"]) == [(9, 22)] and got[3]["email"] == [] and got[3]["learned"] == []


def test_known_entities_of_any_form_teach_their_context(spark):
    # Addresses, numbers and the identifier are made up for the test.
    names = [f"{a}.{b}@example.com" for a in ("ann", "bo", "cy", "di", "ed") for b in ("ash", "elm", "fir", "oak")]
    known = {"write to": names, "please call": [f"+1 555 010 {i}" for i in range(1000, 1020)], "seen at": [f"1.2.3.{i}" for i in range(20)]}
    made = [(f"so {front} {value} today",) for front, values in known.items() for value in values]
    made += [(f"so {front} Member-77-x today",) for front in (*known, "nothing of")]
    docs = spark.createDataFrame(made, "text string").withColumn("doc_id", F.monotonically_increasing_id())
    got = [r["learned"] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert [[(x["start"], x["end"]) for x in found] for found in got] == [[]] * 60 + [[(12, 23)], [(15, 26)], [(11, 22)], []]


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    made = [(1, "http://a/x y", page), (2, None, page), (3, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    index = write_bundles(spark.createDataFrame(made, "page_id long, url string, html string"), scratch_path(spark, "warc-test"))
    got = {r["page_id"]: r for r in read_bundles(index).collect()}
    assert [(i, got[i]["record_type"], got[i]["refers_to"]) for i in sorted(got)] == [
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None)]
    assert got[1]["payload_bytes"] == len(page.encode()) and bytes(got[2]["payload"]).decode() == page
    one = fetch_pages(index, spark.createDataFrame([(3,)], "page_id long")).collect()
    assert [bytes(r["payload"]) for r in one] == [b"short"]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages, drop_common_lines, near_copies, find_personal_data,
                                      lambda d: judge(d, d.columns), lambda d: mix(d, word_count(F.col("text")))])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
