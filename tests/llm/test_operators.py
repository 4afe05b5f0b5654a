"""Each operator against a plain brute-force version, on small rows made up for the tests: nulls,
empty and long texts, repeated rows, empty tables and extra columns with the operators' own names."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from fieldweave.llm import (conversations, decontamination, language_id, ngram_join, packing,
                            personal_data, quality_forest, repeated_text, secret_scan, web_archive)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key long, spans string, component string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def corpus() -> dict[int, str | None]:
    base, line = prose(1, 300), prose(2, 90)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t ", "one two", "One two", base[:900] + " " + prose(3, 200),
             f"{prose(4, 80)}\n{line}\n{prose(5, 80)}", f"{prose(6, 30)}\n{line}\n{line}", "é" * 1000, "na " * 3000, prose(7, 20_000)]
    return dict(enumerate(texts))


def table(spark, texts):
    rows = [(i, t, "en", "host.example", 0, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, corpus())


def test_similar_documents(spark, docs):
    sets = {}
    for i, text in corpus().items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.similar_documents(docs, n=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_a_family_in_several_blocks_gives_the_same_links(docs, monkeypatch):
    whole = sorted(ngram_join.similar_documents(docs, n=4, percent=85).collect())
    for limit, size in (("FAMILY_ROWS", 1), ("FAMILY_GRAMS", 300)):
        with monkeypatch.context() as patch:
            patch.setattr(ngram_join, limit, size)
            assert sorted(ngram_join.similar_documents(docs, n=4, percent=85).collect()) == whole


def test_common_ngrams_are_counted_over_all_documents(spark):
    quoted = prose(8, 12)
    texts = {i: f"{prose(100 + i, 60)} {quoted if i % 4 == 0 else prose(500 + i, 12)}" for i in range(200)}
    sets = {i: ngram_join.gram_sets(pa.array([t]), 4)[0] for i, t in texts.items()}
    total = sum(map(len, sets.values()))
    found = ngram_join.common_grams(table(spark, texts).repartition(3), 4, total, every=total // 40)
    assert set(found) - {0} == set(ngram_join.gram_sets(pa.array([quoted]), 4)[0])


def assert_repeats_removed(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for t in raw.values():
        for k in range(len(t) - 399):
            seen[t[k:k + 400]] = seen.get(t[k:k + 400], 0) + 1
    for r in repeated_text.remove_repeats(docs).collect():
        text, gone = raw[r.doc_id], np.zeros(len(raw[r.doc_id]), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert bytes(r.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(s.end - s.start for s in r.removed) == gone.sum()


def test_remove_repeats(docs):
    assert_repeats_removed(docs, corpus())


def test_remove_repeats_by_counting_alone(docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 1)
    assert_repeats_removed(docs, corpus())


@pytest.mark.parametrize("quoted", [60, 300, 395, 450])
def test_a_line_quoted_everywhere_is_never_gathered(spark, monkeypatch, quoted):
    line, pairs = prose(30, 200)[:quoted], [prose(400 + i, 60) for i in range(20)]
    texts = {i: f"{pairs[i % 20][-(i % 7) * 60:] if i < 40 else prose(600 + i, 90)}{line}{prose(1000 + i // 3, 70)[:i % 5 * 90]}{prose(2000 + i, 70)}"
             for i in range(150)}
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", limit := 20_000)
    gather = repeated_text._intervals

    def bounded(found, length):
        assert sum(map(len, found["text"].to_pylist())) < 3 * limit
        return gather(found, length)

    monkeypatch.setattr(repeated_text, "_intervals", bounded)
    assert_repeats_removed(table(spark, texts), texts)


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in corpus().items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    fill: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048


def test_ids_of_added_tokens_and_very_long_white_space(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "one<|endoftext|>two", 2: "a" + " " * 1_000_000 + "b", 3: "\n" * 1_000_000}
    rows = packing.pack_documents(table(spark, texts)).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_best_fit_takes_the_tightest_window():
    lengths = np.array(random.Random(5).choices(range(1, 101), k=500))
    windows = packing.best_fit_decreasing(lengths, 100)
    free: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - n)
    assert sorted(100 - lengths[w].sum() for w in windows) == sorted(free)


def test_quality_statistics_and_verdicts(spark, docs):
    labels = spark.createDataFrame([(0, 1), (9, 1), (11, 0)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_forest.quality_verdicts(docs, labels).collect()}
    for i, text in corpus().items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {w for w in windows if windows.count(w) > 1} if len(words) < 5000 and len(set(windows)) > 5 else set()
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        if often or len(words) < 5000 and len(set(windows)) > 5:
            covered = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
            assert rows[i].n_repeat_words == len(covered)
    assert rows[12].base_failed and not rows[3].kept and rows[0].kept


def test_secrets_follow_names_and_constants():
    # Made-up credentials.
    text = 'seed = "Zx81kQ99vLmT20aa"\ndb.password: hunter2hunter2\nclientSecret = seed\ncolor = "aquamarine99"\n'
    spans = secret_scan.secret_spans(text)
    assert [text[a:b] for kind, a, b in spans if kind == "literal"] == ["Zx81kQ99vLmT20aa", "hunter2hunter2"]
    assert "hunter2" not in secret_scan.redact(text, spans, "[SECRET]")


@pytest.mark.parametrize("line", [
    'api_secret: str = "{}"', "api_secret: Optional[str] = '{}'", 'api_secret: str | None = "{}"', 'const dbPassword: string = "{}";',
    'val clientSecret: String? = "{}"', "static API_SECRET: &'static str = \"{}\";", 'let secret: Option<Vec<u8>> = "{}"',
    'config["client_secret"] = "{}"', "os.environ['DB_PASSWORD'] = '{}'", 'def f(name: str, api_secret: str = "{}"):',
    'seed: str = "{}"\nclient_secret: str = seed', "client_secret: {}=", "client_secret: {}=="])
def test_secrets_in_typed_and_subscript_targets(line):
    secret = "Zx81kQ99vLmT20aa"  # made up
    text = line.format(secret)
    spans = secret_scan.secret_spans(text)
    assert [text[a:b].rstrip("=") for kind, a, b in spans if kind == "literal"] == [secret]
    assert secret not in secret_scan.redact(text, spans, "[SECRET]")


@pytest.mark.parametrize("text", [
    'db_password = """{}"""', 'client_secret = b"{}"', "api_secret = f'{}'", 'db_password = (\n    "{}"\n)', "const clientSecret = `{}`;",
    "define('DB_PASSWORD', '{}');", 'cfg.setPassword("{}");', 'client_secret = os.getenv("CS", "{}")', "key = str(env.get('CLIENT_SECRET', '{}'))",
    '<add key="DbPassword" value="{}"/>', '<property name="db.password">{}</property>', "env:\n - name: DB_PASSWORD\n   value: {}",
    '{{"name": "DB_PASSWORD", "type": "text", "value": "{}"}}', "private_key: |\n  first line\n  {}\nnext: 1", '$this->dbPassword = "{}";',
    'first = client_secret = "{}"', "if client_secret == '{}':"])
def test_secrets_in_strings_calls_attributes_and_blocks(text):
    secret = "Zx81kQ99vLmT20aa"  # made up
    text = text.format(secret)
    spans = secret_scan.secret_spans(text)
    assert any(kind == "literal" and secret in text[a:b] for kind, a, b in spans)
    assert secret not in secret_scan.redact(text, spans, "[SECRET]")


@pytest.mark.parametrize("text", ['password = getenv("DB_PASSWORD_4")', 'getSecret("prod/db/key7Name")', "password: |\n  see above", 'name = "Zx81kQ99vLmT20aa"'])
def test_names_of_secrets_are_no_secrets(text):
    assert secret_scan.assigned_literals(text, 4.5) == []


@pytest.mark.parametrize("piece", ["a=", "->", "a-", '"', '\\"""', "x('", "f(", "x=(", "  a: |\n", "x=\'\'\'y=`", 'f("a",'])
def test_long_texts_of_one_sign_take_linear_time(piece):
    start = time.process_time()
    secret_scan.assigned_literals(piece * (600_000 // len(piece)), 4.5)
    assert time.process_time() - start < 20


def test_benchmark_copies_with_edits(spark):
    item = prose(20, 40)
    edited = item[:50] + "Q" + item[51:120] + item[122:]
    texts = {1: prose(21, 50) + " é " + item.upper() + prose(22, 9), 2: edited, 3: prose(23, 500), 4: None, 5: item[:100]}
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated_passages(table(spark, texts), bench).collect()}
    assert set(rows) == {1, 2} and rows[1].edits == 0 and rows[2].edits == 3
    assert texts[1][rows[1].start:rows[1].end] == item.upper()


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 100_000]
    pages = spark.createDataFrame([(i, f"http://h.example/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "warc"))).collect()}
    assert [rows[i].refers_to for i in range(5)] == [None, 0, None, 2, None]
    assert [rows[i].payload_bytes for i in range(5)] == [8, 8, 0, 0, 200_000]
    assert bytes(rows[4].payload).decode() == html[4]


def test_a_page_archived_with_two_payloads_keeps_both(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (2, "u", "<p>b</p>")], "page_id long, url string, html string")
    rows = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "warc"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in rows) == [(1, 0, b"<p>a</p>"), (2, 0, b"<p>b</p>"), (2, 1, b"")]


def test_personal_data_positions(spark):
    # Made-up addresses and numbers.
    texts = {1: "é x.y@mail.example.com_z@b.co, +1 (555) 010-9999 at 10.0.0.255 or 10.0.0.256", 2: None, 3: "4111 1111 1111 1111",
             4: " a@b.cd", 5: "1" * 50_000}
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
            for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert rows == {1: [("email", "x.y@mail.example.com"), ("email", "_z@b.co"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")],
                    2: [], 3: [("card", "4111 1111 1111 1111")], 4: [("email", "a@b.cd")], 5: []}


def test_a_text_of_very_many_numbers(spark):
    # Made-up numbers: every tenth is an address, and some are in hexadecimal strings.
    rng = random.Random(12)
    words = ["10.1.2.3" if i % 10 == 0 else str(rng.randint(10**6, 10**7)) for i in range(200_000)]
    texts = {1: " ".join(words), 2: "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b 1234567a x7654321"}
    rows = {r.doc_id: [(s.kind, s.start) for s in r.spans if s.fixed] for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    assert rows == {1: [("ip", s) for s in starts[::10]], 2: []}


def test_phone_numbers_that_the_fixed_patterns_miss(spark):
    # Made-up numbers.
    rng = random.Random(9)
    texts = {i: f"call +1 555 {rng.randint(100, 999)} {rng.randint(1000, 9999)} now, order 2024{rng.randint(10**7, 10**8 - 1)}" for i in range(400)}
    texts |= {1000: "call 1 555 010 1234 now", 1001: "call 555 010 1234 now", 1002: "order 202412345678"}
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.fixed) for s in r.spans]
            for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [rows[i] for i in (1000, 1001, 1002)] == [[("phone", "1 555 010 1234", False)], [("phone", "555 010 1234", False)], []]


def test_personal_data_is_learnt_from_all_documents(spark):
    # Made-up numbers, in few of very many texts.
    rng = random.Random(10)
    texts = {i: f"call +1 555 {rng.randint(100, 999)} {rng.randint(1000, 9999)} now, order 2024{rng.randint(10**7, 10**8 - 1)}" for i in range(12)}
    texts[12] = "call 555 010 1234 now"
    docs = table(spark, texts).select("doc_id", "text").union(spark.range(100, 200_100).selectExpr("id", "'nothing'"))
    added = personal_data.find_personal_data(docs).where("exists(spans, s -> not s.fixed)").collect()
    assert 12 in {r.doc_id for r in added}


def test_languages_on_texts_not_declared(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "br": "stuvwxyz"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40)), lang if i < 150 else None, None)
            for i in range(200) for lang in [("aa", "br")[i % 2]]] + [(900, "12 34", "aa", "h"), (901, None, None, None)]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].language == ("aa", "br")[i % 2] and found[i].accepted for i in range(200))
    assert not found[900].accepted and found[901].language is None


def test_a_language_of_short_texts_beside_very_long_ones(spark):
    rng = random.Random(4)

    def text(letters, words):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))

    rows = [(i, text("abcdefgh", 20_000), "aa", "long.example") for i in range(60)] + [
        (100 + i, text("stuvwxyz", 6), "br", "short.example") for i in range(40)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id: (r.language, r.accepted) for r in found} == {i: (lang, True) for i, _, lang, _ in rows}


def test_regions_and_unknown_tags_change_no_verdict(spark):
    rng = random.Random(6)
    letters = {"en": "abcdefgh", "fr": "stuvwxyz"}
    texts = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)), lang) for i in range(1200) for lang in [("en", "fr")[i % 2]]]
    tags = {"en": ["en", "en-US", " EN_gb", "en-Latn-GB"], "fr": ["fr", "FR-ca", "fr_CH"]}

    def verdicts(tag):
        rows = [(i, t, tag(i, lang), "h.example") for i, t, lang in texts]
        found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        return {r.doc_id: (r.language, r.accepted) for r in found.collect()}

    expected = {i: (lang, True) for i, _, lang in texts}
    assert verdicts(lambda i, lang: rng.choice(tags[lang])) == expected
    assert verdicts(lambda i, lang: lang if i < 400 else f"junk{i % 60}") == expected


def test_conversations_collapse(spark):
    a, b, c = ("user", "hi"), ("assistant", "yes <|im_end|>"), ("user", None)
    talks = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b], 6: [(None, "")]}  # made-up turns
    rows = [(i, t, *turn, 0) for i, turns in talks.items() for t, turn in enumerate(turns)] * 2
    found = conversations.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, whole int")).collect()
    assert {r.conv_id: (r.n_turns, r.copies) for r in found} == {3: (3, 2), 5: (1, 1), 6: (1, 1)}
    assert all(r.rendered.count("<|im_end|>") == r.n_turns for r in found)


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "user", "hi"), (None, 1, "user", "bye"), (None, 2, None, None), (None, 2, "", ""),
            (None, 0, "user", "first"), (7, 0, "user", "first"), (7, 1, "user", "second"), (8, 0, "user", "bye")]
    found = conversations.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.copies, r.rendered.split("\n")[1]) for r in found) == [
        (0, 1, 2, "<|im_end|>"), (0, 1, 2, "hi<|im_end|>"), (7, 2, 1, "first<|im_end|>"), (8, 1, 2, "bye<|im_end|>")]


def edits(passage: str, text: str) -> int:
    """Fewest edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@pytest.mark.parametrize("hits", [1 << 21, 1])
def test_passages_with_one_opening_as_by_plain_alignment(spark, monkeypatch, hits):
    monkeypatch.setattr(decontamination, "HITS", hits)
    rng, opening = random.Random(8), "Which of the following statements is correct? "
    items = {i: opening + prose(3000 + i, rng.randint(3, 20)) for i in range(12)}
    texts = {}
    for i in range(24):
        copy = list(items[i % 12])
        for _ in range(rng.randint(0, len(copy) // 8)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
        texts[i] = f"{prose(i, 10)} {opening * (i % 4)}{''.join(copy)} {prose(i + 100, 10)}"
    found = decontamination.contaminated_passages(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    budget = {k: min(int(0.07 * len(t)), (len(t) - 10) // 10) for k, t in items.items()}
    want = {(i, k) for i, t in texts.items() for k, item in items.items() if edits(item.lower(), t.lower()) <= budget[k]}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 8


def test_a_long_text_full_of_a_common_opening(spark):
    opening = "Which of the following statements is correct? "
    items = [(i, opening + prose(5000 + i, 30)) for i in range(5000)]
    texts = {1: opening * 45_000, 2: opening * 3 + items[77][1]}
    found = decontamination.contaminated_passages(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.edits) for r in found] == [(2, 77, 3 * len(opening), 0)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (ngram_join.similar_documents(none), quality_forest.quality_verdicts(none, labels), repeated_text.remove_repeats(none),
                  packing.pack_documents(none), secret_scan.scan_secrets(none), decontamination.contaminated_passages(none, bench),
                  personal_data.find_personal_data(none), language_id.identify_languages(none)):
        assert found.count() == 0
