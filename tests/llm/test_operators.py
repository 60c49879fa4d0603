"""Training-data operators on small tables, against brute force, round trips or known answers."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkcorpus.llm import bpe, chat, fingerprints, jobs, language_id, licences, main_text, mixing, near_duplicates, nearest, secret_scan

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Rows every operator must bear: null, empty, only spaces, repeated rows, null keys and columns named like results.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "  \n ", "en", "a", 4), (4, "same text", "en", "a", 9), (4, "same text", "en", "a", 9)]


@pytest.fixture(scope="module")
def odd(spark):
    extra = {c: F.lit(1) for c in ("size", "taken", "found", "spans", "score", "component_id", "token_ids", "label", "family")}
    return spark.createDataFrame(ODD, DOCS).withColumns(extra)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]


def test_tokens_equal_the_tokenizer_library(spark, odd):
    path = jobs.tokenizer_file()
    library, own = Tokenizer.from_file(path), bpe.ByteBpe(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    texts = ["", "it's  two   spaces \n\n ", "<|endoftext|>x<|endoftext|>", "a" * 3000, "漢字 😀é́ ½²", " lead", "tab\t x \u00a0y"]
    texts += ["".join(rng.choices("ab '\n\t.é1Z", k=60)) for _ in range(200)]
    for text in texts:
        ids = own.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    counted = [r.n_tokens for r in bpe.round_trip(odd, path).orderBy("doc_id").collect()]
    assert counted == [len(library.encode(text or "", add_special_tokens=False).ids) for _, text, *_ in ODD]


def test_round_trip_encodes_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = bpe.round_trip(docs, jobs.tokenizer_file())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert len(re.findall(r"encode\w*\(text", plan)) == 1


def test_secrets(spark, odd):
    # Made-up credentials.
    texts = ['token = "abc123"', "password: x1", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "no secrets in theseratherlongwords"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.secret_report(rows).collect()}
    assert [found[n].spans for n in range(5)] == ["assign:0:15", "", "access:0:20", "hex:0:32", ""]
    assert secret_scan.redact_secrets(rows).where("doc_id = 0").first().text == '[SECRET]"'
    assert secret_scan.secret_report(odd).where("spans = ''").count() == 5


def test_secrets_are_redacted_in_one_python_step(spark):
    # Made-up credentials, some of which overlap or touch, and made-up random strings.
    rng = random.Random(4)
    drawn = ["".join(rng.choices(secret_scan.ENCODINGS[5], k=40)) for _ in range(60)]
    texts = [None, "", "é secret: AKIA" + "Q7" * 8 + " end", "0123456789abcdef" * 2 + "AKIA" + "Z9" * 9, *[f"a {s}, {s} b" for s in drawn]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = secret_scan.redact_secrets(rows)
    assert clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    marked = {r.doc_id: r.text for r in clean.collect()}
    assert marked[0] is None and marked[1] == "" and marked[2] == "é [SECRET] end"
    for doc_id, spans in secret_scan.find_secrets(rows).where("text != ''").collect():
        hidden = {at for s in spans for at in range(s.start, s.end)}
        left = "".join(c for at, c in enumerate(texts[doc_id]) if at not in hidden)
        assert marked[doc_id].replace("[SECRET]", "") == left
    assert sum("[SECRET], [SECRET]" in (t or "") for t in marked.values()) > 40


def test_random_strings_stand_out_from_ordinary_ones():
    rng = random.Random(1)
    alphabet = secret_scan.ENCODINGS[5]
    scores = [secret_scan.randomness("".join(rng.choices(alphabet, k=40))) for _ in range(300)]
    assert np.mean([s > 0.05 for s in scores]) > 0.85
    assert secret_scan.randomness("version1version1version1version1") < 0.01
    assert secret_scan.randomness("a" * 30) == 0


@pytest.mark.parametrize("others", [0, 60])
@pytest.mark.parametrize("low, high", [(0.28, 0.4), (0.7, 0.8)])
def test_copies_of_one_string_do_not_move_the_cut(spark, others, low, high):
    # Made-up secrets, one of them in many texts, among ordinary names with numbers.
    rng = random.Random(2)
    drawn = ["".join(rng.choices(secret_scan.ENCODINGS[5], k=40)) for _ in range(400)]
    hot = next(s for s in drawn if low < secret_scan.randomness(s) < high)
    plain = [f"chapter{n}ofthebookaboutseasandrivers{n}" for n in range(others)]
    texts = [*[hot] * 300, *plain, *[s for s in drawn if s != hot][:others]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reported = {texts[r.doc_id] for r in secret_scan.find_secrets(rows).where("size(spans) > 0").collect()}
    assert hot in reported and not reported & set(plain)
    assert len(reported) >= 0.8 * (others + 1)


def test_chat_round_trip_and_layouts(spark):
    # Made-up turns full of the template's own signs.
    tricky = "<|end|> <\\|text|> \\<|turn|>\n| <"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, None, None), (2, 0, None, None)]
    turns = chat.table_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("layout", F.lit(1)))
    done = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("read", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in done[1].read] == [("user", tricky), ("assistant", tricky)]
    assert [tuple(t) for t in done[2].read] == [("", ""), ("", "")]
    assert [s.loss for s in done[1].segments] == [False] * 4 + [True, False]
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 5}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"instruction": "q", "input": "", "output": "a"}',
        '{"prompt": "q", "response": "a"}',
        '{"unheard": 1}',
        "not json",
    ]
    found = chat.canonical_turns(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")).collect()
    for n in range(4):
        assert [(r.role, r.text) for r in found if r.conv_id == n] == [("user", "q"), ("assistant", "a")]
    assert [r.layout for r in found if r.conv_id > 3] == [None, None]


def test_fingerprints_recover_differences():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (0, 1, 50, 3000)]
    for old in sets:
        for new in sets:
            gone, come = fingerprints.differences([old], [new])[0]
            assert set(gone.tolist()) == set(old.tolist()) - set(new.tolist())
            assert set(come.tolist()) == set(new.tolist()) - set(old.tolist())


def test_versions(spark):
    long = ". ".join(" ".join(words(random.Random(2), 9)) for _ in range(40))
    rows = [(1, long, long, long[: len(long) // 2]), (2, None, "", "x"), (3, "a a\na a\na a", "a a\na a", "a a\na a\na a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, same string, other string")
    found = {r.doc_id: r for r in fingerprints.compare_versions(df, "text", ["same", "other"]).collect()}
    assert found[1].likeness[0] == 1 and 0.6 < found[1].likeness[1] < 0.7
    assert found[1].fingerprints[0] == found[1].fingerprints[1] != found[1].fingerprints[2]
    assert found[2].likeness == [1, 0] and found[3].likeness[1] == 1 > found[3].likeness[0]


def test_nearest_vectors_are_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    rng = np.random.default_rng(5)
    data = np.round(np.concatenate([rng.normal(size=(150, 6)), np.tile(rng.normal(size=6), (80, 1))]), 2)
    rows = [(n, v.tolist()) for n, v in enumerate(data)] + [(900, None), (920, [1.0, None]), (940, [float("nan")])]
    found = nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7).collect()
    whole, ids = np.floor(64 * data).astype(int), np.arange(len(data))
    for q in ids[::20]:
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(i, scores[i]) for i in order]
    assert {r.query_id for r in found} == set(ids[::20].tolist())
    assert nearest.top_products(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies, really many, on this site, always.</div>"
        "<article><h1>Head &amp; line</h1><p>One <b>bold</b>, two<br>three.<p>Last   paragraph, unclosed"
        "<div class=comments><p>Nice post, thanks, bye</div></article><aside>More</aside><footer>&copy; x</footer></body></html>"
    )
    assert main_text.article_text(page) == "Head & line One bold, two three. Last paragraph, unclosed"
    assert [main_text.article_text(t) for t in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_among_many_lists_of_headlines():
    headlines = "".join(f"<li><a href=/{n}>Headline {n}, with news, from all over the country today</a></li>" for n in range(40))
    paragraph = "One sentence of the article, which goes on for a while, and then ends. " * 4
    article = "".join(f"<p>{n} {paragraph}</p>" for n in range(5))
    page = f"<body>{f'<div><ul>{headlines}</ul></div>' * 5}<div>{article}</div></body>"
    assert main_text.article_text(page) == " ".join(f"{n} {paragraph}".strip() for n in range(5))


def test_main_text_inside_wrappers_named_like_furniture():
    text = "A sentence of the article, long enough to count."
    comments = f"<div class=comments><article><p>{'Nice post, thanks, bye. ' * 20}</p></article></div>"
    sidebar = "<div class=sidebar><p>More</p></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><article><p>{text}</p></article>{sidebar}</div>",
        f"<form id=aspnetForm><label>Find</label><input><button>Go</button><div><p>{text}</p><p>{text}</p></div>{sidebar}</form>",
        f"<div class='site header-fixed'><main><p>{text}</p></main>{comments}</div>",
        f"<article><p>{text}</p></article>{comments}",
        f"<div><p>{text}</p></div>{comments}",
    ):
        assert main_text.article_text(page) == (f"{text} {text}" if "form" in page else text)


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(7)
    texts = []
    for _ in range(6):
        base = words(rng, 60)
        texts.append(base)
        for _ in range(12):
            copy = list(base)
            for at in rng.sample(range(60), rng.randint(0, 7)):
                copy[at] = rng.choice(["x", "y", "z"]) * rng.randint(1, 9)
            texts.append(copy)
    sets = [set(zip(t, t[1:], strict=False)) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = [(n, " ".join(t)) for n, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {n: (g, len(sets[n])) for n, g in enumerate(group)}


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates.near_duplicates(odd).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True),
    ]


def test_mix_meets_targets(spark, odd):
    rows = [(n, "w " * (n % 7), None, "abc"[min(2, n % 5)], None) for n in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.mix_sources(docs).toPandas()
    for _, source in taken.groupby("source"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 0.5
    assert (taken.taken <= 3 * taken["size"]).all() and abs(taken.groupby("source").target.first().sum() - taken["size"].sum()) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken.taken.sum()
    assert mixing.mix_sources(odd).count() == 5
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, data_dir, odd):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {r.lang_pred for r in language_id.identify_languages(odd).where("doc_id < 4").collect()} == {"und"}


def test_numerals_are_no_letters():
    model = language_id.LanguageModel({"aa": ["one", "two"], "bb": ["uno", "dos"]})
    assert model.predict("½ ²") == model.predict("12 Ⅷ _ !") == (language_id.UNDETERMINED, 0.0)
    assert model.predict("two²")[0] == "aa"


def test_suffix_automaton_counts_longest_matches():
    automaton = language_id.SuffixAutomaton("abcabd")
    assert [automaton.phrases(t) for t in ("abcabd", "abd", "abab", "cabx", "x")] == [1, 1, 2, 2, 1]


def test_licences(spark, odd):
    lines = ["Released under the MIT License.", "Some words.\nLicensed under CC BY-NC 4.0.", "He lost his driving licence in May.", None]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = licences.find_licences(rows).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in found) == [(0, 0, "MIT"), (1, 1, "CC-BY-NC")]
    assert licences.find_licences(odd).count() == 0


def test_licences_by_their_texts_and_short_names(spark):
    mit, bsd = (" ".join(licences.TEXTS[family].split()) for family in ("MIT", "BSD"))
    lines = {
        mit: "MIT",
        bsd: "BSD",
        mit[:76]: "MIT",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
        "SPDX-License-Identifier: LGPL-3.0-only": "LGPL",
        "SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
        "SPDX-License-Identifier: Apache-2.0": "Apache",
        "Licensed under MIT.": "MIT",
        "Licensed under GPLv2.": "GPL",
        "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International licence.": "CC-BY-SA",
        "The license plate was lost with the permission to park.": None,
    }
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(rows).collect()}
    assert [found.get(n) for n in range(len(lines))] == list(lines.values())


def test_licences_anywhere_in_long_lines_and_without_the_word(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(words(rng, 1500))
    lines = {
        "Text: CC BY-SA 4.0": ["CC-BY-SA"],
        "This page is CC0": ["CC0"],
        "Published under the GPLv3": ["GPL"],
        f"{filler()}. Released under the MIT License. {filler()}": ["MIT"],
        f"{filler()}. Licensed under CC BY-NC 4.0. {filler()}. Licensed under the Apache License, Version 2.0.": ["Apache", "CC-BY-NC"],
        filler(): [],
    }
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = licences.find_licences(rows).collect()
    assert [sorted(r.licence for r in found if r.doc_id == n) for n in range(len(lines))] == list(lines.values())
    assert [r.text for r in found if r.doc_id == 3] == [list(lines)[3]]


def test_marks_of_licences_are_in_all_names_and_text_lines():
    texts = [name for names in licences.NAMES.values() for name in names]
    texts += [piece for text in licences.TEXTS.values() for piece in licences._pieces(text)]
    assert [text for text in texts if not re.search(licences.MARKS, text)] == []
