"""Corpus operators against plain Python versions, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carlake.llm import bpe, decontamination, fingerprints, jobs, language, overlap, pages, passages, pii, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"aa": ["zor", "kel", "wim", "tak", "yor", "gank", "holt"], "bb": ["luma", "seo", "ania", "rou", "ieli", "moa", "duea"]}


def make_text(seed, lang="aa", words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(WORDS[lang], k=pick.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus with copies, near copies, nulls, an empty text, a repeated id and a leaked passage."""
    base, passage = make_text(1, words=80), make_text(99, words=24)
    near = base.rsplit(" ", 1)[0] + " changed"
    texts = [base, base, near, make_text(2), None, "", "   ", "word", "two words", make_text(3, "bb"),
             make_text(4) + "\n" + passage.upper() + "\n" + make_text(5), make_text(6, "bb") + " write to ann.b@mail.example.org now", "é\U0001F600 12 !!"]
    texts += [make_text(k, "bb" if k % 2 else "aa") for k in range(10, 40)]
    rows = [(k, t, None if k % 11 == 4 else "bb" if t and re.search("luma|seo|ania|rou", t) else "aa", "s", len(t or "")) for k, t in enumerate(texts)]
    rows += [rows[3], (5, make_text(7), "aa", None, None), (None, make_text(8), "aa", "s", 1)]
    place = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "two words"), (3, None), (4, ""), (None, base)], "item_id long, text string") \
        .write.parquet(f"{place}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 1 - k % 2) for k in range(10, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([(1, "http://a.example.org/1", "<nav>x</nav><article><h1>T &amp; U</h1><p>one\n two</p></article>"), (2, None, None)],
                          "page_id long, url string, html string").write.parquet(f"{place}/pages.parquet")
    return place


def rows_of(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_overlap_components_equal_brute_force(spark, folder):
    rows = rows_of(spark, folder)
    sets = [shingles(text, 3) for _, text in rows]
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                part = [part[b] if p == part[a] else p for p in part]
    names = {p: min((k for (k, _), q in zip(rows, part) if q == p and k is not None), default=None) for p in part}
    expected = sorted((str(k), len(s), str(names[p] if s else k)) for (k, _), s, p in zip(rows, sets, part))
    found = jobs.overlapping_documents(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


@pytest.mark.parametrize("size", [1, 9, 10, 14, 40, 400, 3000])
def test_linked_sets_share_a_key(size):
    """Two sets that differ as much as a link allows always have a key in common."""
    pick = np.random.default_rng(size)
    for _ in range(20):
        one = np.unique(pick.integers(0, 1 << 62, size, dtype=np.uint64))
        other = one[len(one) // 10 :]
        assert set(overlap.part_keys(one, 90)) & set(overlap.part_keys(np.sort(other), 90))


def test_spanning_links_connect_what_links_connect():
    pick = np.random.default_rng(3)
    base = np.unique(pick.integers(0, 1 << 40, 60, dtype=np.uint64))
    sets = [np.unique(np.where(pick.random(len(base)) < 0.05, pick.integers(0, 1 << 40, len(base), dtype=np.uint64), base)) for _ in range(40)]
    part, found = list(range(40)), list(range(40))
    for a in range(40):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                part = [part[b] if p == part[a] else p for p in part]
    for a, b in overlap.spanning_links(sets, 90):
        found = [found[b] if p == found[a] else p for p in found]
    assert {frozenset(k for k in range(40) if part[k] == p) for p in part} == {frozenset(k for k in range(40) if found[k] == p) for p in found}


def test_benchmark_contamination_equals_brute_force(spark, folder):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id is not null and text is not null").collect():
        words = split.findall(item.text.lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item.item_id))
    expected = []
    for key, text in rows_of(spark, folder):
        words, hit, items = split.findall(text.lower()), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= names
        expected.append((str(key), len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    found = jobs.benchmark_contamination(spark, folder).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_benchmark_search_splits_texts_at_separators(spark, folder):
    """Extracting the words match by match gives the same ones in a multiple of the time."""
    texts = ["", " ", "one", "..a--B9 c\n", "É\U0001F600x Ünter\x7f`{zZ", "\x00a\u00a0b\u2028c", None]  # made up for the test
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    assert {r.doc_id: r.words for r in found.collect()} == {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for k, text in enumerate(lower)}


def test_fingerprints_follow_the_next_document(spark, folder):
    rows = sorted(rows_of(spark, folder), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for k, (key, text) in enumerate(rows):
        cut = len(text) // 4
        expected.append((str(key), len(text), hashlib.sha256((text[: len(text) - cut] + rows[(k + 1) % len(rows)][1][:cut]).encode()).hexdigest()))
    found = jobs.document_fingerprints(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    prints = {r.doc_id: r for r in found if r.doc_id in (0, 1, 10)}
    assert prints[0].fingerprint == prints[1].fingerprint and prints[0].near_next == 1.0
    assert prints[10].near_edited > 0.3


def test_winnowing_keeps_the_rightmost_minimum_of_every_window(spark):
    text = " ".join(random.Random(5).choices("abc", k=90))
    found = spark.createDataFrame([(text,)], "t string").select(
        fingerprints.winnow(F.col("t"), 2, 2).alias("kept"), fingerprints.winnow(F.col("t"), 2, 0).alias("every")).first()
    hashes = [f.hash for f in found.every]
    order = [(h & (2**64 - 1)) >> 33 for h in hashes]
    expected = sorted({max(i for i in range(k, k + 4) if order[i] == min(order[k : k + 4])) for k in range(len(order) - 3)})
    assert [(f.position, f.hash) for f in found.kept] == [(i, hashes[i]) for i in expected]


def test_tokens_equal_the_tokenizers_library(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = tokenizers.Tokenizer.from_file(path), bpe.StreamingEncoder(bpe.read_vocabulary(path))
    decoder, pick = bpe.TokenDecoder(encoder.vocabulary.bytes_of), random.Random(2)
    texts = ["", " ", "a" * 3000, " \n \n x", "<|endoftext|> it's", "中文 \U0001F600é", "thehe" * 500]
    texts += ["".join(pick.choices(["the", "in", "g", " ", "  ", "\n", "'s", "ñ", "12", "!?", "tion", "<|endoftext|>"], k=80)) for _ in range(60)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert decoder.decode(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)
    found = {(r.doc_id, r.decoded_sha256) for r in jobs.token_digests(spark, folder).collect()}
    assert found == {(key, hashlib.sha256(text.encode()).hexdigest()) for key, text in rows_of(spark, folder)}


def test_personal_data_rules_and_redaction(spark, folder):
    # All addresses and numbers are made up for the test.
    text = "mail ab.c@x.example.org, call +1 (212) 555-0142; host 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111"
    found = spark.createDataFrame([(text,), ("",), (None,)], "t string").select("t", pii.rule_spans(F.coalesce("t", F.lit(""))).alias("spans")) \
        .withColumn("clean", pii.redact(F.col("t"), F.col("spans"))).collect()
    assert [(pii.KINDS[s.kind], s.value) for s in found[0].spans] == [
        ("email", "ab.c@x.example.org"), ("phone", "+1 (212) 555-0142"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert all(text[s.start : s.end] == s.value for s in found[0].spans)
    assert found[0].clean == "mail [email], call [phone]; host 10.0.0.256 or [ip], card [card]"
    assert (found[1].clean, found[2].clean) == ("", None)
    assert {r.doc_id for r in jobs.personal_data(spark, folder).where("n_email > 0").collect()} == {11}


def test_cards_side_by_side_are_found(spark):
    # All numbers and addresses are made up for the test.
    texts = ["pay 4111111111111111 5500005555555559 now", "4111 1111 1111 1111 5500 0055 5555 5559", "no 4111111111111112 5500005555555558"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(documents, pii.SpanModel(None, {})).collect()}
    assert [[s.value.replace(" ", "") for s in found[k].spans] for k in range(3)] == [["4111111111111111", "5500005555555559"]] * 2 + [[]]
    assert not any(r.rule_spans for r in found.values())


def test_trees_judge_cards_and_addresses_in_other_notations(spark):
    # All numbers and addresses are made up for the test.
    rows = [(k, f"host 10.0.{k}.7 up" if k % 2 else f"card 4111 1111 1111 111{1 if k % 4 else 2} ok") for k in range(80)]
    rows += [(k, f"see 10.1.{k}.999, a") for k in range(80, 90)]
    rows += [(100, "host 10[.]0[.]0[.]7 up"), (101, "card 4111.1111.1111.1111 ok"), (102, "card 4111.1111.1111.1112 ok"), (103, "host 10[.]0[.]0[.]777 up")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.fit_span_model(documents)
    sure = pii.SpanModel(model.trees, {kind: 0.0 for kind in range(4)})
    found = {r.doc_id: [(pii.KINDS[s.kind], s.value) for s in r.spans] for r in pii.find_personal_data(documents, sure).where("doc_id >= 100").collect()}
    assert ("ip", "10[.]0[.]0[.]7") in found[100] and ("card", "4111.1111.1111.1111") in found[101]
    assert not any(kind in ("ip", "card") for k in (102, 103) for kind, _ in found[k])


def test_thresholds_come_from_all_documents(spark):
    """A kind that the sample hardly holds still gets the threshold that all documents give it."""
    # All numbers and addresses are made up for the test.
    rows = [(k, f"host 10.0.{k % 250}.{k // 250} up" if k % 3 else f"host 10.0.{k % 250}.999 up") for k in range(600)]
    mails = spark.range(100).select(F.format_string("mail ann%d@mail.example.org now", "id").alias("text"))
    outside = mails.where(F.pmod(F.xxhash64("text"), F.lit(1 << 31)) > F.lit(1 << 30)).first().text
    documents = spark.createDataFrame([*rows, (600, outside)], "doc_id long, text string")
    assert pii.KINDS.index("email") in pii.fit_span_model(documents, sample_rows=200, precision=0.0).thresholds


def test_languages_of_held_out_texts(spark, folder):
    found = jobs.document_languages(spark, folder).where("doc_id >= 10 and held_out").collect()
    assert found and all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in found if r.doc_id >= 13)
    none = language.identify_language(spark.createDataFrame([(None,), ("12 !",)], "text string"), [], np.zeros((language.RUNS, 0))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_classifiers_separate_held_out_texts(spark):
    """Toxic texts hold an invented insult, poor ones repeat their words."""
    rows = [(k, make_text(k, words=30) + (" grubnok" if k % 2 else ""), k % 2) for k in range(300)]
    rows += [(k, " ".join([make_text(k, words=1)] * 30), 0) for k in range(300, 400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("quality", (F.col("doc_id") < 300).cast("int"))
    learned, held = documents.where("doc_id % 4 > 0"), documents.where("doc_id % 4 = 0 or doc_id % 7 = 1")
    scored = toxicity.score_toxicity(held, toxicity.fit_toxicity(documents, learned)).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 0.95 * len(scored)
    described = quality.with_statistics(documents.select("doc_id", "text", F.col("quality").alias("truth")))
    scored = quality.score_quality(described, quality.fit_quality(described, learned)).collect()
    assert sum((r.score >= 0.5) == r.truth for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_repeated_passages(spark):
    shared, other = make_text(50, words=60), make_text(51, words=60)
    near = shared.rsplit(" ", 1)[0] + " changed"
    rows = [(1, make_text(52) + "\n" + shared), (2, shared), (3, make_text(53) + "\n" + near + "\n"), (4, other), (5, None), (6, ""), (None, shared)]
    found = passages.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id, r.removed) for r in found} == {(1, 1, False), (2, 1, True), (3, 1, True)}
    assert all(rows[r.doc_id - 1][1][r.start : r.end] in (shared, near) for r in found)


def test_passages_repeat_inside_differing_paragraphs(spark):
    """A passage meets its copy in the middle of a longer line and across line breaks; what is unique stays."""
    for seed in range(60, 64):
        words = [f"w{random.Random(seed).randint(0, 10**9)}x{k}" for k in range(60)]
        shared = " ".join(words)
        rows = [(1, f"{make_text(seed)} {shared} é {make_text(seed + 100)}"), (2, make_text(seed + 200, "bb")),
                (3, f"{make_text(seed + 300, words=150)} {shared}"), (4, "\n".join(" ".join(words[k : k + 6]) for k in range(0, 60, 6)))]
        found = passages.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {(r.doc_id, r.kept_doc_id, r.removed) for r in found} == {(1, 1, False), (3, 1, True), (4, 1, True)}
        assert len({r.cluster_id for r in found}) == 1
        for r in found:
            part = rows[r.doc_id - 1][1][r.start : r.end].split()
            assert len(part) == r.n_words >= 10 and " ".join(part) in shared


def test_page_text():
    html = ("<html><head><title>no</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class='ad'>buy</div><article><h1>A &lt; B</h1>"
            "<p><b>one <i>two</i><br>three<p>four\n  five</p><aside>side</aside><div id='comments'><p>first!</p></div></article><footer>end</footer>")
    assert pages.main_text(html) == "A < B\none two three\nfour five"
    assert pages.main_text(None) == "" and pages.main_text("<p>a<script>var t='</p>'</script><p>b") == "a\nb"


def test_page_job(spark, folder):
    assert {(r.page_id, r.text, r.n_chars) for r in jobs.page_texts(spark, folder).collect()} == {(1, "T & U\none two", 13), (2, "", 0)}


def test_a_leaked_passage_removes_only_its_own_row(spark, folder):
    passage = make_text(99, words=24)
    rows = [(1, f"before {passage} after", "aa", "s", 1), (1, "a clean text under the same id", "aa", "s", 1), (None, passage, "aa", "s", 1), (None, "clean too", "aa", "s", 1)]
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(rows, DOCUMENTS), folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.text for r in kept.collect()) == ["a clean text under the same id", "clean too"]


def test_pipeline_filters_and_redacts(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert 0 in found and not {1, 2, 4, 6, 8, 10} & set(found)
    assert "[email]" in found[11].text and found[11].n_chars == len(found[11].text)
    assert set(range(12, 40)) <= set(found) and all(len(r.token_ids) > 0 for r in found.values())


def test_unlabelled_corpus_keeps_texts_with_a_letter(spark):
    rows = [(1, make_text(1), None, "s", 1), (2, "12 !", None, "s", 1), (3, None, None, "s", 1), (4, "é", None, "s", 1)]
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()} == {1, 4}


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    first, second, third = make_text(1), make_text(2), make_text(3)
    rows = [(1, first), (2, first), (2, second), (2, second), (3, third), (3, ""), (None, first)]
    documents = spark.createDataFrame([(key, text, "aa", "s", len(text)) for key, text in rows], DOCUMENTS)
    found = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, documents, "").collect()]
    assert sorted(found, key=str) == sorted([(1, first), (2, second), (3, third), (3, ""), (None, first)], key=str)


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": DOCUMENTS, "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string",
                         "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.document_fingerprints, jobs.toxicity_scores, jobs.repeated_passages, jobs.token_digests, jobs.quality_scores, jobs.personal_data,
                jobs.overlapping_documents, jobs.document_languages, jobs.page_texts, jobs.benchmark_contamination, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_many_passages_of_few_words_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_PASSAGES", 5, raising=False)
    documents = spark.createDataFrame([(1, "a b a a b b a b a b b b a")], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(documents, documents.withColumnRenamed("doc_id", "item_id"), size=4)
    assert found._jdf.queryExecution().logical().toString().count("strategy=broadcast") == 1
    assert len(found.first().places) == 10


def test_decontamination_keeps_clashing_columns_apart(spark):
    documents = spark.createDataFrame([(1, "a b c", "x")], "doc_id long, text string, word string")
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame([(1, "b c", "y")], "item_id long, text string, words string"))
    assert [p.start for p in found.first().places] == [2]
