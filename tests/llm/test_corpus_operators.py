"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from eventlearn.llm import (exact_dedup, main_text, ngram_join, piece_lattice, quality_rules, repeated_passages,
                            source_mixing, toxicity, token_rollups, url_lists)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, _hash string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))
    passage, long = prose(50), prose(300)
    near = long.split()
    near[150] = "other"
    return [None, "", " \t\n", "one", "One", "a b c", "A  B\nc", passage, prose(30) + " " + passage, passage + "\n" + prose(9),
            long, long, long.replace(" ", "\n"), " ".join(near), "word " * 80, prose(3_000), " x  y é漢😀",
            "same line here\nsame line here\nother", "a b c d e f a b c d e g",
            (short := prose(11)), short + " more", (short := prose(8)), "more " + short]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns clash with names the operators use; one row is repeated and one has no id."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, 7, "x")
            for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[10], (None, "no id", None, None, None, 1, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_equal_texts_keep_the_longest_original(docs, none):
    groups = {}
    for i, t in pairs(docs):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i is None, i))
    expected = Counter((i, min(g)[2], len(g), hashlib.sha256(k.encode()).hexdigest())
                       for k, g in groups.items() for _, _, i in g)
    got = exact_dedup.duplicate_groups(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.drop_duplicates(none).count() == 0


def test_repeated_windows_are_removed(docs, none):
    rows = [(i, WORDS.findall(t)) for i, t in pairs(docs)]
    seen = Counter(tuple(w[j:j + 35]) for _, w in rows for j in range(len(w) - 34))
    expected = Counter()
    for i, words in rows:
        gone = {j + k for j in range(len(words) - 34) if seen[tuple(words[j:j + 35])] > 1 for k in range(35)}
        expected[i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert Counter(map(tuple, repeated_passages.without_repeats(docs).collect())) == expected
    assert repeated_passages.without_repeats(none).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_form_components(docs, none, size, percent):
    rows = []
    for i, t in pairs(docs):
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORDS.findall(t)]
        rows.append((i, {tuple(w[j:j + size]) for j in range(max(len(w) - size + 1, 1))} if w else set()))
    label = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    smallest = {k: min((i for (i, _), m in zip(rows, label) if m == k and i is not None), default=None) for k in label}
    expected = Counter((i, len(s), smallest[k]) for (i, s), k in zip(rows, label))
    got = ngram_join.near_duplicates(docs, size, percent).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == expected
    assert ngram_join.near_duplicates(none, size, percent).count() == 0


def test_members_of_a_crowded_key_meet_in_bounded_cells(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 20 * (ngram_join.SET_COST + 10))  # 20 sets
    roots = [0] * 150 + [1] * 60 + list(range(210, 240))
    members = spark.createDataFrame([(7, i, r, 10, 10, b"") for i, r in enumerate(roots)]
                                    + [(8, 0, 0, 10, 10, b""), (8, 150, 1, 10, 10, b"")],
                                    "key long, row long, root long, n long, reach long, sketch binary")
    pieces = members.groupBy("key").agg(ngram_join._cost().alias("cost"))
    cells = {}
    for r in ngram_join._in_cells(members, ngram_join._crowded(members, pieces)).collect():
        cells.setdefault((r["key"], r["cell"]), []).append((r["row"], r["side"]))
    assert max(map(len, cells.values())) < 80
    met = Counter((k, *sorted((a, b))) for (k, _), own in cells.items() for i, (a, s) in enumerate(own)
                  for b, t in own[:i] if (s != t or s == 0) and roots[a] != roots[b])
    assert met == Counter([(7, a, b) for b in range(240) for a in range(b) if roots[a] != roots[b]] + [(8, 0, 150)])


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_links_close_to_the_threshold_are_found(spark, size, percent):
    rng, rows = random.Random(3), []
    for _ in range(12):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(12, 90))]
        for _ in range(10):  # changed, cut and longer copies, some of them of other copies
            own = list(base)
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(60)}"
            own = own[rng.randrange(4):] + [f"y{rng.randrange(60)}" for _ in range(rng.randrange(4))]
            base = own if rng.random() < 0.3 else base
            rows.append((len(rows), " ".join(own)))
    sets = [{tuple(w[j:j + size]) for j in range(len(w) - size + 1)} for w in (t.split() for _, t in rows)]
    label = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if label[a] != label[b] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = [low if k == high else k for k in label]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == label
    assert 12 < len(set(label)) < 120


def test_families_with_a_common_passage_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 5 * ngram_join.SET_COST)
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    passage, families = prose(60), [prose(60), prose(60)]
    rows = []
    for i in range(40):
        words = passage + families[i % 2]
        words[70 + i] = "other"
        rows.append((i, " ".join(words)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i % 2 for i in range(40)}


def test_mix_comes_near_its_targets(spark, none):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), "en", None if i % 9 == 0 else f"s{i % 4}", 0, 0, "") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "en", "empty", 0, 0, "")], SCHEMA)
    plan = source_mixing.mix_plan(docs).collect()
    total, taken = sum(r["size"] for r in plan), sum(r["taken"] for r in plan)
    assert abs(taken - 1.5 * total) < 5 * 30 and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in plan)
    by_target = {}
    for r in plan:
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (size, target), parts in by_target.items():
        assert abs(sum(parts) - target) <= 30 and target <= 2 * size
    assert sorted(map(tuple, plan)) == sorted(map(tuple, source_mixing.mix_plan(docs).collect()))
    assert sum(len(r["text"].split()) for r in source_mixing.mixed_documents(docs).collect() if r["text"]) == taken
    assert source_mixing.mix_plan(none).count() == 0


def test_quality_counts_and_verdicts(spark, docs, none):
    labels = spark.createDataFrame([(7, 1), (8, 1), (None, 1)], "doc_id long, quality int")
    good = quality_rules.trusted_ids(labels)
    got = quality_rules.judged(docs, quality_rules.likelihood_ratios(docs, good))
    for r in got.select("text", *quality_rules.COUNTS, "base_failed", "kept").collect():
        w = WORDS.findall(r["text"] or "")
        seen = Counter(tuple(w[j:j + 5]) for j in range(len(w) - 4))
        twice = {j + k for j in range(len(w) - 4) if seen[tuple(w[j:j + 5])] > 1 for k in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if WORDS.search(x)]
        assert r["n_words"] == len(w) and r["word_chars"] == sum(map(len, w)) and r["n_repeat_words"] == len(twice)
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(twice) > 20 * len(w)) and not (r["base_failed"] and r["kept"])
    assert quality_rules.good_documents(docs, labels).columns == docs.columns
    assert quality_rules.good_documents(none, labels).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home
      </a></li></ul></nav><div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First  <b>bold</b> &eacute;
      line<p>Second line of text<div class="comments"><p>I disagree</p></div></article><footer>&copy; me</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "plain < text")],
                                 "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(rows).collect()}
    assert got == {1: "A & B\nFirst bold é line\nSecond line of text", 2: "", 3: "", 4: "plain < text"}
    assert main_text.main_texts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("around, inner", [
    ('<article class="post category-social">', ""), ('<main class="content no-sidebar">', ""),
    ('<div class="site has-sidebar">', ""), ('<div class="widget"><h1>Title</h1>', "<article>"), ('<article class="social">', "")])
def test_layout_names_cut_no_article(around, inner):
    words = "The river rose again last night and the lower road is closed"
    reply = "article" if "<article" in around + inner or "<main" in around else "div"
    page = (f'<body><div class="site-footer">Imprint</div>{around}{inner}<p>{words}</p></article></main></div>'
            f'<div id="comments" class="comments-area"><{reply} class="comment-body"><p>I disagree</p></{reply}></div>')
    text = main_text.extract(page, {})
    assert words in text and ("Title" in text) == ("Title" in around)
    assert "disagree" not in text and "Imprint" not in text


@pytest.fixture(scope="module")
def layout_weights():
    """From made-up pages with one advert, a menu and an article of titles and paragraphs."""
    words = "the river rose again last night " * 9
    page = (f'<body><nav><ul><li>Home</li><li>News</li></ul></nav><div class="ad">Buy one now</div><article><h1>Rain</h1>'
            f'<p>{words}</p><p>{words}</p></article><div class="ad">Buy two now</div><p>Imprint</p><footer>Us</footer>')
    return main_text.fit_weights(main_text.layout_counts(page * 20))


STORY = " ".join(f"word{i}" for i in range(50))


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>T</h1><div>{STORY}</div></article>", f"T\n{STORY}"),
    (f"<article><h1>T</h1><p>{STORY}</p><ul>{'<li>one item</li>' * 12}</ul><p>The end</p></article>",
     "\n".join(["T", STORY, *["one item"] * 12, "The end"])),
    (f"<article><p>{STORY}</p><ul>{'<li>one item</li>' * 12}</ul></article>", "\n".join([STORY, *["one item"] * 12])),
    ("<p title=It's>one two three</p><p>four five</p>", "one two three\nfour five"),
    ('<p title="a > b">one</p>', "one"), ("<p title='", "")])
def test_whole_articles_are_kept(layout_weights, page, text):
    assert main_text.extract(page, layout_weights) == text


@pytest.mark.parametrize("name", ["navbar", "site-header", "masthead", "commentlist", "left-sidebar", "footer-widgets",
                                  "related-articles", "newsletter-signup", "ad-slot"])
def test_blocks_around_the_article_are_cut(layout_weights, name):
    block = f'<div class="{name}"><p>Something else to read</p></div>'
    assert main_text.extract(f"<body>{block}<div><p>{STORY}</p></div>{block}", layout_weights) == STORY


def test_stretch_has_the_highest_sum_of_all():
    rng = random.Random(3)
    weights = {("text", "p"): 1.0, ("text", "td"): -0.7, ("text", "h2"): 0.3, ("tag", "p"): -0.9, ("tag", "td"): -0.4}
    for _ in range(60):
        blocks = [(rng.choice(["p", "td", "h2"]), [f"w{i}_{k}" for k in range(rng.randrange(1, 5))]) for i in range(9)]
        page = "".join(f"<{tag}>{' '.join(words)}</{tag}>" for tag, words in blocks)
        cost = lambda tag: weights.get(("tag", tag), -0.1)
        score = lambda part: (sum(len(words) * weights["text", tag] + 2 * cost(tag) for tag, words in part)
                              - cost(part[0][0]) - cost(part[-1][0]))
        best = max((blocks[i:j] for i in range(9) for j in range(i + 1, 10)), key=score)
        found = main_text.extract(page, weights).split("\n") if score(best) > 0 else []
        assert not found or abs(score([b for b in blocks if " ".join(b[1]) in found]) - score(best)) < 1e-9


def test_open_tags_take_linear_time():
    start = time.perf_counter()
    main_text.extract("<div><b>word" * 100_000 + "</i>" * 100_000, {})
    assert time.perf_counter() - start < 30


def test_toxicity_tolerates_gaps_and_inserted_characters(spark):
    rng = random.Random(1)
    prose = lambda: [rng.choice(["stone", "river", "cloud", "garden", "window"]) + rng.choice("abcdefgh") for _ in range(30)]
    bad = lambda: " ".join([*prose(), "grumblik", *prose(), "snorfwat"])  # made-up insults
    rows = [(bad() if i % 4 == 0 else " ".join(prose()), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train([t.encode() for t, _ in rows], [y for _, y in rows])
    new = [bad(), " ".join(prose()), "grum-blik river snorf.wat", "", None]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    assert score[0] > 0.5 and score[2] > 0.5 and max(score[1], score[3], score[4]) < 0.5
    assert toxicity.train([b"x"], [0]).curve[-1] < 0


def test_toxicity_reads_long_words_and_spaced_letters():
    rng = random.Random(2)
    joined = lambda n: "".join(rng.choice(["stone", "river", "cloud", "garden", "window"]) for _ in range(n))
    calm = lambda: [joined(8) for _ in range(12)]
    bad = lambda: [*calm(), joined(7) + "grumblik"]  # a made-up insult
    rows = [(" ".join(bad() if i % 4 == 0 else calm()), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train([t.encode() for t, _ in rows], [y for _, y in rows])
    new = [bad(), [*calm(), "g r u m b l i k"], calm(), [*calm(), "r i v e r"]]
    worst = toxicity.worst_words([" ".join(words).encode() for words in new], model.table)
    assert [x > 0 for x in worst @ model.curve[:-1] + model.curve[-1]] == [True, True, False, False]
    assert toxicity.with_spaced_words("a bc ü b\tc d".encode()).decode() == "a bc ü b\tc d übcd"


def test_pieces_round_trip_and_best_segmentations(docs):
    with open(piece_lattice.vocabulary_path(), "rb") as file:
        lattice = piece_lattice.PieceLattice(file.read(), best=5)

    def every(unit):
        if not unit:
            yield 0.0
        for k in range(1, len(unit) + 1):
            if unit[:k] in lattice.pieces:
                yield from (lattice.pieces[unit[:k]][1] + rest for rest in every(unit[k:]))

    for text in ("hello of", "on er an"):
        found = lattice.encode(text)
        assert [s for s, _ in found] == sorted(every((" " + text).replace(" ", "▁")), reverse=True)[:5]
        assert all(lattice.decode(ids) == text for _, ids in found)
    # cutting a text into units loses no piece: the lattice of the whole text has the same best score
    for text in ("Hello, wörld!! 12² (a.b) «так»… x", "a,b;c  d\te\r\nf|g", "don't ===== stop_here 3.14 ﷽漢字"):
        whole = lattice.solve((" " + text).replace(" ", "▁"), 1)[0][0]
        assert abs(lattice.encode(text)[0][0] - whole) < 1e-6 and lattice.decode(lattice.encode(text)[0][1]) == text
    for r in piece_lattice.encoded(docs, piece_lattice.vocabulary_path()).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r["decoded"] == r["text"]


def test_documents_list_their_next_best_segmentations(spark, tmp_path):
    texts = ["hello of the rivers", "=" * 500, "", None, "漢 ab"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with open(piece_lattice.vocabulary_path(), "rb") as file:
        lattice = piece_lattice.PieceLattice(file.read())
    found = {r["doc_id"]: r for r in piece_lattice.document_pieces(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ways = [tuple(ids) for ids in (found[i]["pieces"], *found[i]["others"])]
        assert len(set(ways)) == len(ways) and all(lattice.decode(ids) == (text or "") for ids in ways)
    assert len(found[0]["others"]) == len(found[1]["others"]) == piece_lattice.BEST - 1 and found[2]["others"] == []


def test_totals_follow_signed_batches(spark, tmp_path):
    row = "source string, lang string, tokenizer string, sign int, tokens long"
    store = str(tmp_path / "totals")
    load = spark.createDataFrame([("a", "en", "v1", 1, 10), ("a", "en", "v1", 1, 5), (None, None, "v1", 1, 3)], row)
    change = spark.createDataFrame([("a", "en", "v1", -1, 5), ("a", "en", "v2", 1, 7), (None, None, "v1", -1, 3)], row)
    assert token_rollups.commit_changes(load, store, "one") and token_rollups.commit_changes(change, store, "two")
    assert not token_rollups.commit_changes(load, store, "one")
    assert {tuple(r) for r in token_rollups.totals(spark, store).collect()} == {("a", "en", "v1", 1, 10), ("a", "en", "v2", 1, 7)}


def test_lists_count_as_they_were_at_fetch_time(spark):
    changes = spark.createDataFrame([("bad.org", "block", 10), ("BAD.org", None, 20), ("bad.org/ok/", "allow", 12),
                                     (None, "block", 1), ("x.org", "block", None)], "entry string, verdict string, changed_at long")
    captures = spark.createDataFrame([
        ("http://www.bad.org/a?q=1", 9, None), ("http://www.bad.org/a?q=1", 10, None), ("https://bad.org:443/ok/page#x", 15, "k"),
        ("http://bad.org/a", 20, None), ("http://notbad.org/", 15, None), (None, 15, None), ("http://x.org", None, None)],
        "url string, fetched_at long, key string")
    got = [r["verdict"] for r in url_lists.judged_captures(captures, changes).orderBy("fetched_at", "url").collect()]
    assert Counter(got) == Counter({None: 5, "block": 1, "allow": 1})


def test_list_entries_may_name_deep_paths(spark):
    changes = spark.createDataFrame([("x.org/a/b/c/d/e", "block", 1)], "entry string, verdict string, changed_at long")
    captures = spark.createDataFrame([("http://x.org/a/b/c/d/e/f", 2), ("http://x.org/a/b/c/d", 2)], "url string, fetched_at long")
    got = {r["url"]: r["verdict"] for r in url_lists.judged_captures(captures, changes).collect()}
    assert got == {"http://x.org/a/b/c/d/e/f": "block", "http://x.org/a/b/c/d": None}


def test_new_units_are_solved_together_and_few_are_remembered(monkeypatch):
    with open(piece_lattice.vocabulary_path(), "rb") as file:
        lattice = piece_lattice.PieceLattice(file.read(), best=3)
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrstéçß-7ж日\t", k=rng.randint(1, 12))) for _ in range(3000)]
    texts = [" ".join(words[i: i + 30]) for i in range(0, 3000, 30)] + ["", " ", "a" * 200]
    alone = []
    monkeypatch.setattr(lattice.known, "solve", lambda unit: alone.append(unit) or lattice.solve_best(unit))
    monkeypatch.setattr(piece_lattice, "TOGETHER", 2000)
    monkeypatch.setattr(piece_lattice, "REMEMBERED", 900)
    got, most = [], 0
    for found in lattice.encode_all(texts):
        got.append(found)
        most = max(most, len(lattice.known) + len(lattice.ways))
    assert [lattice.decode(f[0][1]) for f in got] == texts
    assert most < 2500
    units = {u for text in texts if text for u in lattice.units.findall((" " + text).replace(" ", piece_lattice.SPACE))}
    assert len(set(alone)) < len(units) / 2
    plain = sorted(filter(lattice.plain.only, units), key=len, reverse=True)
    assert list(lattice.solve_many(plain)) == [lattice.solve_best(u) for u in plain]
