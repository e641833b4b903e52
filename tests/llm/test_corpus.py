"""The corpus operators against brute force and the tokenizers library, on small made-up rows with odd ones among them."""

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitlane.llm import language, packing, repeated_spans, simhash, token_files, token_totals, url_rules, vector_links, vector_search, vectors, word_bpe
from pitlane.llm.components import components
from pitlane.llm.suffixes import repeats, suffix_order
from pitlane.llm.tables import tokenizer_file
from pitlane.llm.text_ids import text_ids
from pitlane.llm.tokens import ByteBpe

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
SYLLABLES = ["the", "ing", "and", "er", "on", "ou", "st", "ble", "wh", "ti"]


def made_up(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


BASE = made_up(1, 400)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("the", "The", 3)), (4, made_up(2)), (5, made_up(3) + BASE[300:600]), (6, None), (7, ""),
    (8, "  \n\t "), (9, "one"), (9, "one"), (10, "é" * 60), (11, "x" + "é" * 60), (12, made_up(4, 9000)), (None, BASE), (13, "12 !? 34"),
    (14, "本 ,g  ,i1 \n <|endoftext|> x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string").repartition(3)


def encoded(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {t: tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in TEXTS}, tokenizer


def test_simhash_groups_equal_brute_force(docs):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, bits(t)) for i, t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if bin(x ^ y).count("1") <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = [min(i for (i, _), g in zip(prints, group) if g == own and i is not None) for own in group]
    want = sorted((i or 0, f"{f:016x}", c) for (i, f), c in zip(prints, smallest))
    assert sorted((r[0] or 0, r[1], r[2]) for r in simhash.simhash_groups(docs, subtrie_size=2).collect()) == want
    kept = [r["doc_id"] for r in simhash.one_of_each(docs).select("doc_id").collect()]
    assert sorted(kept, key=str) == sorted({c for _, _, c in want} | {None}, key=str)


def test_different_texts_with_one_id_both_stay(spark):
    other, copied = made_up(7), made_up(8)
    docs = spark.createDataFrame([(1, other), (1, copied), (2, copied), (3, copied), (1, other)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_of_each(docs).collect())) == sorted([(1, other), (1, copied)])


def test_trie_links_equal_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 200, dtype=np.uint64)
    some = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) for _ in range(3))]))
    want = {(int(x), int(y)) for i, x in enumerate(some) for y in some[i + 1 :] if bin(int(x ^ y)).count("1") <= 2}
    found = [(min(p), max(p)) for x, y in simhash.trie_links(some, some, 2, at_once=50) for p in zip(x.tolist(), y.tolist())]
    assert len(found) == len(want) and set(found) == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_places_every_piece(docs):
    ids, _ = encoded()
    packed = packing.pack(packing.token_pieces(docs, BYTE_BPE, capacity=256, with_ids=True), capacity=256, island_size=20).collect()
    for doc_id, text in TEXTS:
        whole = np.array([*ids[text], 0], "<u4").tobytes()
        pieces = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: (r["piece"], r["sequence_id"]))
        copies = TEXTS.count((doc_id, text))
        assert b"".join(bytes(r["ids"]) for r in pieces[::copies]) == whole
        assert all(r["length"] == 256 for r in pieces if r["piece"]) and all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in pieces)
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 256
    assert len(places) <= -(-sum(r["length"] for r in packed) // 256) + 2


def fewest(sizes, capacity):
    """The fewest bins that hold all sizes, by trying every place for each."""
    best = len(sizes)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for b in sorted({x: i for i, x in enumerate(bins)}.values()):
            if bins[b] + sizes[k] <= capacity:
                place(k + 1, [*bins[:b], bins[b] + sizes[k], *bins[b + 1 :]])
        place(k + 1, [*bins, sizes[k]])

    place(0, [])
    return best


def test_packing_of_small_sets_is_near_the_best():
    """The search is a heuristic: never over one bin more than needed, and rarely that."""
    rng, more = np.random.default_rng(6), []
    for seed in range(25):
        sizes = sorted(rng.integers(5, 60, 9).tolist(), reverse=True)
        more.append(len(packing.evolve(sizes, 100, [], seed)) - fewest(sizes, 100))
    assert min(more) == 0 and max(more) <= 1 and sum(more) <= 3


def test_islands_mix_until_nothing_is_saved(spark):
    rng = np.random.default_rng(7)
    lengths = [int(x) for x in rng.integers(30, 62, 600)]  # hardly a bin can be full
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = packing.pack(pieces, capacity=100, island_size=60).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(600))
    used = len({r["sequence_id"] for r in packed})
    alone = len(packing.best_fit([], sorted(range(600), key=lambda i: -lengths[i]), lengths, 100))
    assert used <= alone * 1.03


def test_both_libraries_give_the_same_ids():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rng = random.Random(8)
    texts = [f"a{chr(k)}b {chr(k)} {chr(k)}{chr(k)}1 \n{chr(k)}" for k in [*range(0x300), 0x2003, 0x4E00, 0x1F600]]
    texts += ["".join(rng.choices("ab '1sé,\n\t", k=50)) for _ in range(500)] + ["x <|endoftext|> y", "a" * 3000, " " * 3000, "", None]
    for text, ids in zip(texts, text_ids(BYTE_BPE).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_genetic_packing_beats_best_fit():
    sizes = np.random.default_rng(3).integers(500, 1100, 800).tolist()
    first = packing.best_fit([], sorted(range(800), key=lambda i: -sizes[i]), sizes, 2048)
    best = packing.evolve(sizes, 2048, [], seed=1)
    assert sorted(i for members in best for i in members) == list(range(800)) and max(packing.filled(best, sizes)) <= 2048
    assert packing.fitness(best, sizes, 2048) >= packing.fitness(first, sizes, 2048) and len(best) <= len(first)


def test_token_files_round_trip(spark, docs, scratch):
    ids, _ = encoded()
    token_files.write_tokens(docs, f"{scratch}/tokens", BYTE_BPE, end_id=2, block_tokens=300, part_tokens=900)
    found = token_files.read_tokens(spark, f"{scratch}/tokens", with_ids=True).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    texts, start = dict(TEXTS), 0
    for r in found:
        want = np.array([*ids[texts[r["doc_id"]]], 2], "<u4").tobytes()
        assert bytes(r["ids"]) == want and (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want) // 4, zlib.crc32(want))
        start += r["n_tokens"]
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert token_files.decode_ranks(*token_files.encode_ranks(numbers), len(numbers)).tolist() == numbers.tolist()


def test_encoder_memory_starts_anew():
    rng, bpe = random.Random(2), ByteBpe(BYTE_BPE, bits=6)
    texts = ["".join(rng.choices("aab  \n\t\x1cßΣ日本,!1🏽", k=rng.randint(0, 30))) for _ in range(2000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in bpe.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(bpe.encode(texts, at_once=500)) == want


def test_totals_follow_inserts_recounts_and_deletes(spark, scratch):
    kind = "source string, lang string, tokenizer string, n_tokens long"
    a = spark.createDataFrame([("s", "en", "v1", 10), ("s", "en", "v1", 5), (None, None, "v1", 7)], kind)
    b = spark.createDataFrame([("s", "en", "v1", 5)], kind)
    recount = spark.createDataFrame([("s", "en", "v1", 6)], kind)
    assert token_totals.totals(spark, scratch).count() == 0
    assert token_totals.commit(token_totals.changes(None, a), scratch, "1")
    assert not token_totals.commit(token_totals.changes(None, a), scratch, "1")
    token_totals.commit(token_totals.changes(b, recount), scratch, "2")
    assert {tuple(r) for r in token_totals.totals(spark, scratch).collect()} == {("s", "en", "v1", 2, 16), (None, None, "v1", 1, 7)}
    token_totals.commit(token_totals.changes(a.where("source is null"), None), scratch, "3")
    assert token_totals.totals(spark, scratch).count() == 1


def test_language_of_held_out_texts(spark):
    sounds = {"en": ["the", "ing", "wh", "ou"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "é", "oi", "qu"]}
    rng = random.Random(4)
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(50))
    train = spark.createDataFrame([(text(k), k) for k in sounds for _ in range(40)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.train(train)
    asked = spark.createDataFrame([(text(k), k) for k in sounds for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !?", "und")], "text string, lang string")
    rows = language.with_language(asked, "found", model).collect()
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in rows)
    assert language.identify("any", language.train(train.limit(0))) == ("und", 0.0)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, made_up(i, 20), "en") for i in range(2000)] + [(2000 + i, "eau qui oiseau quoi beau", "fr") for i in range(4)]
    rows += [(3000 + i, "schein ung einung schung", "de") for i in range(2000)]  # copies of one text
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=100)
    assert model.languages == ("de", "en", "fr")
    assert language.identify("oiseau beau", model)[0] == "fr" and language.identify("einung schein", model)[0] == "de"


def test_address_rules(spark):
    cases = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block", None),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block", None),
        "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow", None),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block", None),
        "http://xcom/de/": ("xcom", "/de/", None, "allow", None),
        "http://example.net/a/b.zip": ("example.net", "/a/b.zip", None, "block", "*/*.zip$"),
        "http://example.org/b.zip": ("example.org", "/b.zip", "org/", "allow", None),
        "nothing": ("", "", None, "allow", None), None: ("", "", None, "allow", None),
        "http://org?x=/a": ("org", "", None, "allow", None), "http:///login": ("", "/login", None, "allow", None),
    }
    rows = url_rules.judge(spark.createDataFrame([(u,) for u in cases], "url string"), "host").collect()
    assert {r["url"]: tuple(r["host"]) for r in rows} == cases


def fits(rule, host, path):
    """Whether a rule fits, by trying every domain above the host and every place of each piece between wildcards."""
    def follows(pieces, text, closed):
        if len(pieces) == 1:
            return text == pieces[0] if closed else text.startswith(pieces[0])
        return text.startswith(pieces[0]) and any(
            follows(pieces[1:], text[i:], closed) for i in range(len(pieces[0]), len(text) + 1))

    wanted, slash, start = rule.removesuffix("$").partition("/")
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))]
    if not any(follows(wanted.lower().split("*"), d, True) for d in domains):
        return False
    if not slash:
        return not rule.endswith("$") or not path
    return path.startswith("/") and follows(start.split("*"), path[1:], rule.endswith("$"))


def test_ten_thousand_rules_equal_running_each_on_every_address(spark):
    rng = random.Random(3)
    words = ["a", "b", "ab", "news", "Shop", "x1", "ba", "img", "org", "net"]
    host = lambda extra: ".".join(rng.choice(words + extra) for _ in range(rng.randint(1, 3)))
    path = lambda extra: "".join(rng.choice(["/", "/", ".", "-"]) + rng.choice(words + extra) for _ in range(rng.randint(0, 4)))
    rules = set()
    while len(rules) < 10_000:
        start = path(["*", "a*", "*b"])
        rules.add(host(["*", "n*"]) + ("/" + start[1:] if start else "") + rng.choice(["", "", "$"]))
    rows = [(rng.choice(["allow", "block"]), r) for r in sorted(rules)]
    table = spark.createDataFrame(rows + rows[:5] + [("block", None), ("block", "")], "verdict string, address string")
    addresses = sorted({(host(["q"]).lower(), "/" + path(["q"])[1:]) for _ in range(60)})
    pages = spark.createDataFrame([(f"http://{h}{p}",) for h, p in addresses], "url string")
    got = {(r["f"]["host"], r["f"]["path"]): r["f"] for r in url_rules.judge(pages, "f", url_rules.rules_of(table)).collect()}
    assert len(got) == len(addresses)
    for h, p in addresses:
        found = [("*" not in r and "$" not in r, len(r), verdict, r) for verdict, r in rows if fits(r, h, p)]
        best = max(found, default=(True, 0, "allow", None))
        assert (got[h, p]["verdict"], got[h, p]["rule"] or got[h, p]["pattern"]) == best[2:]
    with pytest.raises(ValueError, match="allow or block"):
        url_rules.rules_of(spark.createDataFrame([("deny", "x.org")], "verdict string, address string"))


def test_a_hundred_languages_equal_exact_sets(spark):
    """The filter picks the language that shares the most n-grams, as sets of them would."""
    rng = random.Random(9)
    alphabets = {f"l{k:03d}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 8)) for k in range(100)}  # made-up languages
    prose = lambda lang, n: " ".join("".join(rng.choices(alphabets[lang], k=4)) for _ in range(n))
    rows = [(f"{prose(lang, 400)}", lang) for lang in alphabets for _ in range(2)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    grams = {lang: set() for lang in alphabets}
    for text, lang in rows:
        seen, counts = np.unique(np.concatenate([language.ngrams(t) for t, other in rows if other == lang]), return_counts=True)
        grams[lang] = set(seen[counts >= 2].tolist())
    asked, same = [(lang, prose(lang, 60)) for lang in alphabets], 0
    for lang, text in asked:
        own = language.ngrams(text).tolist()
        same += language.identify(text, model)[0] == max(sorted(grams), key=lambda k: sum(g in grams[k] for g in own))
    assert len(model.languages) == 100 and same >= 97  # a filter errs now and then between close ones


def test_numerals_are_no_language(spark):
    model = language.train(spark.createDataFrame([("the other one", "en")] * 3, "text string, lang string"))
    assert language.identify("½ ② ² 12", model) == ("und", 0.0) and language.identify("½ the", model)[0] == "en"


def test_word_bpe_of_every_kind_of_character():
    path = tokenizer_file("word_bpe_49k.json")
    library, bpe = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    codes = [k for k in range(0x20000) if not 0xD800 <= k < 0xE000 and (k < 0x400 or k % 7 == 0)]
    texts = [f"a{chr(k)}b {chr(k)} 1{chr(k)}" for k in codes] + ["\0", "a\0 <|endoftext|>\0b"]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_word_bpe_equals_the_library(docs):
    ids, tokenizer = encoded("word_bpe_49k.json")
    for r in word_bpe.encoded(docs, "coded", tokenizer_file("word_bpe_49k.json")).collect():
        assert np.frombuffer(r["coded"]["ids"], "<u4").tolist() == ids[r["text"]]
        assert r["coded"]["decoded"] == tokenizer.decode(ids[r["text"]], skip_special_tokens=False)
    bpe, rng = word_bpe.word_bpe(tokenizer_file("word_bpe_49k.json")), random.Random(1)
    texts = ["".join(rng.choices("aaabcdefgh  eeiionrst'\n\tΣςİßéÉ日本12½😀.,!?", k=rng.randint(0, 60))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in bpe.encode_batch(texts)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_suffix_order_and_repeats():
    rng = random.Random(3)
    for letters in (b"a", b"ab", b"ab\xff\x00", bytes(range(256))):
        text = bytes(rng.choices(letters, k=300)) * 2
        order = suffix_order(text, 50)
        starts = [text[i : i + 50] for i in order]
        assert sorted(order.tolist()) == list(range(600)) and starts == sorted(starts)
        inside = order[order <= 590]
        assert repeats(text, inside, 10)[1:].tolist() == [text[a : a + 10] == text[b : b + 10] for a, b in zip(inside, inside[1:])]


@pytest.mark.parametrize("common", [1, 1000])
def test_repeated_spans_equal_brute_force(docs, common):
    last, first, want = 1 << 60, {}, []
    bodies = [(last if i is None else i, t, (t or "").encode()) for i, t in TEXTS]
    for i, _, body in bodies:
        for k in range(len(body) - 49):
            first[body[k : k + 50]] = min(i, first.get(body[k : k + 50], last))
    for i, text, body in bodies:
        gone = bytearray(len(body))
        for k in range(len(body) - 49):
            if first[body[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = None if text is None else bytes(b for b, g in zip(body, gone) if not g)
        want.append((i, kept, len(body), sum(gone), sum(bool(x) for x in bytes(gone).split(b"\0"))))
    rows = repeated_spans.with_repeats_cut(docs, "cut", batch_bytes=3000, common=common).collect()
    got = [(last if r["doc_id"] is None else r["doc_id"], None if r["cut"]["kept"] is None else bytes(r["cut"]["kept"]), *r["cut"][1:]) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str) and all(r["fingerprint"] == "clash" for r in rows)


def test_short_texts_share_batches(spark):
    texts = spark.range(2500).coalesce(1).selectExpr("id doc_id", "concat('made-up text ', id) text")
    batches = repeated_spans.batches_of(texts, 1 << 20).collect()
    assert [b["n_bytes"] for b in batches] == [sum(len(f"made-up text {i}") for i in range(2500))]


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 32))
    near = base[:60] + 0.15 * rng.standard_normal((60, 32))
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, base[0]])]
    return rows + [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] + [1.0] * 31), (1003, [None] + [1.0] * 31), (None, base[0].tolist())]


def test_vector_links_and_search_equal_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    data = np.array([v for _, v in rows[:361]])
    units = data / np.linalg.norm(data, axis=1)[:, None]
    links = units @ units.T >= 0.95
    found = {r["vec_id"]: r for r in vector_links.linked_vectors(table).collect()}
    assert len(found) == len(rows) and sum(found[i]["n_links"] for i in range(361)) >= 0.97 * (links.sum() - 361)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (1000, 1001, 1002, 1003)) and found[360]["component_id"] == 0
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, v) for q in range(0, 361, 20) for v in np.lexsort((np.arange(361), -scores[q]))[:20].tolist()}
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20, range_rows=50).collect()
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)
    assert all(r["score"] == pytest.approx(scores[r["query_id"], r["vec_id"]]) for r in got)


def test_large_groups_of_near_copies_are_compared_in_blocks(spark):
    rng = np.random.default_rng(9)
    data = np.concatenate([rng.standard_normal(16) + 0.01 * rng.standard_normal((300, 16)), rng.standard_normal((100, 16))])
    units = data / np.linalg.norm(data, axis=1)[:, None]
    want = ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_links.linked_vectors(table, block_rows=60).collect()}
    assert [found[i]["n_links"] for i in range(400)] == want and {found[i]["component_id"] for i in range(300)} == {0}


def test_no_task_gets_more_than_two_blocks_of_a_long_list():
    ids, numbers = np.arange(3000), np.tile([5, 9], (3000, 1))
    tasks = vector_links.Tasks.of(64, {5: 3000, 9: 3000}, 300)
    dealt = {}
    for task, rows in tasks.deal(ids, numbers):
        dealt.setdefault(task, []).extend(rows.tolist())
    assert len(dealt) == 2 * 55 and max(map(len, dealt.values())) < 800
    pairs = np.zeros((3000, 3000), np.int8)
    for task, rows in dealt.items():
        i, j = (x.ravel() for x in np.meshgrid(rows, rows))
        on = tasks.pairs(task, ids, i, j)
        pairs[i[on], j[on]] += 1
    assert (pairs == 2).all()  # once for each of the two lists


def test_search_spreads_queries_with_regular_ids(spark):
    rows = [(64 * i, v) for i, v in made_up_vectors()[:300]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = vector_search.nearest(table, table, k=5, range_rows=50)
        assert found.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset(setting)


def test_sample_of_equal_vectors_keeps_its_size(spark):
    table = spark.range(3000).selectExpr("id as vec_id", "array(double(id % 3), 1D) as embedding")
    assert 200 < len(vectors.sample(table, "embedding", 300)) < 400


def test_windows_follow_the_nearest_in_the_whole_table(spark):
    rng = np.random.default_rng(8)
    groups = np.repeat(rng.standard_normal((200, 8)), 20, axis=0)
    data = groups / np.linalg.norm(groups, axis=1)[:, None] + 1e-3 * rng.standard_normal((4000, 8))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    model = vector_search.fit(table, "embedding", 4000, curves=4, recall=0.97, k=15, range_rows=40, most=400)
    assert model.reach < 25  # of 100 ranges; the 400 sampled vectors hold about two of each group


def test_search_meets_few_blocks_however_wide_the_windows():
    for ranges in (6, 26, 250, 1465):
        width = vector_search.block_width(ranges, 2048)
        assert width * 2048 <= vector_search.TASK_ROWS and -(-ranges // width) <= max(8, ranges // 32 + 1)


def test_hilbert_keys_step_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(vector_search.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    token_files.write_tokens(none, f"{scratch}/none", BYTE_BPE, end_id=2)
    for result in (simhash.simhash_groups(none), packing.pack(packing.token_pieces(none, BYTE_BPE)), token_files.read_tokens(spark, f"{scratch}/none"),
                   repeated_spans.with_repeats_cut(none, "cut"), vector_links.linked_vectors(vectors), vector_search.nearest(vectors, vectors)):
        assert result.count() == 0


def test_pipeline_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in last.select("doc_id").collect()} == {i for i, _ in TEXTS}


def test_comparing_fragments_in_parts_changes_nothing():
    rng = random.Random(6)
    tags = [rng.randrange(20) for _ in range(200)]
    fragments = [bytes(rng.choices([2 * t, 2 * t + 1], k=rng.randint(8, 14))) for t in tags]  # no string has two tags
    owner, ids = np.arange(200), np.array(rng.sample(range(1000), 200))
    whole, parts = (repeated_spans.earliest(fragments, tags, owner, ids, 8, at_once=n) for n in (1 << 20, 300))
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts))


def test_search_recall_with_windows_narrower_than_the_table(spark):
    """Vectors without any structure, the hardest case for curves."""
    data = np.random.default_rng(12).standard_normal((1500, 24))
    rows = [(i, v) for i, v in enumerate(data.tolist())] + [(5000, [1.0] * 23)]  # one of another length takes no part
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 20 = 0")
    model = vector_search.fit(table.where("vec_id < 5000"), "embedding", 1500, curves=8, recall=0.95, k=20, range_rows=11)
    assert len(model.shifts) > 1 and 2 * model.reach + 1 < model.cuts.shape[1]
    found, every = ({(r["query_id"], r["vec_id"]) for r in vector_search.nearest(table, queries, everything=e).collect()} for e in (False, True))
    scores = data[::20] @ data.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    assert every == {(20 * q, int(v)) for q in range(75) for v in np.argsort(-scores[q])[:20]}
    assert len(found & every) >= 0.9 * len(every)


@pytest.mark.parametrize("total", [10**4, 10**6, 10**8])
def test_link_recall_holds_for_large_tables(total):
    plan, rng = vector_links.calibrated(64, total, 0.95, 0.99, 16, 11, pairs=500), np.random.default_rng(77)
    one, other = rng.standard_normal((2, 1500, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other = 0.95 * one + (1 - 0.95**2) ** 0.5 * other / np.linalg.norm(other, axis=1)[:, None]
    numbers, places = plan.places(np.concatenate([one, other]))
    met, _ = vector_links.collisions(numbers, places, np.arange(1500), np.arange(1500, 3000), plan.window)
    assert (met >= plan.least).mean() >= 0.97


def test_pipeline_keeps_columns_of_any_name(spark):
    prose = [made_up(k, 150) for k in range(40, 52)]
    rows = [(i, t, "en", len(t or ""), i, f"c{i}") for i, t in enumerate([*prose, prose[0], "12 34", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, rank int, cut string").withColumnRenamed("rank", "_text_hash")
    docs = docs.withColumn("language", F.lit("own")).withColumn("row", F.lit(1))
    for given, want in ((docs, set(range(12))), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, "")
            assert given.columns == docs.columns
        kept = given.collect()
        assert {r["doc_id"] for r in kept} == want and all((r["_text_hash"], r["cut"], r["language"]) == (r["doc_id"], f"c{r['doc_id']}", "own") for r in kept)
        packed = corpus_pipeline.STAGES[-1][1](spark, given, "")
        assert {r["doc_id"] for r in packed.collect()} == want
