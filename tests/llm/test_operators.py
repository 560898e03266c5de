"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeprep.llm import chat, fingerprints, language_id, language_model, mixing, packing, quality, samples, sharding, simhash, toxicity

BLANKS = "[\x20\x09-\x0d]+"
WORDS = {  # made-up vocabularies of two languages
    "aa": "the of and house river stone water light morning winter road bread small green".split(),
    "bb": "der und das haus fluss stein wasser licht morgen winterzeit weg brot klein gruen".split(),
}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents with NULLs, empty and very long texts, repeated rows and extra columns."""
    rng = random.Random(5)
    texts = [None, "", "  \n\t", "12 34 --", "a", "one two", "the the the the the the", "x" * 5000, "水火 木金土 水火"]
    texts += [prose(rng, "aa", 60), prose(rng, "bb", 70), prose(rng, "aa", 30_000)]
    texts += [texts[9] + " more", texts[9], "Line one\nLine one\n\nline\nLine one"]
    rows = [(i, t, "s1" if i % 3 else None, None if i == 3 else "aa", i, i) for i, t in enumerate(texts)]
    rows += [rows[9], (None, "no key at all", None, None, 1, 1)]
    names = "doc_id long, text string, source string, lang string, size long, shard int"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose in two languages; rude ones hold a variant of a stem that is made up too."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang, rude = ("aa", "bb")[i % 2], i % 5 == 0
        words = prose(rng, lang, 40).split()
        if rude:
            words[7] = words[21] = "grumfel" + "".join(rng.choice("aeioudrst") for _ in range(3))
        rows.append((i, " ".join(words), lang, int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_languages_held_out(labelled, odd):
    model = language_id.fit_languages(labelled.where("doc_id % 5 <> 0"))
    found = language_id.identify_languages(labelled.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.language.lang == r.lang for r in found]) > 0.98
    assert np.mean([r.language.accepted for r in found]) > 0.97
    for r in language_id.identify_languages(odd, model).collect():
        lettered = any(map(str.isalpha, r.text or ""))
        assert (r.language.lang == "und") == (not lettered)
        assert 0 <= r.language.score <= 1 and (lettered or not r.language.accepted)


def test_nothing_to_learn_from(odd):
    model = language_id.fit_languages(odd.where("false"))
    assert {r.language.lang for r in language_id.identify_languages(odd, model).collect()} == {"und"}
    assert language_id.drop_unknown_languages(odd.where("false"), model).collect() == []
    none = toxicity.fit_toxicity(odd.withColumn("toxic", F.lit(0)))
    assert {r.score for r in toxicity.score_toxicity(odd.drop("size"), none).collect()} == {0.0}


def test_toxicity_of_unseen_variants(labelled, odd):
    model = toxicity.fit_toxicity(labelled.where("doc_id % 3 <> 1"))
    found = toxicity.score_toxicity(labelled.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([r.score >= 0.7 for r in found if r.toxic]) > 0.9
    assert np.mean([r.score >= 0.7 for r in found if not r.toxic]) < 0.03
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_differencing_beats_greedy():
    rng = random.Random(2)
    sizes = [rng.randint(1, 10_000) for _ in range(300)]
    shard = sharding.difference(sizes, 7)
    sums = [sum(s for s, k in zip(sizes, shard) if k == i) for i in range(7)]
    greedy = [0] * 7
    for s in sorted(sizes, reverse=True):
        greedy[greedy.index(min(greedy))] += s
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= max(greedy) - min(greedy)
    assert sharding.difference([], 3) == [] and sharding.difference([5], 1) == [0]


def test_shards_keep_equal_texts_together(spark, odd):
    placed = sharding.assign_shards(odd.drop("size", "shard"), 4)
    rows = sharding.number_slots(placed.select("doc_id", "size", "text", "shard"), ["doc_id", "text"]).collect()
    assert len(rows) == odd.count()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        shards[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(odd.where("false"), 4).count() == 0


def text_figures(text):
    words = [w for w in re.split(BLANKS, text or "") if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.sub(BLANKS, "", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_quality_figures_by_brute_force(odd):
    for r in quality.measure(odd).collect():
        w = r.word_figures
        assert (w.n_words, w.word_chars, r.n_symbols, r.n_dup_lines, w.n_repeat_words) == text_figures(r.text)


def test_quality_keeps_prose_only(spark):
    rng = random.Random(4)
    good = [(i, prose(rng, ("aa", "bb")[i % 2], 150), ("aa", "bb")[i % 2]) for i in range(60)]
    # Deliberately corrupted text, made up for this test.
    bad = [(100, "#$% ".join(prose(rng, "aa", 150).upper().split()), "aa"), (101, "too short", "aa"), (102, None, None)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    measured = quality.measure(docs)
    limits = quality.judge(measured, quality.language_references(measured)).select("doc_id", "base_failed", "kept").collect()
    assert {r.doc_id for r in limits if r.base_failed} >= {101, 102} and not any(r.kept for r in limits if r.doc_id >= 100)
    assert quality.drop_poor_texts(docs).columns == docs.columns
    assert quality.drop_poor_texts(docs.where("false")).count() == 0


def test_quality_keeps_prose_of_rare_languages(spark):
    rng = random.Random(10)
    rare = ["नदी के पास एक घर है और सुबह का पानी ठंडा है", "البيت قريب من النهر والماء بارد في الصباح والطريق طويل بين الجبل والقرية القديمة"]
    rows = [(i, prose(rng, "aa", 120), "aa") for i in range(2500)]
    for i, text in enumerate(rare):
        words = text.split()
        more = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(2)]
        rows += [(9000 + 2 * i, more[0], f"r{i}"), (9001 + 2 * i, more[1], None)]
    # Deliberately corrupted text, made up for this test.
    rows += [(i, "#$% ".join(prose(rng, "aa", 150).upper().split()), lang) for i, lang in ((9100, "aa"), (9101, None))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.drop_poor_texts(docs).select("doc_id").collect()}
    assert {9000, 9001, 9002, 9003} <= kept and not kept & {9100, 9101}


def test_distance_matches_formula(spark):
    p, q = {"a": 3, "b": 1}, {"a": 0.25, "c": 0.75}
    counts = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("n")) for k, v in p.items()])
    ref = F.create_map(*[F.lit(x) for kv in q.items() for x in kv])
    got = spark.range(1).select(quality.distance(counts, ref)).first()[0]
    a, b = np.array([0.75, 0.25, 0]), np.array([0.25, 0, 0.75])
    mean = (a + b) / 2
    kl = lambda x: sum(v * np.log2(v / m) for v, m in zip(x, mean) if v)
    assert got == pytest.approx(np.sqrt((kl(a) + kl(b)) / 2))


def test_near_copies_by_brute_force(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(40)]
    flipped = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(6)]
    prints = base + flipped + [f ^ (1 << rng.randrange(64)) for f in flipped[:60]] + [0, 1, 7, (1 << 64) - 1] + base[:5]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.near_copies(spark.createDataFrame(signed, "doc_id long, fingerprint long"))
    least = list(range(len(prints)))
    for _ in range(12):
        for i, j in itertools.combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                least[i] = least[j] = min(least[i], least[j])
    assert {r.doc_id: r.component for r in found.collect()} == dict(enumerate(least))


def test_one_of_each_group_stays(odd):
    kept = simhash.drop_near_copies(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None in ids and 9 in ids and 13 not in ids
    assert simhash.drop_near_copies(odd.where("false")).count() == 0


def test_packing_is_an_exact_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    # Made-up texts that spell out special tokens, alone and inside a word.
    special = [(50 + i, f"one {t.content} two{t.content}three") for i, t in enumerate(plain.get_added_tokens_decoder().values())]
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(special, docs.schema))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        assert b"".join(x for _, x in sorted(pieces[doc])) == np.array(ids, "<u4").tobytes()
    for found in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(found)))
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and (ends[-1] == 2048 or ends[-1].bit_count() == 1)


def test_best_fill_by_brute_force():
    rng = random.Random(8)
    for _ in range(60):
        lengths = [rng.randint(1, 30) for _ in range(9)]
        room = rng.randint(1, 80)
        sums = {sum(c) for k in range(10) for c in itertools.combinations(lengths, k)}
        chosen = packing.best_fill(Counter(lengths), room)
        assert sum(n * t for n, t in chosen.items()) == max(s for s in sums if s <= room)
        assert all(t <= lengths.count(n) for n, t in chosen.items())


def test_winnowing_guarantee_and_next_row(spark, odd):
    shared = " ".join(f"w{i}" for i in range(10))  # as long as the guarantee asks for
    pair = spark.createDataFrame([("a b c d e f g " + shared + " q r s", "z " + shared + " y x v u t")], "a string, b string")
    alike = pair.select(fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b")))).first()[0]
    assert 0 < alike < 1
    docs = odd.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("picks", fingerprints.winnow(F.col("text")))
    rows = fingerprints.with_next(docs, "doc_id", ["text", "picks"]).collect()
    assert len(rows) == odd.count()
    follow = {r.doc_id: r.next.text for r in rows if r.doc_id != 9}
    assert follow[14] == rows_by_id(rows)[13] and follow[None] == rows_by_id(rows)[14]
    assert fingerprints.with_next(docs.where("false"), "doc_id", ["text", "picks"]).count() == 0


def test_passages_without_blanks_match_at_any_offset(spark):
    rng = random.Random(12)
    kana = "".join(chr(rng.randint(0x3042, 0x3093)) for _ in range(200))
    code = "".join(rng.choice("ACGT") for _ in range(200))  # an unbroken run of letters
    rows = [(t, t[3:]) for t in (kana, code)] + [(kana, code)]
    alike = fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b")))
    same, also, other = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(alike).collect()]
    assert same > 0.9 and also > 0.9 and other == 0


def rows_by_id(rows):
    return {r.doc_id: r.text for r in rows}


def test_rightmost_smallest_hash_is_picked(spark):
    text = "a a a a a a a a a a a a"  # ten equal hashes: every window picks its last
    picks = spark.range(1).select(fingerprints.winnow(F.lit(text))).first()[0]
    assert [(1 << 30) - 1 - (p & ((1 << 30) - 1)) for p in picks] == [7, 8, 9]


def test_raking_meets_all_targets(spark):
    rng = random.Random(3)
    rows = [(a, b, c, rng.randint(50, 5000)) for a in ("x", "y", None) for b in "pq" for c in "12"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    fitted = mixing.rake(cells, ["source", "lang", "topic"], 0.5).collect()
    total = sum(r.weight for r in fitted)
    for d in ("source", "lang", "topic"):
        sums, before = Counter(), Counter()
        for r in fitted:
            sums[r[d]] += r.weight
            before[r[d]] += r.tokens
        roots = sum(n**0.5 for n in before.values())
        for value, n in before.items():
            assert sums[value] / total == pytest.approx(n**0.5 / roots, rel=0.01)


def test_tiny_source_does_not_shrink_the_mix(spark):
    rng = random.Random(7)
    rows = [(s, t, rng.randint(50, 500)) for s, n in (("x", 900), ("y", 300), ("z", 60)) for t in "12" for _ in range(n)]
    for more in ([], [("new", "1", 10)]):
        docs = spark.createDataFrame(rows + more, "source string, topic string, tokens long")
        for share in (0.5, 0.9, 1.0):
            found = mixing.add_chances(docs, ["source", "topic"], share=share).collect()
            held = sum(r.chance * r.tokens for r in found) / sum(r.tokens for r in found)
            assert held == pytest.approx(share, rel=1e-6) and max(r.chance for r in found) <= 1
            assert all(r.chance == 1 for r in found if r.source == "new")


def test_mix_of_odd_rows(odd):
    assert mixing.mix_documents(odd).columns == odd.columns
    assert mixing.mix_documents(odd.where("false")).count() == 0


@pytest.mark.parametrize("frequent", [language_model.FREQUENT, 6, 0])
@pytest.mark.parametrize("common", [language_model.COMMON, 3])
@pytest.mark.parametrize("inside", [True, False])
def test_backoff_scores_by_brute_force(spark, odd, frequent, common, inside, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", common)
    monkeypatch.setattr(language_model, "WORDS_AT_A_TIME", 50)
    split = lambda r: re.findall(r"[^\W\d_]+", (r.text or "").lower())
    docs = odd if inside else odd.where("doc_id >= 6").withColumn("text", F.concat("text", F.lit(" of a neverseen word")))
    texts = [split(r) for r in odd.collect()]
    single = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["", *t], t))
    total = sum(single.values())

    def score(t):
        own = Counter(zip(["", *t], t)) if inside else Counter()
        for a, b in zip(["", *t], t):
            n = pairs[a, b] - own[a, b]
            yield np.log(n / (single[a] if a else len(texts)) if n else 0.4 * max(1, single[b]) / total)

    want = defaultdict(list)
    for r in docs.collect():
        want[r.doc_id] += score(split(r))
    found = language_model.score_documents(docs, None if inside else odd, frequent=frequent).collect()
    assert {r.doc_id for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert r.n_words == len(want[r.doc_id])
        assert r.log_score == (pytest.approx(sum(want[r.doc_id]), rel=1e-5) if want[r.doc_id] else None)


def test_repair_is_the_cheapest_and_blocks_agree():
    rng = random.Random(9)
    names = [*chat.ROLES, None, "tool"]

    def price(roles, state=0):
        if not roles:
            return 0
        return min(m[2] + price(roles[1:], m[1]) for m in chat.moves(roles[0] if roles[0] in chat.ROLES else None) if m[0] == state)

    for _ in range(30):
        roles = [rng.choice(names) for _ in range(5)]
        tables = [chat.cost_table(roles[:2]), chat.cost_table(roles[2:])]
        assert min(chat.cost_table(roles)[:4]) == price(roles)
        a, b, c = chat.chain(tables)
        assert tables[0][a * 4 + b] + tables[1][b * 4 + c] == price(roles)
        said = ""
        for action, role, extra in chat.repair(roles[:2], a, b) + chat.repair(roles[2:], b, c):
            for new in [extra, role] if extra else [role]:
                assert said == new if action == "merge" and new == role and not extra else said in chat.LEGAL[new]
                said = new


def test_conversations_in_blocks_and_whole(spark):
    # Made-up chat turns: roles out of order, unknown and missing ones, a mark inside a text.
    rows = [(1, i, r, f"t{i}") for i, r in enumerate(["assistant", "user", "user", None, "system", "assistant", "user"])]
    rows += [(2, 0, "system", "s"), (2, 0, "system", "s"), (2, None, "User ", "<|system|>"), (2, 3, "bot", None), (None, 1, "user", "x"), (None, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = chat.format_conversations(turns).orderBy("conv_id", "position").collect()
    assert [(r.position, r.role, r.inserted) for r in whole if r.conv_id is None] in (
        [(0, "user", None), (0, "assistant", "user")],
        [(0, "assistant", "user"), (0, "user", None)],
    )
    assert len(whole) == len(rows) and all(r.rendered.count("<|") <= 2 for r in whole)
    cut = chat.format_conversations(turns, block=2).orderBy("conv_id", "position").collect()
    assert [r.position for r in cut] == [r.position for r in whole]
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_fingerprint_definition():
    import xxhash

    for text in ("One two THREE four", "two words", "É Ünï\tcode\x0bwörds more", ""):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(BLANKS, text) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == want


def test_edited_digest_on_tables(spark, data_root):
    from storeprep.llm import jobs

    tables = f"{data_root}/sf0.001"
    docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()), reverse=True)
    found = {r.doc_id: r for r in jobs.fingerprint_job(spark, tables).collect()}
    for i, (doc, text) in enumerate(docs):
        half = len(text) // 2
        edited = text[: len(text) - half] + docs[(i + 1) % len(docs)][1][:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    held = {r.doc_id: r.held_out for r in jobs.language_id_job(spark, tables).collect()}
    assert all(h == (zlib.crc32(str(d).encode()) % 5 == 0) for d, h in held.items())


def test_labels_are_drawn_evenly_and_bounded(spark):
    rows = [(i, int(i % 50 == 0)) for i in range(20_000)] + [(None, 1), (1, None)]
    taken = samples.draw_labels(spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic", "doc_id", 600)
    found = {r.toxic: r["count"] for r in taken.groupBy("toxic").count().collect()}
    assert 200 < found[0] < 400 and 200 < found[1] <= 400
    assert samples.draw_labels(taken.where("false"), "toxic", "doc_id", 600).count() == 0
